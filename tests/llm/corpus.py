"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stowline.operators.sizing import local_frame

SYLLABLES = {
    "north": "ka lo mi tu ne sa vi ko",
    "south": "bra den gor wul fes trau pich zum",
    "east": "да ни ко ве ру ма ст ол",
}
# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row row_key word bits serial kept keep_id score rejected verdict size copies rate digest "
    "spans length ids count first draw share excerpt source_key blocks shard parts a.b c`d"
).split()


def random_text(num_words: int, seed: object, lang: str = "north") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply up to `num_edits` random word replacements, insertions or deletions to the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_text(
            rng.randint(0, 1), rng.random()
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal column names."""
    extra_columns = (lit(f"own {name}").alias(name) for name in CLASHING_NAMES)
    return local_frame(spark, rows, schema).select("*", *extra_columns)


def collect_without_extra_columns(
    result_df: DataFrame, source_df: DataFrame
) -> list[tuple]:
    """Assert that the schema and extra columns are unchanged, and return the rows without those columns."""
    assert result_df.dtypes == source_df.dtypes
    rows = result_df.collect()
    extra_values = tuple(f"own {name}" for name in CLASHING_NAMES)
    assert all(row[-len(extra_values) :] == extra_values for row in rows)
    return [row[: -len(extra_values)] for row in rows]
