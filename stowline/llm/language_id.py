"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is
compressed with each dictionary and assigned the language with the smallest output. It is rejected
if the runner-up is too close, as happens for mixed or unknown languages or very little text.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    isnotnull,
)

from stowline.llm.arrays import configure_arrow_batch_size
from stowline.llm.sampling import sample_excerpt, uniform_hash
from stowline.llm.words import sanitize_text
from stowline.operators.sizing import collect_at_most, local_frame

UNDETERMINED = "und"
MIN_MARGIN = 0.02
MAX_LANGUAGES = 1000
DICTIONARY_BYTES = 32 * 2**10

# Compress long texts in blocks, or matches within the text would outweigh dictionary matches.
_BLOCK_BYTES = 4096
# Zstandard stores very short inputs uncompressed unless they include compressible padding.
_PADDING = b" " + bytes(40)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_docs: int = 1000,
    excerpt_chars: int = 2000,
    seed: int = 0,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered by descending text count.

    Each is built from at most ``sample_docs`` distinct excerpts of ``excerpt_chars`` characters,
    sampled from all rows. Rows with a null ``lang`` and excerpts without letters are ignored.
    Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    excerpts = (
        labelled_docs.select(
            col("lang").cast("string"), sample_excerpt(sanitize_text(), excerpt_chars)
        )
        .toDF("lang", "excerpt")
        .where(isnotnull("lang") & col("excerpt").rlike(r"\p{L}"))
        .withColumn("draw", uniform_hash(seed, "excerpt"))
    )
    counts_df = excerpts.groupBy("lang").agg(approx_count_distinct("draw"))
    counts_by_lang = dict(collect_at_most(counts_df, MAX_LANGUAGES, "languages"))

    def fit_language(group: pd.DataFrame) -> pd.DataFrame:
        sample = group.nsmallest(sample_docs, "draw")
        return (
            sample[["lang"]]
            .head(1)
            .assign(content=[_build_dictionary(sample["excerpt"])])
        )

    # Oversample by 2x to get enough excerpts while keeping the shuffle small.
    fractions = [
        (lang, 2 * sample_docs / count) for lang, count in counts_by_lang.items()
    ]
    fractions = local_frame(
        labelled_docs.sparkSession, fractions, "lang string, share double"
    )
    sampled_df = (
        excerpts.join(broadcast(fractions), "lang").where("draw < share").distinct()
    )
    dictionaries_df = sampled_df.groupBy("lang").applyInPandas(
        fit_language, "lang string, content binary"
    )
    dictionaries = dict(dictionaries_df.collect())
    return {
        lang: bytes(dictionaries[lang])
        for lang in sorted(dictionaries, key=lambda x: (-counts_by_lang[x], x))
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each input row.

    The score is the margin: the fraction of bytes that the best language saves over the runner-up
    on the full text. Rows below ``min_margin`` are rejected, but ``lang_pred`` still holds the best
    language. Ties go to the earlier dictionary. A single dictionary is compared against an empty
    baseline. A text that is null or has no letters is ``und`` and rejected. If there are no
    dictionaries, all other texts are also ``und`` but are not rejected.

    Predictions depend only on ``text``, so null and duplicate ids pass through and other columns
    are not read. Empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    return docs.where(
        ~_predict_language(docs.sparkSession, dictionaries, min_margin)["rejected"]
    )


def _predict_language(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    if sum(map(len, dictionaries.values())) > MAX_LANGUAGES * DICTIONARY_BYTES:
        raise ValueError("The dictionaries are too large to be sent to every executor")
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(broadcast_dictionaries.value, min_margin)
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }
        for texts in batches:
            yield pa.array(
                [classifier.judge(text.as_py()) for text in texts], pa.struct(fields)
            )

    configure_arrow_batch_size(spark)
    return predict(sanitize_text())


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._languages = list(dictionaries)
        self._min_margin = min_margin
        baseline = [b""] if len(dictionaries) == 1 else []
        self._compressors = [
            _build_compressor(content)
            for content in [*dictionaries.values(), *baseline]
        ]

    def judge(self, text: str) -> tuple[str, float, bool]:
        has_letters = any(map(str.isalpha, text))
        if not (has_letters and self._languages):
            return UNDETERMINED, 0.0, not has_letters
        normalized = b" " + b" ".join(_words(text))
        offsets = range(0, len(normalized), _BLOCK_BYTES)
        blocks = [
            normalized[offset : offset + _BLOCK_BYTES] + _PADDING for offset in offsets
        ]
        sizes = [
            sum(len(zstd.compress(block)) for block in blocks)
            for zstd in self._compressors
        ]
        best_index = min(range(len(self._languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        margin = max(1 - best_size / min(sizes), 0.0)
        return self._languages[best_index], margin, margin < self._min_margin


def _words(text: str) -> list[bytes]:
    """Tokenize, ignoring case, digits and ASCII punctuation, which reflect style, not language."""
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _build_dictionary(excerpts: pd.Series) -> bytes:
    """Join the top words by document frequency, most frequent last, where matches are cheapest."""
    doc_freq = Counter(word for text in excerpts for word in set(_words(text)))
    ranked_words = sorted(
        doc_freq, key=lambda word: (doc_freq[word], zlib.crc32(word), word)
    )
    return b" ".join([b"", *ranked_words, b""])[-DICTIONARY_BYTES:]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=_BLOCK_BYTES, dict_size=DICTIONARY_BYTES, min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
