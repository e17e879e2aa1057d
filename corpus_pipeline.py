"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), and all but the last return rows of ``documents``. Each
stage's output is materialized before the next starts, so upstream stages are never recomputed.

Every stage handles null and duplicate ids, extra columns and empty tables, as described in the
operators' docstrings.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from stowline.llm.queries import build_chunk_report, read_table
from stowline.session import build_session
from stowline.sources.scratch import materialize_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled rows and drop texts with no clear language."""
    return language_id.drop_unidentified(docs, language_id.fit_dictionaries(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match after whitespace normalization, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Upsampled documents keep their ids."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its sequence and step position."""
    return build_chunk_report(packing.pack(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_steps(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
