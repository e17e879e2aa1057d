"""Feature pipeline stages: feature rows, train/test split, preprocessor and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stowline.functions.numbers import to_long_or_null
from stowline.jobs.reporting import with_64_bit_columns
from stowline.model.features import build_pending_candidate_rows, build_training_rows
from stowline.model.labels import LabelDictionary, StratifiedSplit
from stowline.model.preprocessor import ENCODED_COLUMNS, Preprocessor
from stowline.model.store import load_preprocessor, save_preprocessor
from stowline.operators.history import past_placements
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.scratch import (
    materialize,
    create_scratch_dir,
    write_and_read_back,
)
from stowline.sources.tables import Source, Tables


def training_set(spark: SparkSession, source: Source, target: str = "") -> DataFrame:
    """Export the training table, sorted by product and warehouse, to a new ``target`` path."""
    sorted_rows = build_training_rows(Tables.open(spark, source)).orderBy(*PAIR_KEYS)
    return write_and_read_back(
        sorted_rows, target or f"{create_scratch_dir(spark, 'export')}/training_set"
    )


def candidate_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six features for each product with a pending receipt, per accepting warehouse."""
    candidates = build_pending_candidate_rows(Tables.open(spark, source))
    return candidates.withColumn("units_sold", to_long_or_null(candidates.units_sold))


def stratified_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split the training rows 80/20 deterministically, with an exact quota per warehouse."""
    placement_keys = materialize(
        past_placements(Tables.open(spark, source)).select(*PAIR_KEYS), "pairs"
    )
    split = StratifiedSplit.fit(placement_keys)
    return split.labels.attach(
        split.apply(placement_keys), "train_rows", "test_rows"
    ).select(
        *PAIR_KEYS,
        "split",
        (col("train_rows") + col("test_rows")).alias("class_rows"),
        col("train_rows").alias("class_train_rows"),
    )


def class_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Return each warehouse's label index, train and test row counts, and balanced class weight."""
    return LabelDictionary.fit(past_placements(Tables.open(spark, source))).frame(spark)


def fit_preprocessor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the features by vector index, with their fitted ranges, as saved for scoring."""
    features = _load_saved_preprocessor(Tables.open(spark, source)).frame(spark)
    return with_64_bit_columns(
        features.drop("source", "value"), "min_value", "max_value"
    )


def feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Encode the training rows as compact feature vectors with their label indices."""
    training_rows = materialize(
        build_training_rows(Tables.open(spark, source)), "training-rows"
    )
    vectors = _encode_compact_vectors(Preprocessor.fit(training_rows), training_rows)
    return (
        LabelDictionary.fit(training_rows)
        .attach(vectors, "label_index")
        .select(*vectors.columns, "label_index")
    )


def apply_preprocessor(spark: SparkSession, source: Source) -> DataFrame:
    """Encode the candidates as compact vectors using the saved training ranges and vocabularies."""
    tables = Tables.open(spark, source)
    return _encode_compact_vectors(
        _load_saved_preprocessor(tables), build_pending_candidate_rows(tables)
    )


def _load_saved_preprocessor(tables: Tables) -> Preprocessor:
    path = f"{create_scratch_dir(tables.spark, 'model')}/preprocessor"
    save_preprocessor(tables.spark, Preprocessor.fit(build_training_rows(tables)), path)
    return load_preprocessor(tables.spark, path)


def _encode_compact_vectors(preprocessor: Preprocessor, df: DataFrame) -> DataFrame:
    width = lit(preprocessor.width).alias("width")
    return preprocessor.encode(df).select(*PAIR_KEYS, *ENCODED_COLUMNS, width)
