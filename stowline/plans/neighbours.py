"""k-nearest-neighbour search over past placements, as an explanation or alternative classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit, nullif, posexplode, size

from stowline.functions.numbers import safe_divide
from stowline.model.dataset import TrainingDataset
from stowline.model.features import (
    build_feasible_candidate_rows,
    build_pending_candidate_rows,
    build_training_rows,
)
from stowline.model.labels import TEST, TRAIN
from stowline.model.neighbours import majority, nearest_neighbours, count_votes
from stowline.model.preprocessor import Preprocessor
from stowline.operators import placement
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.scratch import materialize
from stowline.sources.tables import Source, Tables

# Maximum fraction of queries for which the approximate search may return inexact results.
APPROXIMATE_MISS_SHARE = 0.1


def knn_classify(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each test row's warehouse by majority vote of its five nearest training rows."""
    dataset = TrainingDataset.prepare(Tables.open(spark, source))
    train_vectors, test_vectors = (
        dataset.preprocessor.encode(dataset.side(split)) for split in (TRAIN, TEST)
    )
    predictions = (
        nearest_neighbours(test_vectors, train_vectors)
        .withColumn("predicted_warehouse_id", majority())
        .select(
            *PAIR_KEYS,
            lit(TEST).alias("split"),
            "predicted_warehouse_id",
            nullif(count_votes(col("predicted_warehouse_id")), lit(0)).alias("votes"),
            array_max("neighbours.distance").alias("last_distance"),
        )
    )
    return predictions.unionByName(
        dataset.side(TRAIN).select(*PAIR_KEYS, "split"), allowMissingColumns=True
    )


def nearest_past_placements(spark: SparkSession, source: Source) -> DataFrame:
    """Find each candidate's five nearest past placements using exact search."""
    return _find_similar_placements(Tables.open(spark, source), miss_share=0.0)


def approx_nearest_placements(spark: SparkSession, source: Source) -> DataFrame:
    """Find five similar past placements per candidate in one pass, with at least 90% recall."""
    return _find_similar_placements(Tables.open(spark, source), APPROXIMATE_MISS_SHARE)


def knn_suggest_warehouses(spark: SparkSession, source: Source) -> DataFrame:
    """Place pending receipts by the fraction of each candidate's neighbours in its warehouse."""
    tables = Tables.open(spark, source)
    dataset = TrainingDataset.prepare(tables)
    encode = dataset.preprocessor.encode
    pending = placement.filter_pending(tables.receipts)
    candidates = materialize(
        build_feasible_candidate_rows(tables, pending), "candidates"
    )
    scores = nearest_neighbours(encode(candidates), encode(dataset.side(TRAIN))).select(
        *PAIR_KEYS,
        safe_divide(count_votes(col("warehouse_id")), size("neighbours")).alias(
            "score"
        ),
    )
    decisions = placement.decide_placements(
        pending, tables, candidates.join(scores, PAIR_KEYS)
    )
    return decisions.select("receipt_id", "status", "warehouse_id", "score")


def _find_similar_placements(tables: Tables, miss_share: float) -> DataFrame:
    training_rows = materialize(build_training_rows(tables), "training-rows")
    encode = Preprocessor.fit(training_rows).encode
    queries = encode(build_pending_candidate_rows(tables))
    return (
        nearest_neighbours(queries, encode(training_rows), miss_share=miss_share)
        .select(*PAIR_KEYS, posexplode("neighbours").alias("position", "neighbour"))
        .select(
            *PAIR_KEYS,
            (col("position") + 1).alias("neighbour_rank"),
            col("neighbour.product_id").alias("neighbour_product_id"),
            col("neighbour.warehouse_id").alias("neighbour_warehouse_id"),
            "neighbour.distance",
        )
    )
