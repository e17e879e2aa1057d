"""Vectorized random forest inference exactly matches MLlib's per-row predictions."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    broadcast,
    explode,
    lit,
    spark_partition_id,
)

from stowline.model.dataset import TrainingDataset
from stowline.model.features import build_candidate_rows
from stowline.model.forest import ForestSettings, PlacementModel
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.tables import Tables
from tests.support import explain_plan


@pytest.mark.parametrize("depth", [0, 12])
def test_probabilities_match_mllib_exactly(spark, sample_dir, odd, depth):
    sample_tables = Tables.parquet(spark, sample_dir)
    model = PlacementModel.fit(
        TrainingDataset.prepare(sample_tables),
        ForestSettings(trees=25, max_depth=depth),
    )
    # The edge-case tables add unseen categories and numeric values outside the training ranges.
    candidates_df = build_candidate_rows(sample_tables, None).union(
        build_candidate_rows(odd, None)
    )
    features_df = model.preprocessor.encode(candidates_df).withColumn(
        "features", model.preprocessor.vector()
    )
    expected_df = model.forest.transform(features_df).select(
        *PAIR_KEYS, vector_to_array("probability")
    )
    scored_df = model.with_probabilities(candidates_df).select(
        *PAIR_KEYS, "probabilities"
    )
    assert sorted(scored_df.collect()) == sorted(expected_df.collect())


def test_probabilities_are_independent_of_row_position_in_large_batch(trained):
    model, df = trained[0].model, trained[0].data.rows
    num_copies = -(-30_000 // df.count())
    replicated_df = df.select(
        "*", explode(array_repeat("product_id", num_copies)).alias("original")
    )
    scored_df = model.with_probabilities(replicated_df.withColumn("product_id", lit(0)))
    counts_df = scored_df.groupBy("original", "warehouse_id", "probabilities").count()
    expected_df = model.with_probabilities(df).select(
        *PAIR_KEYS, "probabilities", lit(num_copies)
    )
    assert sorted(counts_df.collect()) == sorted(expected_df.collect())


def test_scoring_is_vectorized_and_evaluated_once_under_filter(trained):
    scored_df = trained[0].model.with_probabilities(trained[0].data.rows)
    confident_df = scored_df.where(array_max("probabilities") > 0.5).select(
        explode("probabilities")
    )
    plan = explain_plan(confident_df)
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan


def test_large_single_partition_input_is_scored_on_all_cores(spark, trained):
    num_cores = spark.sparkContext.defaultParallelism
    products_df = (
        spark.range(2**40, numPartitions=1).limit(100 * num_cores).toDF("product_id")
    )
    candidates_df = products_df.crossJoin(
        broadcast(trained[0].data.rows.drop("product_id").limit(1))
    )
    scored_df = (
        trained[0]
        .model.with_probabilities(candidates_df)
        .withColumn("task", spark_partition_id())
    )
    assert len({row.task for row in scored_df.collect()}) >= num_cores
