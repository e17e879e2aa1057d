"""Tests that trees trained on blocks of binned rows match those MLlib trains row by row."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, sqrt, udf

from stowline.model import forest, growing, histograms
from stowline.model.dataset import TrainingDataset
from stowline.model.forest import ForestSettings, PlacementModel
from stowline.model.histograms import BinningGrid, build_binned_blocks
from stowline.model.preprocessor import INDEX_COLUMNS, SCALED_COLUMNS
from stowline.sources.tables import Tables


def save_and_read_nodes(spark, model, model_dir):
    model.write().save(str(model_dir))
    return sorted(spark.read.parquet(str(model_dir / "data")).collect())


def assert_forest_matches_mllib(spark, data, settings, tmp_path, model=None):
    expected = forest._classifier(settings).fit(
        forest._to_mllib_rows(forest._repartition_deterministically(data), data)
    )
    actual = (model or PlacementModel.fit(data, settings)).forest
    assert save_and_read_nodes(spark, actual, tmp_path / "a") == save_and_read_nodes(
        spark, expected, tmp_path / "b"
    )
    assert actual.featureImportances == expected.featureImportances
    assert actual.getMaxDepth() == settings.max_depth


def test_nodes_match_mllib_exactly(spark, data_dir, tmp_path):
    data = TrainingDataset.prepare(Tables.parquet(spark, data_dir))
    assert_forest_matches_mllib(spark, data, ForestSettings(trees=25), tmp_path)


def test_level_exceeding_memory_limit_uses_multiple_passes(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_classifier = forest._classifier
    monkeypatch.setattr(
        forest,
        "_classifier",
        lambda settings: original_classifier(settings).setMaxMemoryInMB(1),
    )
    data = TrainingDataset.prepare(Tables.parquet(spark, sample_dir))
    assert_forest_matches_mllib(
        spark, data, ForestSettings(max_depth=3, seed=-7), tmp_path
    )


def test_fit_depths_shares_passes_across_forests(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(growing, "best_splits", Mock(wraps=growing.best_splits))
    data = TrainingDataset.prepare(Tables.parquet(spark, sample_dir))
    depths = [0, 2, 4]
    models = PlacementModel.fit_depths(data, depths, ForestSettings(trees=10))
    assert growing.best_splits.call_count == 4
    for depth, model in zip(depths, models, strict=True):
        settings = ForestSettings(trees=10, max_depth=depth)
        assert_forest_matches_mllib(spark, data, settings, tmp_path / str(depth), model)


def test_rows_in_same_cell_are_merged_and_draws_summed(spark):
    row_count = 150_000
    bagged_df = spark.range(row_count, numPartitions=1).select(
        *((col("id") / row_count).alias(name) for name in SCALED_COLUMNS),
        *(lit(None).cast("int").alias(name) for name in INDEX_COLUMNS.values()),
        lit(0).alias("label_index"),
        lit([0, 1, 3]).alias("draws"),
    )
    grid = BinningGrid([np.array([0.5])] * 4, np.arange(4), np.ones(2))
    blocks = build_binned_blocks(bagged_df, grid, row_count).collect()
    draws = np.hstack(
        [np.frombuffer(b.draws, b.draw_type).reshape(3, -1) for b in blocks]
    )
    assert sorted(draws.T.tolist()) == [[0, 74_999, 224_997], [0, 75_001, 225_003]]


def test_split_thresholds_builds_each_vector_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf(VectorUDT())
    def build_vector(row_id):
        udf_calls.add(1)
        return Vectors.dense(row_id % 2, row_id % 3)

    examples_df = spark.range(60, numPartitions=1).select(
        (col("id") % 2).cast("double").alias("label"),
        lit(1.0).alias("weight"),
        build_vector("id").alias("features", metadata={"ml_attr": {"num_attrs": 2}}),
    )
    assert forest._classifier(ForestSettings()).split_thresholds(examples_df, 2) == [
        [0.5],
        [0.5, 1.5],
    ]
    assert udf_calls.value == 60


def test_large_input_gives_same_thresholds_from_bounded_sample(spark, monkeypatch):
    def build_examples(id_col):
        vector = array_to_vector(array(F.hash(id_col).cast("double"), sqrt("id")))
        return spark.range(60_000, numPartitions=3).select(
            "id",
            (col("id") % 2).cast("double").alias("label"),
            lit(1.0).alias("weight"),
            vector.alias("features", metadata={"ml_attr": {"num_attrs": 2}}),
        )

    classifier = forest._classifier(ForestSettings())
    full_df = build_examples(col("id"))
    flagged_df = full_df.select(
        "id", classifier._sets_thresholds(full_df, 60_000).alias("read")
    )
    sampled_ids = [str(row.id) for row in flagged_df.collect() if row.read]
    assert len(sampled_ids) < 11_000
    guarded_id = expr(
        f"IF(id IN ({','.join(sampled_ids)}), id, raise_error('built needlessly'))"
    )
    thresholds = classifier.split_thresholds(build_examples(guarded_id), 2)
    monkeypatch.setattr(classifier, "_sets_thresholds", lambda *_: lit(True))
    assert thresholds == classifier.split_thresholds(full_df, 2)


def test_binning_consumes_entire_partition_before_yielding(monkeypatch):
    monkeypatch.setattr(histograms, "_BLOCK_CELLS", 1)
    row = dict.fromkeys([*SCALED_COLUMNS, *INDEX_COLUMNS.values(), "label_index"], 0)
    grid = BinningGrid([np.array([0.5])] * 4, np.arange(4), np.ones(2))
    row_batches = iter([pa.RecordBatch.from_pylist([{**row, "draws": [1, 2]}])] * 3)
    cell_batches = iter([next(histograms._bin_rows(row_batches, grid))] * 3)
    assert next(histograms._merge_into_blocks(cell_batches))["draws"].to_pylist() == [
        bytes([1, 2])
    ]
    assert list(row_batches) == list(cell_batches) == []
