"""Tests for label encoding, the stratified split, feature preprocessing and metrics."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from stowline.model.labels import LabelDictionary, StratifiedSplit
from stowline.model.metrics import class_report, confusion_counts
from stowline.model.preprocessor import Preprocessor
from stowline.operators.sizing import local_frame
from stowline.plans import features_sql
from stowline.plans.features import stratified_split, training_set
from tests.support import assert_rows_equal, fetch_sql_rows

FEATURE_SCHEMA = (
    "max_units long, min_units long, stock long, units_sold long, "
    "category string, accepted_categories string"
)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({1: 12, 2: 8, 10: 3}, [10, 6, 2]),
        ({10: 1, 2: 1, 1: 1}, [1, 1, 0]),
        ({7: 1}, [0]),
        ({1: 3 * 10**12 + 1, 2: 10**12}, [24 * 10**11, 8 * 10**11]),
        ({}, []),
    ],
)
def test_quotas_use_largest_remainder_and_class_weights_are_balanced(sizes, quotas):
    labels = LabelDictionary.from_sizes(sizes).entries
    assert [label.train_rows for label in labels] == quotas
    assert [label[:2] for label in labels] == [
        (key, n) for n, key in enumerate(sorted(sizes))
    ]
    weighted_counts = [
        label.weight * label.train_rows for label in labels if label.train_rows
    ]
    assert weighted_counts == pytest.approx(
        [sum(quotas) / len(weighted_counts) for _ in weighted_counts]
    )
    assert all(label.weight is None for label in labels if not label.train_rows)


def test_split_meets_every_quota_exactly(spark, data_dir):
    rows = stratified_split(spark, data_dir).collect()
    labels = fetch_sql_rows(data_dir, features_sql.LABEL_DICTIONARY)
    quotas = {key: (train + test, train) for key, _, train, test, _ in labels}
    training_rows = fetch_sql_rows(data_dir, features_sql.TRAINING_ROWS)
    assert_rows_equal(
        [row[:2] for row in rows], [(row[0], row[2]) for row in training_rows]
    )
    assert all(
        (r.class_rows, r.class_train_rows) == quotas[r.warehouse_id] for r in rows
    )
    train_counts = Counter(row.warehouse_id for row in rows if row.split == "train")
    assert train_counts == Counter({key: train for key, (_, train) in quotas.items()})


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark, caplog):
    df = spark.range(30_001).selectExpr(
        "id AS product_id", "id div 15000 AS warehouse_id"
    )

    def collect_test_rows(input_df, seed):
        return set(
            StratifiedSplit.fit(input_df, seed)
            .apply(input_df)
            .where("split = 'test'")
            .collect()
        )

    test_rows = collect_test_rows(df, 42)
    assert len(test_rows) == 6001
    assert (
        test_rows
        == collect_test_rows(df.repartition(5), 42)
        != collect_test_rows(df, 43)
    )
    assert 500 < sum(row.product_id < 3000 for row in test_rows) < 700
    assert "warehouses [2]" in caplog.text


@pytest.mark.parametrize("most_dense", [500, 0])
def test_features_scale_without_clipping_and_unseen_categories_encode_as_zeros(
    spark, monkeypatch, most_dense
):
    monkeypatch.setattr("stowline.model.preprocessor._MOST_DENSE_FEATURES", most_dense)
    training_rows = [
        (0, 5, None, 1, "b", "x"),
        (10, 5, 4, 3, None, None),
        (5, 5, 2, 2, "B", "None"),
    ]
    preprocessor = Preprocessor.fit(local_frame(spark, training_rows, FEATURE_SCHEMA))
    assert [feature.feature_name for feature in preprocessor.features[4:]] == [
        "category_B",
        "category_b",
        "category_None",
        "accepted_categories_None",
        "accepted_categories_x",
    ]
    inference_rows = [
        (20, 7, -4, 9, "z", "x"),
        (None, 5, 1, 9, None, "X"),
        (5, 5, 4, 9, "None", None),
    ]
    without_sales_df = local_frame(spark, inference_rows, FEATURE_SCHEMA).drop(
        "units_sold"
    )

    def collect_vectors(fitted):
        rows = fitted.encode(without_sales_df).select(fitted.vector()).collect()
        return [vector.toArray().tolist() for (vector,) in rows]

    expected = [
        [2.0, 2.0, -1.0, -0.5, 0, 0, 0, 0, 1],
        [0.0, 0.0, 0.25, -0.5, 0, 0, 1, 0, 0],
        [0.5, 0.0, 1.0, -0.5, 0, 0, 0, 1, 0],
    ]
    assert collect_vectors(preprocessor) == expected
    assert collect_vectors(preprocessor.without("category")) == [
        row[:4] + row[7:] for row in expected
    ]


def test_class_report_matches_hand_computed_metrics(spark):
    label_pairs = zip([1, 1, 1, 2, 2, 10], [1, 1, 2, 2, 2, 1], strict=True)
    predictions = local_frame(
        spark, label_pairs, "warehouse_id long, predicted_warehouse_id long"
    )
    assert_rows_equal(
        class_report(confusion_counts(predictions)),
        [
            ("1", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3),
            ("2", 2, 3, 2, 2 / 3, 1.0, 0.8),
            ("10", 1, 0, 0, 0.0, 0.0, 0.0),
            ("macro", 6, 6, 4, 4 / 9, 5 / 9, 22 / 45),
            ("weighted", 6, 6, 4, 5 / 9, 2 / 3, 0.6),
        ],
    )


def test_training_set_is_exported_in_key_order(spark, sample_dir, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    training_set(spark, sample_dir, str(tmp_path / "export"))
    part_files = sorted((tmp_path / "export").glob("part-*"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    keys = [(row["product_id"], row["warehouse_id"]) for row in rows]
    assert len(part_files) > 1 and keys == sorted(keys)
