"""Label encoding for the warehouse classes, and the stratified train/test split."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    get,
    lit,
    row_number,
    shiftright,
    split,
    when,
    xxhash64,
)

from stowline.operators.sizing import collect_at_most, local_frame
from stowline.sources.schemas import DOUBLE, INT, LONG, PAIR_KEYS, schema_of

log = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = "train", "test"
MAX_CLASSES = 100_000

LABEL_SCHEMA = schema_of(
    warehouse_id=LONG, label_index=INT, train_rows=LONG, test_rows=LONG, weight=DOUBLE
)

# Bucket rows by the top 12 bits of their hash, giving 4,096 buckets per class.
_BUCKET_SHIFT = 52


class Label(NamedTuple):
    warehouse_id: int
    label_index: int
    train_rows: int
    test_rows: int
    weight: float | None


@dataclass(frozen=True)
class LabelDictionary:
    """The classes ordered by warehouse id, with their train/test row counts and class weights."""

    entries: tuple[Label, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> LabelDictionary:
        class_sizes = collect_at_most(
            df.groupBy("warehouse_id").count(), MAX_CLASSES, "classes"
        )
        return cls.from_sizes(dict(class_sizes))

    @classmethod
    def from_sizes(cls, class_sizes: Mapping[int, int]) -> LabelDictionary:
        """Allocate training rows by largest remainder and compute balanced class weights."""
        total_rows = sum(class_sizes.values())
        train_rows = total_rows - math.ceil(total_rows * TEST_FRACTION)
        exact_quotas = {
            key: Fraction(class_sizes[key] * train_rows, total_rows)
            for key in sorted(class_sizes)
        }
        quotas = {key: math.floor(quota) for key, quota in exact_quotas.items()}
        by_remainder = sorted(
            exact_quotas, key=lambda key: quotas[key] - exact_quotas[key]
        )
        for key in by_remainder[: train_rows - sum(quotas.values())]:
            quotas[key] += 1
        num_train_classes = sum(quota > 0 for quota in quotas.values())
        weights = {
            key: train_rows / (num_train_classes * quota)
            for key, quota in quotas.items()
            if quota
        }
        return cls(
            tuple(
                Label(key, index, quota, class_sizes[key] - quota, weights.get(key))
                for index, (key, quota) in enumerate(quotas.items())
            )
        )

    @classmethod
    def from_frame(cls, labels_df: DataFrame) -> LabelDictionary:
        rows = collect_at_most(labels_df.select(*Label._fields), MAX_CLASSES, "classes")
        return cls(tuple(Label(*row) for row in sorted(rows)))

    def frame(self, spark: SparkSession) -> DataFrame:
        return local_frame(spark, self.entries, LABEL_SCHEMA)

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given label columns on ``warehouse_id``; unknown warehouses get nulls."""
        lookup_df = self.frame(df.sparkSession).select("warehouse_id", *columns)
        return df.join(broadcast(lookup_df), "warehouse_id", "left")

    def warehouse_ids(self) -> Column:
        """Return the ids in label order as a single constant array, regardless of their count."""
        ids = ",".join(str(label.warehouse_id) for label in self.entries)
        return array_remove(split(lit(ids), ","), "").cast("array<long>")

    def decode(self, label_index: Column) -> Column:
        """Map a label index back to its warehouse id."""
        return get(self.warehouse_ids(), label_index.cast("int"))

    @property
    def train_rows(self) -> int:
        return sum(label.train_rows for label in self.entries)

    @property
    def test_rows(self) -> int:
        return sum(label.test_rows for label in self.entries)

    @property
    def one_sided(self) -> list[int]:
        """The warehouses with too few rows to appear in both the training and test sets."""
        return [
            e.warehouse_id for e in self.entries if not (e.train_rows and e.test_rows)
        ]


@dataclass(frozen=True)
class StratifiedSplit:
    """An exact, stratified train/test split determined only by the row keys and the seed.

    Each row gets a seeded hash, and the lowest hashes in each class form the training set. The
    split therefore reduces to one cut-off per class and can be applied without a shuffle.
    """

    labels: LabelDictionary
    seed: int
    cut_offs: tuple[tuple[int, int, int], ...]

    @classmethod
    def fit(cls, df: DataFrame, seed: int = SEED) -> StratifiedSplit:
        """Find each class's cut-off, sorting only the hash bucket that contains it."""
        labels = LabelDictionary.fit(df)
        if labels.one_sided:
            log.warning(
                "Too few rows to both train and test on: warehouses %s",
                labels.one_sided,
            )
        hashed_df = df.select(*PAIR_KEYS, _split_hash(seed).alias("draw"))
        hashed_df = hashed_df.withColumn("bucket", shiftright("draw", _BUCKET_SHIFT))
        class_window = Window.partitionBy("warehouse_id")
        preceding_rows = F.sum("count").over(class_window.orderBy("bucket")) - col(
            "count"
        )
        cut_off_buckets_df = (
            labels.attach(
                hashed_df.groupBy("warehouse_id", "bucket").count(), "train_rows"
            )
            .withColumn("place", col("train_rows") - preceding_rows)
            .where(col("place").between(1, col("count")))
        )
        cut_offs_df = (
            hashed_df.join(broadcast(cut_off_buckets_df), ["warehouse_id", "bucket"])
            .withColumn(
                "rank", row_number().over(class_window.orderBy("draw", "product_id"))
            )
            .where(col("rank") == col("place"))
            .select("warehouse_id", "draw", "product_id")
        )
        cut_offs = collect_at_most(cut_offs_df, MAX_CLASSES, "classes")
        return cls(labels, seed, tuple(sorted(map(tuple, cut_offs))))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column with the value ``train`` or ``test``."""
        schema = schema_of(warehouse_id=LONG, last_draw=LONG, last_product=LONG)
        cut_offs_df = local_frame(df.sparkSession, self.cut_offs, schema)
        row_hash = _split_hash(self.seed)
        cut_off_hash = col("last_draw")
        is_train = (row_hash < cut_off_hash) | (
            (row_hash == cut_off_hash) & (col("product_id") <= col("last_product"))
        )
        return df.join(broadcast(cut_offs_df), "warehouse_id", "left").select(
            *df.columns, when(is_train, TRAIN).otherwise(TEST).alias("split")
        )


def _split_hash(seed: int) -> Column:
    return xxhash64(lit(seed), *PAIR_KEYS)
