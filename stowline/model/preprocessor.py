"""Feature vector assembly: min-max scaled numeric features, then one-hot encoded categoricals.

MLlib's built-in stages are not used because they behave differently: they map a constant column
to 0.5 and treat a null category as unseen, even if it occurred in the training data.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from stowline.functions.categories import MISSING_TEXT, category_list_feature
from stowline.functions.numbers import EXACT_DECIMAL, null_to_zero
from stowline.model.features import NUMERIC_FEATURES, TEXT_FEATURES
from stowline.operators.sizing import broadcast_if_small, collect_at_most, local_frame
from stowline.sources.schemas import INT, LONG, TEXT, schema_of

MAX_FEATURES = 200_000
_MOST_DENSE_FEATURES = 500

SCALED_COLUMNS = [f"{name}_scaled" for name in NUMERIC_FEATURES]
INDEX_COLUMNS = {"category": "category_index", "accepted_categories": "accepted_index"}
ENCODED_COLUMNS = [*SCALED_COLUMNS, *INDEX_COLUMNS.values()]

FEATURE_SCHEMA = schema_of(
    feature_index=INT,
    feature_name=TEXT,
    source=TEXT,
    value=TEXT,
    min_value=EXACT_DECIMAL,
    max_value=EXACT_DECIMAL,
    row_count=LONG,
)


class Feature(NamedTuple):
    """One vector element: the numeric column ``source``, or an indicator for its ``value``."""

    feature_index: int
    feature_name: str
    source: str
    value: str | None
    min_value: int | None
    max_value: int | None
    row_count: int


@dataclass(frozen=True)
class Preprocessor:
    """Numeric ranges and categorical vocabularies fitted on the training data."""

    features: tuple[Feature, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> Preprocessor:
        """Fit in a single pass. Empty input yields a preprocessor with no features."""
        categorical_structs = [
            struct(lit(name).alias("source"), _categorical_value(name).alias("value"))
            for name in TEXT_FEATURES
        ]
        stats_df = (
            df.select(*NUMERIC_FEATURES, inline(array(*categorical_structs)))
            .groupBy("source", "value")
            .agg(
                F.count("*").alias("row_count"),
                array(*(F.min(null_to_zero(name)) for name in NUMERIC_FEATURES)).alias(
                    "lows"
                ),
                array(*(F.max(null_to_zero(name)) for name in NUMERIC_FEATURES)).alias(
                    "highs"
                ),
            )
        )
        stats = collect_at_most(
            stats_df, MAX_FEATURES - len(NUMERIC_FEATURES), "text values"
        )
        if not stats:
            return cls(())

        row_count = sum(row.row_count for row in stats) // len(TEXT_FEATURES)
        min_values = map(min, zip(*(row.lows for row in stats), strict=True))
        max_values = map(max, zip(*(row.highs for row in stats), strict=True))
        numeric = [
            (name, name, None, int(min_value), int(max_value), row_count)
            for name, min_value, max_value in zip(
                NUMERIC_FEATURES, min_values, max_values, strict=True
            )
        ]
        stats.sort(
            key=lambda row: (
                TEXT_FEATURES.index(row.source),
                row.value is None,
                row.value,
            )
        )
        indicators = [
            (
                _indicator_name(row.source, row.value),
                row.source,
                row.value,
                None,
                None,
                row.row_count,
            )
            for row in stats
        ]
        return cls(
            tuple(
                Feature(index, *rest) for index, rest in enumerate(numeric + indicators)
            )
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Preprocessor:
        rows = collect_at_most(df.select(*Feature._fields), MAX_FEATURES, "features")
        records = (
            [int(x) if isinstance(x, Decimal) else x for x in row]
            for row in sorted(rows)
        )
        return cls(tuple(map(Feature._make, records)))

    def frame(self, spark: SparkSession) -> DataFrame:
        return local_frame(spark, self.features, FEATURE_SCHEMA)

    @property
    def width(self) -> int:
        return len(self.features)

    def without(self, text_feature: str) -> Preprocessor:
        """Return a reindexed copy without the one-hot block for ``text_feature``."""
        remaining = (
            feature for feature in self.features if feature.source != text_feature
        )
        return Preprocessor(
            tuple(f._replace(feature_index=i) for i, f in enumerate(remaining))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the scaled numeric columns and the active index of each one-hot block.

        Values are not clipped. Null or missing numerics count as 0; unseen categories get a null index.
        """
        scaled = (self._scaled(name, df) for name in NUMERIC_FEATURES)
        df = df.withColumns(dict(zip(SCALED_COLUMNS, scaled, strict=True)))
        for name, index_column in INDEX_COLUMNS.items():
            entries = [
                (feature.value, feature.feature_index) for feature in self._block(name)
            ]
            schema = schema_of(known_value=TEXT, **{index_column: INT})
            vocabulary_df = broadcast_if_small(
                local_frame(df.sparkSession, entries, schema)
            )
            join_condition = _categorical_value(name).eqNullSafe(col("known_value"))
            df = df.join(vocabulary_df, join_condition, "left").drop("known_value")
        return df

    def vector(self) -> Column:
        """Build the MLlib vector for an encoded row, in sparse format if there are many features."""
        if self.width > _MOST_DENSE_FEATURES:
            return _sparse_vector(self.width)
        blocks = [
            _one_hot(col(index_column) - block[0].feature_index, len(block))
            for name, index_column in INDEX_COLUMNS.items()
            if (block := self._block(name))
        ]
        return array_to_vector(concat(array(*SCALED_COLUMNS), *blocks))

    def _block(self, source: str) -> list[Feature]:
        return [feature for feature in self.features if feature.source == source]

    def _scaled(self, name: str, df: DataFrame) -> Column:
        if not self.features:
            return lit(None).cast("double")
        (feature,) = self._block(name)
        value = null_to_zero(name) if name in df.columns else lit(0)
        return (value - float(feature.min_value)) / float(
            feature.max_value - feature.min_value or 1
        )


def _categorical_value(name: str) -> Column:
    return (
        category_list_feature(col(name)) if name == "accepted_categories" else col(name)
    )


def _indicator_name(source: str, value: str | None) -> str:
    return f"{source}_{MISSING_TEXT if value is None else value}"


def _sparse_vector(size: int) -> Column:
    """Build a sparse vector by parsing its UDT fields from JSON, as no SQL function creates one."""
    indices = array_compact(array(*INDEX_COLUMNS.values()))
    ones = array_repeat(lit(1.0), F.size(indices))
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        concat(lit(list(range(len(SCALED_COLUMNS)))), indices).alias("indices"),
        concat(array(*SCALED_COLUMNS), ones).alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, schema_of(vector=VectorUDT()))["vector"]


def _one_hot(index: Column, size: int) -> Column:
    def zeros(count: Column | int) -> Column:
        return array_repeat(lit(0.0), count)

    encoded = concat(zeros(index), array(lit(1.0)), zeros(size - 1 - index))
    return coalesce(encoded, zeros(size))
