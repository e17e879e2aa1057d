"""Distributed row numbering that avoids sorting a whole table or group in a single task.

For consecutive numbers, rows are range-partitioned into slices of similar size and numbered within
each slice. A cumulative sum of the slice sizes then gives each slice its starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from stowline.operators.sizing import collect_at_most, local_frame
from stowline.sources.scratch import materialize

MAX_SLICES = 1_000_000
SERIAL = "serial"
_ROW_INDEX_BITS = 33


def with_serials(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with a ``serial`` column that encodes the partition ID and row index."""
    return materialize(df.withColumn(SERIAL, monotonically_increasing_id()), label)


def number_with_gaps(df: DataFrame, output_column: str, after: int = 0) -> DataFrame:
    """Compact serials into unique numbers just above ``after``, without sorting or shuffling rows."""
    partition_id = shiftright(SERIAL, _ROW_INDEX_BITS)
    row_index = col(SERIAL) % 2**_ROW_INDEX_BITS
    stride = (df.agg(F.max(row_index)).first()[0] or 0) + 1
    return df.withColumn(
        output_column, partition_id * stride + row_index + after + 1
    ).drop(SERIAL)


def number_rows(
    df: DataFrame, order_by: str, output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``, ordered by the unique column ``order_by``."""
    sliced_df, slice_stats = _slice_by_range(df, [], order_by)
    offsets, last_number = [], after
    for stats in sorted(collect_at_most(slice_stats, MAX_SLICES, "shuffle partitions")):
        offsets.append((stats.slice, last_number + 1 - stats.first_serial))
        last_number += stats.run_rows
    offsets_df = local_frame(df.sparkSession, offsets, "slice int, offset long")
    return _apply_offsets(
        sliced_df.join(broadcast(offsets_df), "slice"), df.columns, output_column
    )


def number_within_group(
    df: DataFrame, group_keys: Sequence[str], order_by: str, output_column: str
) -> DataFrame:
    """Add consecutive row numbers from 1 within each group. Group keys must not be null."""
    sliced_df, slice_stats = _slice_by_range(df, group_keys, order_by)
    running_total = F.sum("run_rows").over(
        Window.partitionBy(*group_keys).orderBy("slice")
    )
    offset = running_total - col("run_rows") + 1 - col("first_serial")
    offsets_df = slice_stats.select(*group_keys, "slice", offset.alias("offset"))
    return _apply_offsets(
        sliced_df.join(offsets_df, [*group_keys, "slice"]), df.columns, output_column
    )


def _slice_by_range(
    df: DataFrame, group_keys: Sequence[str], order_by: str
) -> tuple[DataFrame, DataFrame]:
    sorted_df = df.repartitionByRange(*group_keys, order_by).sortWithinPartitions(
        *group_keys, order_by
    )
    position_columns = {
        "slice": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    # Every job resamples the range boundaries, so materialize the slices to keep them stable.
    sliced_df = materialize(sorted_df.withColumns(position_columns), "slices")
    slice_stats = sliced_df.groupBy(*group_keys, "slice").agg(
        count("*").alias("run_rows"), F.min("serial").alias("first_serial")
    )
    return sliced_df, slice_stats


def _apply_offsets(df: DataFrame, columns: list[str], output_column: str) -> DataFrame:
    return df.select(*columns, (col("serial") + col("offset")).alias(output_column))
