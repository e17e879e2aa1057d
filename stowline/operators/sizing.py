"""Size-aware helpers for collecting, creating, broadcasting and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BROADCAST_BYTES = 8 * 2**20
_SMALL_BYTES_PER_CORE = 16 * 2**20
_MIN_BYTES_PER_TASK = 2**20


class TooManyRowsError(ValueError):
    """Raised when data that must be small, such as a model's class list, exceeds its row limit."""


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyRowsError`` if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooManyRowsError(f"There are more than {limit:,} {description}")
    return collected


def max_result_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes one job may collect, which also limits broadcasts."""
    max_result_size = spark.conf.get("spark.driver.maxResultSize", "1g")
    return (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            max_result_size
        )
        or 2**63
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size that Spark can join without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a lookup's single source table is small enough to broadcast."""
    return _input_bytes(rows) <= _BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup if its single source table is small; else it is shuffled."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input is already read in enough partitions, so it is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = _input_bytes(rows) < num_cores * _SMALL_BYTES_PER_CORE
    return rows.repartition(num_cores, *keys) if is_small else rows


def task_count(*inputs: DataFrame) -> int:
    """Return the number of partitions to use for CPU-bound work.

    Adaptive query execution coalesces partitions by size, which would run such work on few cores.
    """
    spark = inputs[0].sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions_by_size = sum(map(_input_bytes, inputs)) // _MIN_BYTES_PER_TASK
    return max(
        min(shuffle_partitions, partitions_by_size),
        spark.sparkContext.defaultParallelism,
    )


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, without triggering a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
