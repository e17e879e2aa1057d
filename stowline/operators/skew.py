"""Detect hot keys that would overload a single task in a regular shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, count, lit, pmod, xxhash64

_BUCKETS_PER_PARTITION = 64
# A bucket is hot if its row count exceeds this multiple of the mean.
_HOT_KEY_RATIO = 4
# A task can easily handle this many rows, regardless of their share of the table.
_MIN_HOT_KEY_ROWS = 1000
# Pre-aggregating before a join adds a shuffle, so it only pays off if it halves the row count.
_ROWS_PER_PARTIAL_SUM = 2
# Estimation errors cancel out across buckets, so each can use a small, low-precision sketch.
_BUCKET_ERROR = 0.2


def has_hot_key(
    df: DataFrame, keys: Sequence[str], summed_by: Sequence[str] = ()
) -> Column:
    """Return a predicate that matches the hot keys of ``df``, with a few false positives.

    The predicate is never null. A key it does not match fills at most 1/16 of an average shuffle
    partition. Rows are counted by hash bucket, so little data is shuffled and the collected result
    scales with the number of partitions rather than the number of keys.

    ``summed_by`` optionally names the columns by which hot-key rows will be pre-aggregated. If
    pre-aggregation would also pay off for the remaining rows, all keys are treated as hot.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_count = count("*")
    group_count = (
        approx_count_distinct(xxhash64(*summed_by), _BUCKET_ERROR)
        if summed_by
        else row_count
    )
    bucket_stats = (
        df.groupBy(bucket)
        .agg(row_count, group_count)
        .toDF("bucket", "size", "sums")
        .collect()
    )
    threshold = max(
        _HOT_KEY_RATIO * sum(row.size for row in bucket_stats) / num_buckets,
        _MIN_HOT_KEY_ROWS,
    )
    cold_buckets = [row for row in bucket_stats if row.size <= threshold]
    if sum(row.size for row in cold_buckets) > _ROWS_PER_PARTIAL_SUM * sum(
        row.sums for row in cold_buckets
    ):
        return lit(True)
    return bucket.isin([row.bucket for row in bucket_stats if row.size > threshold])
