"""Deterministic sampling based on content hashes, so reruns and task retries give the same result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """Hash the columns to a uniformly distributed number in [0, 1). Equal inputs hash equally."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / 2.0**53


def sample_excerpt(text: Column, num_chars: int) -> Column:
    """Return ``num_chars`` characters from a pseudorandom offset, or the whole text if it is shorter."""
    num_offsets = greatest(length(text) - num_chars, lit(0)) + 1
    return substring(
        text, (pmod(xxhash64(text), num_offsets) + 1).cast("int"), num_chars
    )


def sample_distinct(df: DataFrame, size: int, seed: int) -> list:
    """Uniformly sample at most ``size`` distinct values from a single-column DataFrame."""
    hashed_df = df.toDF("value").withColumn("draw", uniform_hash(seed, "value"))
    distinct_count = hashed_df.agg(approx_count_distinct("draw")).first()[0]
    # Prefilter so that the number of rows to sort stays close to the sample size.
    candidates_df = hashed_df.where(col("draw") * distinct_count < 2 * size).distinct()
    return [row.value for row in candidates_df.orderBy("draw").take(size)]
