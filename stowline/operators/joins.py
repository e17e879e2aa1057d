"""Skew-tolerant joins, and a Bloom filter that drops most non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from stowline.operators.sizing import max_result_bytes

_FILTER_ROWS = 2**21
_MAX_FILTER_BYTES = 2**32
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 4
_ROUTE_COLUMN = "join_route"


def join_skewed(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``facts``, which may have hot keys, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup side if it is small enough. Otherwise adaptive query execution (AQE)
    splits each skewed fact partition and replicates the matching lookup rows. However, AQE silently
    skips a join that shares its partitioning with an adjacent aggregation or join. Adding a hash
    of the join keys as an extra key forces dedicated shuffles, so this join is always eligible for
    skew optimization.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(facts.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"The keys {keys} must have the same types on both sides to hash alike"
        )
    key_hash = F.hash(*keys)
    return (
        facts.withColumn(_ROUTE_COLUMN, key_hash)
        .join(lookup.withColumn(_ROUTE_COLUMN, key_hash), [*keys, _ROUTE_COLUMN], how)
        .drop(_ROUTE_COLUMN)
    )


class KeyBloomFilter:
    """A Bloom filter built from a single-column DataFrame and applied map-side, without a shuffle.

    It has at most ``num_words`` 64-bit words, so it can be broadcast regardless of the key count.
    There are no false negatives, even for null keys. At the default size the false positive rate is
    about 0.5% for 10 million keys and 12% for 30 million, so it must be followed by an exact join.
    """

    def __init__(self, keys: DataFrame, num_words: int = _FILTER_ROWS):
        (field,) = keys.schema
        self._type = field.dataType
        self._words = num_words
        self._lanes = -(-num_words // _FILTER_ROWS)
        row_index, lane, mask = self._locate(keys[0])
        words_df = (
            keys.groupBy(row_index, lane).agg(bit_or(mask)).toDF("word", "lane", "bits")
        )
        if self._lanes == 1:
            self._table = words_df.select("word", array("bits").alias("bits"))
        else:
            # Each row has several words of memory overhead, so large filters pack many words per row.
            bits_by_lane = map_from_entries(collect_list(struct("lane", "bits")))
            lanes = transform(
                sequence(lit(0), lit(self._lanes - 1)), lambda i: bits_by_lane[i]
            )
            self._table = words_df.groupBy("word").agg(lanes.alias("bits"))

    @classmethod
    def fitted(cls, keys: DataFrame) -> KeyBloomFilter:
        """Size a filter for materialized keys, up to a quarter of ``spark.driver.maxResultSize``."""
        max_bytes = min(max_result_bytes(keys.sparkSession) // 4, _MAX_FILTER_BYTES)
        return cls(keys, min(keys.count() // _KEYS_PER_WORD, max_bytes // 8) + 1)

    def possible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is in the filter, including false positives."""
        return self._probe(df, key, "left_semi")

    def absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return the exact complement of ``possible``: rows whose key is definitely absent."""
        return self._probe(df, key, "left_anti")

    def _probe(self, df: DataFrame, key: str, how: str) -> DataFrame:
        row_index, lane, mask = self._locate(df[key].cast(self._type))
        filter_df = broadcast(self._table)
        all_bits_set = filter_df.bits[lane].bitwiseAND(mask) == mask
        return df.join(filter_df, (filter_df.word == row_index) & all_bits_set, how)

    def _locate(self, key: Column) -> tuple[Column, Column, Column]:
        """Return the row index and lane (array index) of a key's word, and the key's bitmask."""
        key_hash = xxhash64(key)
        one = lit(1).cast("long")
        mask = lit(0).cast("long")
        for i in range(1, _BITS_PER_KEY + 1):
            bit_index = (
                shiftrightunsigned(key_hash, 64 - 6 * i).bitwiseAND(63).cast("int")
            )
            mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
        word_index = pmod(key_hash, lit(self._words))
        return word_index % _FILTER_ROWS, (word_index / _FILTER_ROWS).cast("int"), mask


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows with no match in the same-named column of ``keys``, without shuffling ``df``."""
    return KeyBloomFilter(keys).possible(df, keys.columns[0])
