"""Column expressions that find regex matches and their offsets without leaving the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_PREFIX_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark would recompute it per use in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return prefix sums with a leading zero. Blocks avoid copying long arrays at every step."""

    def add_value(totals: Column, value: Column) -> Column:
        return array_append(totals, element_at(totals, -1) + value)

    def scan(items: Column) -> Column:
        def add_block(blocks: Column, start: Column) -> Column:
            carry = F.slice(element_at(blocks, -1), -1, 1)
            totals = aggregate(
                F.slice(items, start + 1, _PREFIX_SUM_BLOCK_SIZE), carry, add_value
            )
            return array_append(blocks, F.slice(totals, 2, _PREFIX_SUM_BLOCK_SIZE))

        initial = array(array(lit(0))).cast("array<array<long>>")
        block_starts = sequence(lit(0), size(items), lit(_PREFIX_SUM_BLOCK_SIZE))
        return flatten(aggregate(block_starts, initial, add_block))

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are zero-based, in code points, and ``end`` is exclusive. The pattern must not match
    the empty string.
    """

    def locate_matches(matches: Column) -> Column:
        def build_spans(end_offsets: Column) -> Column:
            return transform(
                matches,
                lambda match, i: struct(
                    (end_offsets[i + 1] - length(match)).alias("start"),
                    end_offsets[i + 1].alias("end"),
                    match.alias("value"),
                ),
            )

        # Most texts have no match, so skip the second regex scan for those.
        gaps = split(when(size(matches) > 0, text).otherwise(""), pattern)
        leading_gaps = F.slice(gaps, 1, size(matches))
        lengths = zip_with(
            leading_gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return let(prefix_sums(lengths), build_spans)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
