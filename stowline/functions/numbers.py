"""Arithmetic helpers that treat nulls as zero and preserve integer precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    shiftright,
    try_divide,
    unix_micros,
)
from pyspark.sql.types import DecimalType

# Wide enough to hold sums and products of 64-bit integers without overflow.
EXACT_DECIMAL = DecimalType(38, 0)
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
_PART_BITS = 21


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Aggregate: sum the non-null counts or exact decimals, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def exact_sum(value: Column | str) -> Column:
    """Aggregate: like ``total`` for 64-bit integers, but as ``EXACT_DECIMAL`` to avoid overflow.

    Values are summed in three 21-bit parts, which is much faster than summing decimals.
    """
    low, middle, high = (shiftright(value, part * _PART_BITS) for part in range(3))
    base = 2**_PART_BITS
    result = total(high).cast(EXACT_DECIMAL)
    for part in (middle, low):
        result = result * base + total(part.bitwiseAND(base - 1))
    return result


def to_exact_decimal(value: Column) -> Column:
    return value.cast(EXACT_DECIMAL)


def to_long_or_null(value: Column) -> Column:
    """Cast an exact decimal to long for reporting. Overflow yields null, never a clamped value."""
    return value.try_cast("long")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return null_to_zero(try_divide(numerator, denominator))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(integer_divide(midnight, MICROS_PER_DAY).cast("int"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    return integer_divide(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)
