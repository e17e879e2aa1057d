"""Capacity rules for a (warehouse, product) pair.

A delivery fits if it leaves the pair at most 95% full. Without a positive capacity, only
deliveries of zero or fewer units fit. Both rules reduce to one threshold per pair: a quantity fits
if and only if it is at most ``available_capacity``. Callers must replace null inputs with 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    lit,
    pmod,
    try_add,
    try_subtract,
    when,
)

from stowline.functions.numbers import LONG_MAX, to_exact_decimal, integer_divide

LIMIT_PERCENT = 95


def max_allowed_stock(
    max_units: Column, percent: Column | int = LIMIT_PERCENT
) -> Column:
    """Return the maximum stock allowed for a pair, or null if capacity is not positive."""
    hundreds = integer_divide(max_units, 100)
    remainder = max_units % 100
    return when(
        max_units > 0, hundreds * percent + integer_divide(remainder * percent, 100)
    )


def available_capacity(
    max_units: Column, stock: Column, percent: Column | int = LIMIT_PERCENT
) -> Column:
    """Return the largest quantity that fits; negative if the pair is already over the limit."""
    return when(
        max_units > 0,
        _saturating_subtract(max_allowed_stock(max_units, percent), stock),
    ).otherwise(0)


def free_space(max_units: Column, stock: Column) -> Column:
    """Return capacity minus stock as an exact decimal, or null if capacity is not positive."""
    return when(max_units > 0, to_exact_decimal(max_units) - stock)


def occupancy_after_delivery(
    max_units: Column, stock: Column, quantity: Column
) -> Column:
    """Return the occupancy ratio after the delivery, or null if capacity is not positive."""
    approx_sum = stock.cast("double") + quantity
    return when(
        max_units > 0, coalesce(try_add(stock, quantity), approx_sum) / max_units
    )


def capacity_rule_violations(
    max_units: Column, stock: Column, quantity: Column
) -> dict[str, Column]:
    """Map each rejection reason, in reporting order, to the condition that triggers it."""
    has_capacity = max_units > 0
    return {
        "over_occupancy": has_capacity
        & (quantity > available_capacity(max_units, stock)),
        "insufficient_space": has_capacity
        & (quantity > _saturating_subtract(max_units, stock)),
        "capacity_undefined": ~has_capacity & (quantity > 0),
    }


def format_rejection_reasons(
    max_units: Column, stock: Column, quantity: Column
) -> Column:
    """Return the violated rules as a comma-separated string, empty if the delivery fits."""
    violations = capacity_rule_violations(max_units, stock, quantity)
    return concat_ws(
        ",", *(when(condition, rule) for rule, condition in violations.items())
    )


def required_capacity(stock: Column, quantity: Column) -> Column:
    """Return the smallest positive capacity at which the delivery fits, as an exact decimal."""
    scaled = (stock.cast("decimal(20,0)") + quantity) * 100 + (LIMIT_PERCENT - 1)
    required = (scaled - pmod(scaled, lit(LIMIT_PERCENT))) / LIMIT_PERCENT
    return greatest(required.cast("decimal(22,0)"), lit(1))


def _saturating_subtract(units: Column, stock: Column) -> Column:
    """Return ``units - stock``, clamped to ``LONG_MAX`` on overflow. Requires units >= 0."""
    return coalesce(try_subtract(units, stock), lit(LONG_MAX))
