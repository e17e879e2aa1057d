"""Measures aggregated by (product, warehouse) pair.

Capacities, stock, sales and past receipts are all keyed by the pair. Instead of aggregating each
and joining the results, they are unioned and aggregated together. This needs only one shuffle, and
map-side partial aggregation reduces a hot product to a few rows per task beforehand.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField

from stowline.functions.numbers import EXACT_DECIMAL, exact_sum, total
from stowline.sources.schemas import PAIR_KEYS


def capacity_facts(capacities: DataFrame) -> DataFrame:
    return capacities.select(*PAIR_KEYS, "max_units", "min_units")


def stock_facts(inventory: DataFrame) -> DataFrame:
    return inventory.select(*PAIR_KEYS, col("quantity").alias("stock"))


def sales_facts(sales: DataFrame) -> DataFrame:
    return sales.select(*PAIR_KEYS, col("quantity").alias("units_sold"))


def receipt_facts(receipts: DataFrame) -> DataFrame:
    return receipts.select(*PAIR_KEYS, lit(1).cast("long").alias("receipt_count"))


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.where(col("product_id").isNotNull() & col("warehouse_id").isNotNull())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def aggregate_pair_facts(*facts: DataFrame) -> DataFrame:
    """Aggregate the facts to one row per pair. Missing capacity limits and stock remain null."""
    unioned_df = drop_null_ids(union_by_name(*facts))
    aggregates = [
        _aggregate_measure(field).alias(field.name)
        for field in unioned_df.drop(*PAIR_KEYS).schema
    ]
    return unioned_df.groupBy(*PAIR_KEYS).agg(*aggregates)


def _aggregate_measure(field: StructField) -> Column:
    """Sum sales and receipt counts. For other measures, resolve duplicate pairs by taking the max."""
    match field.name:
        case "units_sold" if field.dataType != EXACT_DECIMAL:
            return exact_sum(field.name)
        case "units_sold" | "receipt_count":
            return total(field.name)
    return F.max(field.name)
