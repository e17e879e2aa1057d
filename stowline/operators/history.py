"""Placement history: receipts whose product and warehouse both exist in the master tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowline.functions.numbers import null_to_zero
from stowline.operators.joins import join_skewed
from stowline.operators.pairs import aggregate_pair_facts, receipt_facts
from stowline.operators.placement import build_candidates
from stowline.operators.sizing import broadcast_if_small
from stowline.sources.tables import Tables


def filter_known_pairs(pairs: DataFrame, tables: Tables) -> DataFrame:
    """Keep the pairs whose product and warehouse both exist, and add the product's ``category``."""
    warehouse_ids = broadcast_if_small(tables.warehouses.select("warehouse_id"))
    return pairs.join(warehouse_ids, "warehouse_id", "left_semi").join(
        tables.products.select("product_id", "category"), "product_id"
    )


def past_placements(tables: Tables) -> DataFrame:
    """Return one row per known pair that has receipts, with ``category`` and ``receipt_count``."""
    return filter_known_pairs(
        aggregate_pair_facts(receipt_facts(tables.receipts)), tables
    )


def category_history(tables: Tables) -> DataFrame:
    """Sum ``receipt_count`` by raw ``category`` value and ``warehouse_id``."""
    return (
        past_placements(tables)
        .groupBy("category", "warehouse_id")
        .agg(F.sum("receipt_count").alias("receipt_count"))
    )


def score_by_history(tables: Tables, receipts: DataFrame) -> DataFrame:
    """Return candidates with each warehouse's share of the category's past receipts as ``score``."""
    category_total = F.sum("receipt_count").over(Window.partitionBy("category"))
    shares = category_history(tables).select(
        "category",
        "warehouse_id",
        (col("receipt_count") / category_total).alias("score"),
    )
    scored = join_skewed(
        build_candidates(tables, receipts), shares, ["category", "warehouse_id"], "left"
    )
    return scored.withColumn("score", null_to_zero("score"))
