"""Pending receipt queries: backlog, capacity checks and history-based warehouse assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    posexplode,
    when,
)

from stowline.functions import capacity
from stowline.functions.categories import is_category_present
from stowline.functions.numbers import to_exact_decimal, exact_sum, to_long_or_null
from stowline.operators import placement
from stowline.operators.history import score_by_history
from stowline.operators.joins import join_skewed
from stowline.operators.reservation import reserve_capacity
from stowline.operators.warehouses import filter_unaccepted
from stowline.sources.tables import Source, Tables

OVERDUE_AFTER_DAYS = 30
FALLBACK_CHOICES = 3


def pending_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return backlog size and age per category; overdue is relative to the latest receipt date."""
    tables = Tables.open(spark, source)
    latest_date = tables.receipts.agg(F.max("received_on")).scalar()
    per_product = (
        placement.filter_pending(tables.receipts)
        .withColumn(
            "overdue", datediff(latest_date, "received_on") > OVERDUE_AFTER_DAYS
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("receipt_count"),
            exact_sum("quantity").alias("units"),
            F.min("received_on").alias("oldest_on"),
            count_if("overdue").alias("overdue_count"),
        )
    )
    return (
        per_product.join(tables.products, "product_id", "left")
        .groupBy(coalesce("category", lit("")).alias("category"))
        .agg(
            F.sum("receipt_count").alias("receipt_count"),
            count("product_id").alias("product_count"),
            to_long_or_null(F.sum("units")).alias("units"),
            F.min("oldest_on").alias("oldest_on"),
            F.sum("overdue_count").alias("overdue_count"),
        )
    )


def unplaceable_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending receipts whose category is missing or not accepted by any warehouse."""
    tables = Tables.open(spark, source)
    product_categories = tables.products.select("product_id", "category")
    pending = join_skewed(
        placement.filter_pending(tables.receipts),
        product_categories,
        "product_id",
        "left",
    )
    reason = when(
        is_category_present(col("category")), placement.NO_ACCEPTING_WAREHOUSE
    )
    return filter_unaccepted(pending, tables.warehouses).select(
        "receipt_id",
        "product_id",
        "quantity",
        "category",
        reason.otherwise(placement.NO_CATEGORY).alias("reason"),
    )


def capacity_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return projected stock and rule violations per pending receipt and accepting warehouse."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    max_units = col("max_units")
    stock = col("stock")
    quantity = col("quantity")
    return placement.join_receipts_by_product(
        pending, placement.build_candidates(tables, pending)
    ).select(
        "receipt_id",
        "warehouse_id",
        (to_exact_decimal(stock) + quantity).alias("units_after"),
        capacity.occupancy_after_delivery(max_units, stock, quantity).alias(
            "occupancy"
        ),
        capacity.free_space(max_units, stock).alias("free_space"),
        capacity.format_rejection_reasons(max_units, stock, quantity).alias("reasons"),
        (quantity <= capacity.available_capacity(max_units, stock)).alias("fits"),
    )


def best_warehouse_by_history(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each pending receipt to its category's most frequent warehouse that has capacity."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    decisions = placement.decide_placements(
        pending, tables, score_by_history(tables, pending)
    )
    return decisions.select("receipt_id", "status", "warehouse_id", "score")


def fallback_warehouses(spark: SparkSession, source: Source) -> DataFrame:
    """List up to three warehouses with capacity per pending receipt, ranked by history score."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    offers = placement.build_offers(
        score_by_history(tables, pending), "score", "max_units", "stock"
    )
    top_offers = posexplode(
        F.slice(placement.offers_with_capacity(), 1, FALLBACK_CHOICES)
    )
    offer = col("offer")
    occupancy = capacity.occupancy_after_delivery(
        offer["max_units"], offer["stock"], col("quantity")
    )
    return (
        placement.join_receipts_by_product(pending, offers)
        .select("receipt_id", "quantity", top_offers.alias("position", "offer"))
        .select(
            "receipt_id",
            (col("position") + 1).alias("choice"),
            "offer.warehouse_id",
            "offer.score",
            occupancy.alias("occupancy"),
        )
    )


def assign_with_reservation(spark: SparkSession, source: Source) -> DataFrame:
    """Assign receipts by history score in booking order, reserving capacity to avoid overfilling."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    return reserve_capacity(pending, tables, score_by_history(tables, pending))
