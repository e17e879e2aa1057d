"""Capacity reports: headroom, rejections, and what-if analysis of occupancy limits and outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
    try_subtract,
    when,
)

from stowline.functions import capacity
from stowline.functions.categories import category_key
from stowline.functions.numbers import (
    to_exact_decimal,
    exact_sum,
    to_long_or_null,
    null_to_zero,
    total,
)
from stowline.operators import pairs, placement
from stowline.operators.history import score_by_history
from stowline.operators.warehouses import fill_missing_warehouses
from stowline.sources.tables import Source, Tables

LIMIT_PERCENTS = [70, 80, 90, 95, 100]


def placement_headroom(spark: SparkSession, source: Source) -> DataFrame:
    """Return the largest delivery each eligible warehouse can accept, for every product."""
    headroom = greatest(
        capacity.available_capacity(col("max_units"), col("stock")), lit(0)
    )
    product_headroom = F.sum(to_exact_decimal(col("headroom"))).over(
        Window.partitionBy("product_id")
    )
    return (
        placement.build_candidates(Tables.open(spark, source), None)
        .select(
            "product_id",
            "warehouse_id",
            "max_units",
            "stock",
            headroom.alias("headroom"),
        )
        .withColumn("product_headroom", to_long_or_null(product_headroom))
    )


def rejection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each warehouse's candidate pending receipts, those that fit, and rule violations."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    max_units = col("max_units")
    stock = col("stock")
    quantity = col("quantity")
    count_conditions = {
        "candidate_count": lit(True),
        "fit_count": quantity <= capacity.available_capacity(max_units, stock),
        **capacity.capacity_rule_violations(max_units, stock, quantity),
    }
    summary = (
        placement.join_receipts_by_product(
            placement.aggregate_demand(pending),
            placement.build_candidates(tables, pending),
        )
        .groupBy("warehouse_id")
        .agg(
            *(
                _sum_receipts_where(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return fill_missing_warehouses(summary, tables.warehouses)


def joint_overfill(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs that history-based placement overfills by checking each receipt independently."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    offers = placement.build_offers(
        score_by_history(tables, pending), "max_units", "stock"
    )
    max_units = col("max_units")
    stock = col("stock")
    incoming = col("incoming_units")
    return (
        placement.join_receipts_by_product(placement.aggregate_demand(pending), offers)
        .select("*", inline(F.slice(placement.offers_with_capacity(), 1, 1)))
        .groupBy("warehouse_id", "product_id")
        .agg(
            F.sum("receipt_count").alias("receipt_count"),
            _sum_units_where(lit(True)).alias("incoming_units"),
            F.max(max_units).alias("max_units"),
            F.max(stock).alias("stock"),
        )
        .withColumn(
            "occupancy", capacity.occupancy_after_delivery(max_units, stock, incoming)
        )
        .withColumn(
            "excess_units", stock + incoming - capacity.max_allowed_stock(max_units)
        )
        .where(col("excess_units") > 0)
        .withColumns(
            {
                name: to_long_or_null(col(name))
                for name in ("incoming_units", "excess_units")
            }
        )
    )


def occupancy_limit_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Count placeable pending receipts per category at each limit in ``LIMIT_PERCENTS``."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    available_by_limit = {
        f"rooms_{percent}": capacity.available_capacity(
            col("max_units"), col("stock"), percent
        )
        for percent in LIMIT_PERCENTS
    }
    per_product = (
        placement.build_candidates(tables, pending)
        .groupBy("product_id", category_key(col("category")).alias("category"))
        .agg(
            *(
                collect_list(available).alias(name)
                for name, available in available_by_limit.items()
            )
        )
    )
    fit_counts = [
        struct(
            lit(percent).alias("limit_percent"),
            size(F.filter(name, lambda available: col("quantity") <= available)).alias(
                "fitting"
            ),
        )
        for percent, name in zip(LIMIT_PERCENTS, available_by_limit, strict=True)
    ]
    is_placeable = col("fitting") > 0
    return (
        placement.join_receipts_by_product(
            placement.aggregate_demand(pending), per_product
        )
        .select("category", "quantity", "receipt_count", inline(array(*fit_counts)))
        .groupBy("category", "limit_percent")
        .agg(
            F.sum("receipt_count").alias("receipt_count"),
            F.sum(col("receipt_count") * col("fitting")).alias("fit_count"),
            _sum_receipts_where(is_placeable).alias("placeable_count"),
            to_long_or_null(_sum_units_where(is_placeable)).alias("placeable_units"),
        )
    )


def warehouse_outage_impact(spark: SparkSession, source: Source) -> DataFrame:
    """For each warehouse, count the pending receipts that fit only in that warehouse."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    offers = placement.build_offers(placement.build_candidates(tables, pending))
    fits_one_warehouse = size("fitting") == 1
    impact = (
        placement.join_receipts_by_product(placement.aggregate_demand(pending), offers)
        .withColumn("fitting", placement.offers_with_capacity())
        .withColumn("warehouse_id", explode("fitting.warehouse_id"))
        .groupBy("warehouse_id")
        .agg(
            F.sum("receipt_count").alias("fit_count"),
            _sum_receipts_where(fits_one_warehouse).alias("stranded_count"),
            count_distinct(when(fits_one_warehouse, col("product_id"))).alias(
                "stranded_products"
            ),
            _sum_units_where(fits_one_warehouse).alias("stranded_units"),
        )
    )
    impact = fill_missing_warehouses(impact, tables.warehouses)
    return impact.withColumn("stranded_units", to_long_or_null(impact.stranded_units))


def capacity_shortfall(spark: SparkSession, source: Source) -> DataFrame:
    """Return the smallest capacity increase needed to place each receipt blocked by capacity."""
    tables = Tables.open(spark, source)
    pending = placement.filter_pending(tables.receipts)
    offers = placement.build_offers(
        placement.build_candidates(tables, pending), "max_units", "stock"
    )

    def compute_increase(offer: Column) -> Column:
        required_units = capacity.required_capacity(offer["stock"], col("quantity"))
        extra_units = required_units - greatest(offer["max_units"], lit(0))
        return struct(
            extra_units.alias("extra"),
            offer["warehouse_id"].alias("id"),
            required_units.alias("to"),
        )

    return (
        placement.join_receipts_by_product(pending, offers)
        .where(col("quantity") > array_max("offers.room"))
        .withColumn("least", array_min(transform("offers", compute_increase)))
        .select(
            "receipt_id",
            "product_id",
            "quantity",
            col("least.id").alias("warehouse_id"),
            col("least.to").try_cast("long").alias("needed_max_units"),
            col("least.extra").try_cast("long").alias("extra_units"),
        )
    )


def warehouse_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return occupancy per warehouse, counting overfull pairs and stocked pairs with no capacity."""
    tables = Tables.open(spark, source)
    pair_facts = pairs.aggregate_pair_facts(
        pairs.capacity_facts(tables.capacities), pairs.stock_facts(tables.inventory)
    )
    max_units = null_to_zero("max_units")
    stock = null_to_zero("stock")
    has_capacity_limit = max_units > 0
    summary = pair_facts.groupBy("warehouse_id").agg(
        count_if(has_capacity_limit).alias("defined_pairs"),
        exact_sum(when(has_capacity_limit, max_units)).alias("capacity_units"),
        exact_sum(when(has_capacity_limit, stock)).alias("stock_units"),
        count_if(stock > capacity.max_allowed_stock(max_units)).alias("overfull_pairs"),
        count_if(~has_capacity_limit & (stock > 0)).alias("undefined_stocked_pairs"),
    )
    return fill_missing_warehouses(summary, tables.warehouses).select(
        "warehouse_id",
        "defined_pairs",
        *(
            to_long_or_null(col(name)).alias(name)
            for name in ("capacity_units", "stock_units")
        ),
        try_divide(col("stock_units").cast("double"), "capacity_units").alias(
            "occupancy"
        ),
        "overfull_pairs",
        "undefined_stocked_pairs",
    )


def below_minimum_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs below minimum stock, with their sales and pending replenishment units."""
    tables = Tables.open(spark, source)
    pair_facts = pairs.aggregate_pair_facts(
        pairs.capacity_facts(tables.capacities),
        pairs.stock_facts(tables.inventory),
        pairs.sales_facts(tables.sales_history),
    )
    pending = placement.filter_pending(tables.receipts)
    pending_units = pending.groupBy("product_id").agg(
        exact_sum("quantity").alias("pending_units")
    )
    min_units = col("min_units")
    stock = null_to_zero("stock")
    return (
        pair_facts.where((min_units > 0) & (stock < min_units))
        .join(pending_units, "product_id", "left")
        .select(
            "warehouse_id",
            "product_id",
            "min_units",
            stock.alias("stock"),
            try_subtract(min_units, stock).alias("missing_units"),
            to_long_or_null(col("units_sold")).alias("units_sold"),
            to_long_or_null(null_to_zero("pending_units")).alias("pending_units"),
        )
    )


def _sum_receipts_where(condition: Column) -> Column:
    return total(when(condition, col("receipt_count")))


def _sum_units_where(condition: Column) -> Column:
    return total(
        when(condition, col("receipt_count") * to_exact_decimal(col("quantity")))
    )
