"""Data quality checks for issues in the tables that the jobs would otherwise silently ignore."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    row_number,
    when,
)

from stowline.functions.capacity import available_capacity
from stowline.functions.categories import (
    category_key,
    category_tokens,
    is_category_present,
)
from stowline.functions.numbers import exact_sum, to_long_or_null, null_to_zero
from stowline.functions.text import strip
from stowline.operators import pairs
from stowline.operators.joins import join_skewed
from stowline.operators.numbering import number_within_group
from stowline.operators.placement import INVALID_QUANTITY, NO_CAPACITY, NO_CATEGORY
from stowline.operators.sizing import broadcast_if_small
from stowline.operators.skew import has_hot_key
from stowline.operators.updates import latest_requests
from stowline.sources.schemas import DELIVERY_KEYS, PAIR_KEYS
from stowline.sources.scratch import materialize
from stowline.sources.tables import Source, Tables

# The units column of each table that is keyed by product and warehouse.
UNIT_COLUMNS = {
    "receipts": "quantity",
    "capacities": "max_units",
    "inventory": "quantity",
    "sales_history": "quantity",
}
MASTER_TABLES = {"product_id": "products", "warehouse_id": "warehouses"}


def repeated_pair_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate product-warehouse keys in capacities and inventory, with min and max units."""
    tables = Tables.open(spark, source)

    def find_duplicate_keys(table: str) -> DataFrame:
        df = pairs.drop_null_ids(tables[table])
        units_col = UNIT_COLUMNS[table]
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(lit(table).alias("table_name"), "warehouse_id", "product_id")
            .agg(
                F.sum("count").alias("row_count"),
                count("*").alias("version_count"),
                F.min(units_col).alias("low_units"),
                F.max(units_col).alias("high_units"),
            )
            .where(col("row_count") > 1)
        )

    return find_duplicate_keys("capacities").union(find_duplicate_keys("inventory"))


def dangling_id_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report product and warehouse ids that are referenced but missing from their master tables."""
    tables = Tables.open(spark, source)

    def aggregate_references(table: str, column: str) -> DataFrame:
        total_units = to_long_or_null(exact_sum(UNIT_COLUMNS[table]))
        return (
            tables[table]
            .where(col(column).isNotNull())
            .groupBy(
                lit(table).alias("table_name"), lit(column).alias("column_name"), column
            )
            .agg(count("*").alias("row_count"), total_units.alias("units"))
        )

    def find_orphaned_ids(column: str) -> DataFrame:
        references = pairs.union_by_name(
            *(aggregate_references(table, column) for table in UNIT_COLUMNS)
        )
        return references.join(
            tables[MASTER_TABLES[column]], column, "left_anti"
        ).select(
            "table_name",
            "column_name",
            col(column).alias("missing_id"),
            "row_count",
            "units",
        )

    return pairs.union_by_name(*map(find_orphaned_ids, MASTER_TABLES))


def duplicate_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Report likely duplicates: receipts with the same product, quantity and day as an earlier one."""
    receipts = Tables.open(spark, source).receipts.dropna(subset=DELIVERY_KEYS)
    is_hot = has_hot_key(receipts, DELIVERY_KEYS)
    duplicates = _find_duplicates_in_small_groups(receipts.where(~is_hot)).unionByName(
        _find_duplicates_in_large_groups(receipts.where(is_hot))
    )
    return duplicates.select(
        "receipt_id",
        *DELIVERY_KEYS,
        "original_receipt_id",
        "copy_number",
        "other_warehouse"
    )


def unreachable_products(spark: SparkSession, source: Source) -> DataFrame:
    """Report products whose name or id prevents them from being booked from any document."""
    tables = Tables.open(spark, source)
    name = col("name")
    duplicate_name_counts = tables.products.groupBy("name").agg(
        (count("*") - 1).alias("namesakes")
    )
    reason = (
        when(name.isNull() | (name == ""), "no_name")
        .when((strip(name) != name) | name.contains("\n"), "untidy_name")
        .when(col("namesakes") > 0, "shared_name")
        .when(col("product_id") == 0, "zero_id")
    )
    return (
        join_skewed(
            tables.products,
            duplicate_name_counts.where(col("namesakes") > 0),
            "name",
            "left",
        )
        .withColumn("reason", reason)
        .where(col("reason").isNotNull())
        .join(tables.receipts.groupBy("product_id").count(), "product_id", "left")
        .select(
            "product_id",
            "name",
            "reason",
            null_to_zero("namesakes").alias("namesakes"),
            null_to_zero("count").alias("receipt_count"),
        )
    )


def past_assignment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the model's training assignments against current category lists and capacities."""
    tables = Tables.open(spark, source)
    assignment_counts = (
        tables.receipts.where(col("warehouse_id").isNotNull())
        .groupBy(*PAIR_KEYS, (null_to_zero("quantity") > 0).alias("needs_room"))
        .count()
    )
    lacks_capacity = col("needs_room") & (null_to_zero("max_units") <= 0)
    verdict = coalesce("fault", when(lacks_capacity, "capacity_undefined"), lit("ok"))
    warehouse_total = F.sum("receipt_count").over(Window.partitionBy("warehouse_id"))
    capacities = pairs.aggregate_pair_facts(pairs.capacity_facts(tables.capacities))
    return (
        _with_category_violation(
            assignment_counts.join(capacities, PAIR_KEYS, "left"), tables
        )
        .groupBy("warehouse_id", verdict.alias("verdict"))
        .agg(
            F.sum("count").alias("receipt_count"),
            count_distinct("product_id").alias("product_count"),
        )
        .withColumn("share", col("receipt_count") / warehouse_total)
    )


def update_request_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each receipt's latest update against the placement rules that updates bypass."""
    tables = Tables.open(spark, source)
    receipts = tables.receipts.drop("warehouse_id").withColumn("booked", lit(True))
    requests = latest_requests(tables.assignment_updates).select(
        "receipt_id", "latest.*"
    )
    pair_metrics = pairs.aggregate_pair_facts(
        pairs.capacity_facts(tables.capacities), pairs.stock_facts(tables.inventory)
    )
    checked_requests = _with_category_violation(
        requests.join(receipts, "receipt_id", "left"), tables
    )
    verdict = (
        when(col("booked").isNull(), "unknown_receipt")
        .when(col("fault").isNotNull(), col("fault"))
        .when(col("quantity").isNull(), INVALID_QUANTITY)
        .when(
            col("quantity")
            > available_capacity(null_to_zero("max_units"), null_to_zero("stock")),
            NO_CAPACITY,
        )
        .otherwise("ok")
    )
    return join_skewed(checked_requests, pair_metrics, PAIR_KEYS, "left").select(
        "receipt_id", "update_id", "warehouse_id", verdict.alias("verdict")
    )


def _find_duplicates_in_small_groups(receipts: DataFrame) -> DataFrame:
    """Find and number duplicates in one shuffle, which sends each group to a single task."""
    window = Window.partitionBy(*DELIVERY_KEYS).orderBy("receipt_id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    original_cols = {
        name: agg.over(unbounded_window)
        for name, agg in _first_receipt_aggregates().items()
    }
    duplicates = _select_duplicates(receipts.withColumns(original_cols))
    return duplicates.withColumn("copy_number", row_number().over(window).cast("long"))


def _find_duplicates_in_large_groups(receipts: DataFrame) -> DataFrame:
    """Find and number duplicates in several shuffles, which spread each group across tasks."""
    receipts = materialize(receipts, "hot-receipts")
    original_cols = (
        agg.alias(name) for name, agg in _first_receipt_aggregates().items()
    )
    originals = (
        receipts.groupBy(*DELIVERY_KEYS)
        .agg(count("*").alias("bookings"), *original_cols)
        .where(col("bookings") > 1)
    )
    # Materialize so Spark knows the originals are small before the shuffle; otherwise it would not
    # split a skewed group.
    duplicates = _select_duplicates(
        join_skewed(receipts, materialize(originals, "originals"), DELIVERY_KEYS)
    )
    return number_within_group(
        duplicates, ["original_receipt_id"], "receipt_id", "copy_number"
    )


def _first_receipt_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the id and warehouse of a group's first receipt."""
    return {
        "original_receipt_id": F.min("receipt_id"),
        "original_warehouse_id": min_by("warehouse_id", "receipt_id"),
    }


def _select_duplicates(with_original: DataFrame) -> DataFrame:
    warehouse_differs = coalesce(
        col("warehouse_id") != col("original_warehouse_id"), lit(False)
    )
    return with_original.where(col("receipt_id") != col("original_receipt_id")).select(
        "receipt_id",
        *DELIVERY_KEYS,
        "original_receipt_id",
        warehouse_differs.alias("other_warehouse")
    )


def _with_category_violation(placements: DataFrame, tables: Tables) -> DataFrame:
    """Add ``fault``: the reason the warehouse cannot accept the product, or null if it can."""
    warehouse_tokens = tables.warehouses.select(
        "warehouse_id", category_tokens(col("accepted_categories")).alias("tokens")
    )
    violation = (
        when(col("tokens").isNull(), "unknown_warehouse")
        .when(~is_category_present(col("category")), NO_CATEGORY)
        .when(~array_contains("tokens", category_key(col("category"))), "not_accepted")
    )
    return (
        join_skewed(placements, tables.products, "product_id", "left")
        .join(broadcast_if_small(warehouse_tokens), "warehouse_id", "left")
        .select(*placements.columns, violation.alias("fault"))
    )
