"""Reports on warehouse category lists: product matches, near misses and the impact of revisions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from stowline.functions.categories import category_key, category_list_feature
from stowline.functions.numbers import null_to_zero, total
from stowline.functions.text import normalize_for_matching
from stowline.operators import pairs, placement
from stowline.operators.warehouses import accepted_tokens, listed_as_text
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.tables import Source, Tables

CURRENT, REVISED = "warehouses", "warehouse_lists"


def normalize_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each warehouse's current and revised category tokens with matching product counts."""
    tables = Tables.open(spark, source)
    product_counts = (
        tables.products.groupBy("category")
        .count()
        .groupBy(category_key(col("category")).alias("token"))
        .agg(F.sum("count").alias("product_count"))
    )
    return (
        _union_master_versions(tables, accepted_tokens)
        .join(product_counts, "token", "left")
        .select(
            "source",
            "warehouse_id",
            "token",
            null_to_zero("product_count").alias("product_count"),
        )
    )


def category_token(spark: SparkSession, source: Source) -> DataFrame:
    """Return each list's feature string, with counts of warehouses and training rows sharing it."""
    tables = Tables.open(spark, source)
    training_row_counts = (
        pairs.drop_null_ids(tables.receipts.select(*PAIR_KEYS))
        .distinct()
        .join(tables.products, "product_id", "left_semi")
        .groupBy("warehouse_id")
        .count()
    )
    token_window = Window.partitionBy("source", "model_token")
    return (
        _union_master_versions(tables, listed_as_text)
        .withColumn("model_token", category_list_feature(col("accepted_categories")))
        .join(training_row_counts, "warehouse_id", "left")
        .select(
            "source",
            "warehouse_id",
            "model_token",
            count("*").over(token_window).alias("sharing_count"),
            F.sum(null_to_zero("count")).over(token_window).alias("training_rows"),
        )
    )


def category_list_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return products that gain or lose a warehouse under the revised lists, with affected stock."""
    tables = Tables.open(spark, source)
    accepted_before = col("before")
    accepted_after = col("after")
    changes = (
        _union_master_versions(tables, accepted_tokens)
        .groupBy("token", "warehouse_id")
        .agg(
            bool_or(col("source") == CURRENT).alias("before"),
            bool_or(col("source") == REVISED).alias("after"),
        )
        .withColumn(
            "warehouses_after",
            count_if(accepted_after).over(Window.partitionBy("token")),
        )
        .where(accepted_before != accepted_after)
    )
    return (
        _with_pending_count(tables)
        .join(changes, category_key(col("category")) == col("token"))
        .join(
            pairs.aggregate_pair_facts(pairs.stock_facts(tables.inventory)),
            PAIR_KEYS,
            "left",
        )
        .select(
            *PAIR_KEYS,
            when(accepted_after, "gained").otherwise("lost").alias("change_kind"),
            null_to_zero("stock").alias("stock"),
            "pending_count",
            "warehouses_after",
        )
    )


def category_near_misses(spark: SparkSession, source: Source) -> DataFrame:
    """Find categories that fail to match a warehouse's list due to braces, padding or accents."""
    tables = Tables.open(spark, source)
    categories = (
        _with_pending_count(tables)
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            total("pending_count").alias("pending_count"),
        )
    )
    category = col("category")
    token = col("token")
    is_normalized_match = (
        normalize_for_matching(category) == normalize_for_matching(token)
    ) & (normalize_for_matching(token) != "")
    is_accepted = bool_or(token == category_key(category))
    return (
        categories.join(accepted_tokens(tables.warehouses), is_normalized_match)
        .groupBy("category", "warehouse_id", "product_count", "pending_count")
        .agg(F.min(token).alias("token"), is_accepted.alias("accepts"))
        .where(~col("accepts"))
        .select("category", "warehouse_id", "token", "product_count", "pending_count")
    )


def _union_master_versions(
    tables: Tables, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return pairs.union_by_name(
        *(
            transform(tables[source]).withColumn("source", lit(source))
            for source in (CURRENT, REVISED)
        )
    )


def _with_pending_count(tables: Tables) -> DataFrame:
    pending_counts = (
        placement.filter_pending(tables.receipts).groupBy("product_id").count()
    )
    return tables.products.join(pending_counts, "product_id", "left").select(
        "product_id", "category", null_to_zero("count").alias("pending_count")
    )
