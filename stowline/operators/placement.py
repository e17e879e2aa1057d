"""Assign a warehouse to each receipt.

Category acceptance, available capacity and score depend only on the product and the warehouse, not
on the receipt. They are computed once per *candidate* (a product and a warehouse that accepts it)
and aggregated into one ranked array of *offers* per product. Receipts then need a single join, and
each takes the first offer with enough capacity. Array size is bounded by the number of warehouses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    sort_array,
    struct,
    when,
)

from stowline.functions import capacity
from stowline.functions.categories import is_category_present
from stowline.operators.joins import join_skewed, prefilter_by_keys
from stowline.operators.pairs import (
    capacity_facts,
    aggregate_pair_facts,
    union_by_name,
    stock_facts,
)
from stowline.operators.warehouses import with_acceptance, with_accepting_warehouses
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.tables import Tables

ASSIGNED = "assigned"
NO_CATEGORY = "no_category"
NO_ACCEPTING_WAREHOUSE = "no_accepting_warehouse"
INVALID_QUANTITY = "invalid_quantity"
NO_CAPACITY = "no_capacity"


def filter_pending(receipts: DataFrame) -> DataFrame:
    """Return the unassigned receipts, dropping the null ``warehouse_id`` column."""
    return receipts.where(col("warehouse_id").isNull()).drop("warehouse_id")


def aggregate_demand(receipts: DataFrame) -> DataFrame:
    """Count receipts per ``product_id`` and ``quantity``, which together determine placement."""
    return receipts.groupBy("product_id", "quantity").agg(
        count("*").alias("receipt_count")
    )


def build_candidates(
    tables: Tables, product_filter: DataFrame | None, *extra_facts: DataFrame
) -> DataFrame:
    """Return one row per product and accepting warehouse, with ``category`` and the pair's metrics.

    ``product_filter`` restricts the result to its product ids; ``None`` selects all products.
    The metrics are capacity, stock and any ``extra_facts``, with missing values filled with 0.
    Facts for other products are filtered out at the scan, so a small batch shuffles little data.
    """
    products = tables.products.select("product_id", "category")
    facts = union_by_name(
        capacity_facts(tables.capacities), stock_facts(tables.inventory), *extra_facts
    )
    if product_filter is not None:
        product_ids = product_filter.select("product_id")
        products = prefilter_by_keys(products, product_ids).join(
            product_ids.distinct(), "product_id", "left_semi"
        )
        facts = prefilter_by_keys(facts, product_ids)
    pair_metrics = aggregate_pair_facts(facts)
    return (
        with_accepting_warehouses(products, tables.warehouses)
        .join(pair_metrics, PAIR_KEYS, "left")
        .fillna(0, [name for name in pair_metrics.columns if name not in PAIR_KEYS])
    )


def filter_feasible_candidates(
    candidates: DataFrame, receipts: DataFrame, percent: int = capacity.LIMIT_PERCENT
) -> DataFrame:
    """Keep the candidates with capacity for at least one receipt; the rest need no scoring."""
    min_quantities = receipts.groupBy(col("product_id").alias("wanted_id")).agg(
        F.min("quantity").alias("smallest")
    )
    has_capacity = col("smallest") <= capacity.available_capacity(
        col("max_units"), col("stock"), percent
    )
    return candidates.join(
        min_quantities,
        (col("product_id") == col("wanted_id")) & has_capacity,
        "left_semi",
    )


def join_receipts_by_product(receipts: DataFrame, by_product: DataFrame) -> DataFrame:
    """Join receipts with a non-null quantity to their product's candidates or offers."""
    return join_skewed(
        receipts.where(col("quantity").isNotNull()), by_product, "product_id"
    )


def build_offers(
    candidates: DataFrame, *extra_cols: str, percent: int = capacity.LIMIT_PERCENT
) -> DataFrame:
    """Collect each product's candidates into a sorted ``offers`` array.

    Each offer holds ``warehouse_id``, ``room`` (available capacity) and ``extra_cols``. Offers are
    sorted by descending ``score``, if that column exists, then by ascending warehouse id.
    """
    rank_cols = [(-col("score")).alias("rank")] if "score" in candidates.columns else []
    available = capacity.available_capacity(
        col("max_units"), col("stock"), percent
    ).alias("room")
    offer = struct(*rank_cols, "warehouse_id", available, *extra_cols)
    return candidates.groupBy("product_id").agg(
        sort_array(collect_list(offer)).alias("offers")
    )


def offers_with_capacity() -> Column:
    """Filter a row's ``offers`` to those with capacity for its ``quantity``, preserving order."""
    return F.filter("offers", lambda offer: col("quantity") <= offer["room"])


def with_offers(
    receipts: DataFrame, tables: Tables, product_offers: DataFrame
) -> DataFrame:
    """Add ``offers`` and ``obstacle``, the reason to reject a receipt regardless of capacity."""
    products = prefilter_by_keys(tables.products, receipts.select("product_id"))
    product_lookup = (
        with_acceptance(
            products.where(is_category_present(col("category"))), tables.warehouses
        )
        .select("product_id", "accepted")
        .join(product_offers, "product_id", "left")
    )
    rejection_reason = (
        when(col("accepted").isNull(), NO_CATEGORY)
        .when(~col("accepted"), NO_ACCEPTING_WAREHOUSE)
        .when(col("quantity").isNull(), INVALID_QUANTITY)
    )
    joined = join_skewed(receipts, product_lookup, "product_id", "left")
    return joined.select(
        *receipts.columns, "offers", rejection_reason.alias("obstacle")
    )


def capacity_status(warehouse_id: Column) -> Column:
    """Return an eligible receipt's status: ``NO_CAPACITY`` for a null id, else ``ASSIGNED``."""
    return when(warehouse_id.isNull(), NO_CAPACITY).otherwise(ASSIGNED)


def select_best_offer(receipts_with_offers: DataFrame) -> DataFrame:
    """Replace ``obstacle`` with ``status`` and the best offer's ``warehouse_id`` and ``score``."""
    return receipts_with_offers.withColumn(
        "best", get(offers_with_capacity(), 0)
    ).select(
        *receipts_with_offers.drop("obstacle").columns,
        coalesce("obstacle", capacity_status(col("best.warehouse_id"))).alias("status"),
        "best.warehouse_id",
        "best.score",
    )


def decide_placements(
    receipts: DataFrame,
    tables: Tables,
    scored_candidates: DataFrame,
    percent: int = capacity.LIMIT_PERCENT,
) -> DataFrame:
    """Add ``status`` and the ``warehouse_id`` and ``score`` of the best candidate with capacity.

    Each receipt is evaluated independently against current stock; no capacity is reserved.
    """
    receipts_with_offers = with_offers(
        receipts, tables, build_offers(scored_candidates, "score", percent=percent)
    )
    return select_best_offer(receipts_with_offers).drop("offers")
