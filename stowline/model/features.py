"""The model's six input features, built for historical placements and for candidates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowline.functions.capacity import LIMIT_PERCENT
from stowline.functions.numbers import EXACT_DECIMAL, null_to_zero
from stowline.operators import pairs, placement
from stowline.operators.history import filter_known_pairs
from stowline.operators.warehouses import with_accepted_categories
from stowline.sources.schemas import LONG, PAIR_KEYS, TEXT, schema_of
from stowline.sources.tables import Tables

NUMERIC_FEATURES = ["max_units", "min_units", "stock", "units_sold"]
TEXT_FEATURES = ["category", "accepted_categories"]

TRAINING_SCHEMA = schema_of(
    product_id=LONG,
    category=TEXT,
    warehouse_id=LONG,
    accepted_categories=TEXT,
    max_units=LONG,
    min_units=LONG,
    stock=LONG,
    units_sold=EXACT_DECIMAL,
)


def build_training_rows(tables: Tables, plain_sales: bool = False) -> DataFrame:
    """Build one feature row per product-warehouse pair with receipts, labelled by ``warehouse_id``.

    By default ``units_sold`` is the pair's total sales multiplied by its receipt count, whereas
    candidates are scored on the plain total. Set ``plain_sales`` to train on the plain total too.
    Both are exact, even for values that would overflow 64 bits.
    """
    activity = [
        pairs.sales_facts(tables.sales_history),
        pairs.receipt_facts(tables.receipts),
    ]
    return build_training_rows_from_activity(
        pairs.union_by_name(*activity), tables, plain_sales
    )


def build_training_rows_from_activity(
    activity: DataFrame, tables: Tables, plain_sales: bool = False
) -> DataFrame:
    """Like ``build_training_rows``, but from given ``units_sold`` and ``receipt_count`` facts."""
    pair_facts = pairs.aggregate_pair_facts(
        activity,
        pairs.capacity_facts(tables.capacities),
        pairs.stock_facts(tables.inventory),
    )
    units_sold = col("units_sold") * (1 if plain_sales else col("receipt_count"))
    received_pairs = filter_known_pairs(
        pair_facts.where(col("receipt_count") > 0), tables
    )
    return (
        with_accepted_categories(received_pairs, tables.warehouses)
        .withColumns({"stock": null_to_zero("stock"), "units_sold": units_sold})
        .select(*TRAINING_SCHEMA.names)
    )


def build_candidate_rows(tables: Tables, products: DataFrame | None) -> DataFrame:
    """Build features for each product (all if ``None``) in each warehouse that accepts it."""
    candidates = placement.build_candidates(
        tables, products, pairs.sales_facts(tables.sales_history)
    )
    return with_accepted_categories(candidates, tables.warehouses).select(
        *PAIR_KEYS, *TEXT_FEATURES, *NUMERIC_FEATURES
    )


def build_pending_candidate_rows(tables: Tables) -> DataFrame:
    """Build candidate rows for the products that have a pending receipt."""
    return build_candidate_rows(tables, placement.filter_pending(tables.receipts))


def build_feasible_candidate_rows(
    tables: Tables, receipts: DataFrame, limit_percent: int = LIMIT_PERCENT
) -> DataFrame:
    """Build candidate rows only for pairs with capacity for at least one of the receipts."""
    return placement.filter_feasible_candidates(
        build_candidate_rows(tables, receipts), receipts, limit_percent
    )
