"""Posting job: apply requested moves to stock so that placement sees the remaining capacity.

The ledger commits moves together with the updates that cause them, and the stock table records the
last posted ledger commit as a high-water mark. Each move is therefore applied exactly once, even if
a run fails between the two writes.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stowline.functions.numbers import (
    EXACT_DECIMAL,
    to_exact_decimal,
    null_to_zero,
    total,
)
from stowline.jobs.assign import apply_updates
from stowline.operators import pairs
from stowline.sources.schemas import LONG, PAIR_KEYS, schema_of
from stowline.sources.tables import Tables
from stowline.sources.written import UPSERT, TableSpec, VersionedTable, open_ledger

log = logging.getLogger(__name__)

STOCK_LAYOUT = TableSpec(
    PAIR_KEYS,
    schema_of(
        warehouse_id=LONG,
        product_id=LONG,
        stock_before=LONG,
        units_in=EXACT_DECIMAL,
        units_out=EXACT_DECIMAL,
        stock_after=EXACT_DECIMAL,
    ),
)


def post_updates(tables: Tables, ledger_dir: str, stock_dir: str) -> VersionedTable:
    """Apply the assignment updates to the ledger, then post all unposted moves to stock."""
    ledger = open_ledger(ledger_dir, tables.receipts)
    apply_updates(ledger, tables.assignment_updates)
    opening_stock = tables.inventory.withColumnRenamed("quantity", "stock_before").to(
        STOCK_LAYOUT.schema
    )
    stock = VersionedTable(tables.spark, stock_dir, STOCK_LAYOUT).start_from(
        _compute_balances(opening_stock)
    )
    last_posted = max(
        (int(commit.tag) for commit in stock.commits if commit.kind == UPSERT),
        default=0,
    )
    if unposted := [
        commit for commit in ledger.filed("moves") if commit.number > last_posted
    ]:
        stock.upsert(
            _after(ledger.reports("moves", unposted), stock), str(unposted[-1].number)
        )
        log.info("Posted the moves to %s", stock.commits[-1].folder)
    return stock


def stock_to_inventory(stock: VersionedTable) -> DataFrame:
    """Project the posted stock onto the inventory schema used by the placement jobs."""
    return stock.read().select(*PAIR_KEYS, col("stock_after").alias("quantity"))


def _after(moves: DataFrame, stock: VersionedTable) -> DataFrame:
    """Return updated stock rows for the (warehouse, product) pairs affected by the moves."""
    moves = moves.dropna(subset="quantity")
    units = to_exact_decimal(col("quantity"))
    inbound = moves.select(*PAIR_KEYS, units.alias("units_in"))
    source_warehouse = col("former_warehouse_id").alias("warehouse_id")
    outbound = moves.select("product_id", source_warehouse, units.alias("units_out"))
    entries = pairs.union_by_name(inbound, outbound).withColumn("touched", lit(True))
    entries = pairs.union_by_name(entries, stock.read(among=moves.select("product_id")))
    return _compute_balances(entries, F.max("touched").alias("touched")).where(
        "touched"
    )


def _compute_balances(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    stock_before = null_to_zero(F.max("stock_before")).alias("stock_before")
    move_totals = (total(name).alias(name) for name in ("units_in", "units_out"))
    balances = (
        pairs.drop_null_ids(entries)
        .groupBy(*PAIR_KEYS)
        .agg(stock_before, *move_totals, *extra_aggs)
    )
    stock_after = balances.stock_before + balances.units_in - balances.units_out
    return balances.withColumn("stock_after", stock_after)
