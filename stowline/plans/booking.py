"""Batch jobs that modify receipts. Each runs against a scratch copy of the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from stowline.jobs.assign import apply_updates, assign
from stowline.jobs.cycle import run_cycle
from stowline.jobs.ingest import ingest_files, ingest_texts
from stowline.jobs.posting import post_updates
from stowline.plans.trial import create_scratch_ledger, create_scratch_model_dir
from stowline.sources.inbox import open_inbox
from stowline.sources.schemas import SCHEMAS
from stowline.sources.scratch import create_scratch_dir
from stowline.sources.tables import Source, Tables

RECEIPT_COLUMNS = SCHEMAS["receipts"].names


def ingest_receipts(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Ingest the inbox PDFs and return the new receipt or rejection reason for each."""
    tables = Tables.open(spark, source)
    inbox = open_inbox(tables, folder)
    return ingest_files(
        inbox, tables.products, create_scratch_ledger(tables)
    ).outcomes()


def receipt_append(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the scanned texts with gapless sequential IDs and return all receipts."""
    tables = Tables.open(spark, source)
    ledger = create_scratch_ledger(tables)
    ingest_texts(tables.receipt_texts, tables.products, ledger, gapless=True)
    return ledger.read().select(*RECEIPT_COLUMNS, "path")


def assignment_update(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the update log and return all receipts, flagging those whose warehouse changed."""
    tables = Tables.open(spark, source)
    ledger = create_scratch_ledger(tables)
    changes = apply_updates(ledger, tables.assignment_updates).select(
        "receipt_id", "changed"
    )
    return (
        ledger.read()
        .join(changes, "receipt_id", "left")
        .select(
            *RECEIPT_COLUMNS,
            "update_id",
            coalesce("changed", lit(False)).alias("changed")
        )
    )


def inventory_posting(spark: SparkSession, source: Source) -> DataFrame:
    """Post the update log's stock movements and return the stock per warehouse-product pair."""
    scratch_dirs = create_scratch_dir(spark, "ledger"), create_scratch_dir(
        spark, "stock"
    )
    return post_updates(Tables.open(spark, source), *scratch_dirs).read()


def assign_pending(spark: SparkSession, source: Source) -> DataFrame:
    """Assign pending receipts with a newly trained model and return all receipts with a status."""
    tables = Tables.open(spark, source)
    ledger, decisions = assign(
        tables, create_scratch_model_dir(tables), create_scratch_dir(spark, "ledger")
    )
    return (
        ledger.read()
        .join(decisions.rows.select("receipt_id", "status"), "receipt_id", "left")
        .select(
            *RECEIPT_COLUMNS,
            coalesce("status", lit("already_assigned")).alias("status")
        )
    )


def refused_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest scanned texts, assign, and return each rejected warehouse's score and reasons."""
    tables = Tables.open(spark, source)
    ingest_ledger = create_scratch_ledger(tables)
    ingest_texts(tables.receipt_texts, tables.products, ingest_ledger, gapless=True)
    ledger, _ = assign(tables, create_scratch_model_dir(tables), ingest_ledger.root)
    return ledger.reports("refusals")


def putaway_cycle(spark: SparkSession, source: Source) -> DataFrame:
    """Run ingest, training and assignment; return each PDF's warehouse or why it has none."""
    tables = Tables.open(spark, source)
    model_dir = create_scratch_dir(spark, "model")
    ledger_dir = create_scratch_dir(spark, "ledger")
    return run_cycle(tables, tables.receipt_files, model_dir, ledger_dir)
