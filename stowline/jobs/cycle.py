"""End-to-end put-away cycle. Its three jobs share state only via the ledger and the saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from stowline.jobs.assign import assign
from stowline.jobs.ingest import ingest_files
from stowline.jobs.train import train
from stowline.model.forest import DEFAULT_SETTINGS, ForestSettings
from stowline.operators.documents import ACCEPTED
from stowline.operators.placement import ASSIGNED
from stowline.sources.tables import Tables
from stowline.sources.written import open_ledger


def run_cycle(
    tables: Tables,
    inbox: DataFrame,
    model_dir: str,
    ledger_dir: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ingest, train and assign, and return each PDF's warehouse or the reason it has none.

    Safe to rerun after an interruption: ingested files are skipped and assignments are preserved.
    """
    ledger = open_ledger(ledger_dir, tables.receipts)
    ingest_result = ingest_files(inbox, tables.products, ledger, once=True)
    train(tables.replace(receipts=ledger.read()), model_dir, settings)
    ledger, assign_result = assign(tables, model_dir, ledger_dir)

    accepted = (
        ledger.read(among=inbox.select("path"))
        .join(inbox.select("path"), "path", "left_semi")
        .join(assign_result.rows.select("receipt_id", "status"), "receipt_id", "left")
        .select(
            "path",
            lit(ACCEPTED).alias("ingest_status"),
            "receipt_id",
            "product_id",
            "quantity",
            coalesce("status", lit(ASSIGNED)).alias("assign_status"),
            "warehouse_id",
        )
    )
    rejected = ingest_result.rejected.withColumnRenamed("status", "ingest_status")
    return accepted.unionByName(rejected, allowMissingColumns=True)
