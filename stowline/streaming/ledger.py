"""Streaming jobs that ingest documents and assign or update receipts as they arrive.

Each micro-batch shuffles only its own rows and the ledger, catalogue and fact rows it references.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from stowline.jobs import assign, ingest
from stowline.model.features import build_feasible_candidate_rows
from stowline.model.store import load_model
from stowline.operators import placement
from stowline.operators.documents import filter_accepted, rejected
from stowline.operators.joins import prefilter_by_keys
from stowline.operators.numbering import with_serials
from stowline.sources import inbox
from stowline.sources.schemas import DELIVERY_KEYS, LEDGER_REPORTS
from stowline.sources.scratch import materialize
from stowline.sources.tables import Tables
from stowline.sources.written import TableSpec, VersionedTable, open_ledger
from stowline.streaming.runner import StreamRun, read_file_stream
from stowline.streaming.totals import totals_as_sales, running_sales_totals

DECISIONS = TableSpec(["receipt_id"], LEDGER_REPORTS["decisions"])

# A ``receipt_files`` stream, or a directory that files are moved into once fully written.
Inbox = DataFrame | str


def ingest_files(
    files: Inbox, products: DataFrame, ledger: VersionedTable, run: StreamRun
) -> None:
    """Ingest each incoming PDF once. Identical content at another path is a separate delivery."""

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        ingest.ingest_files(batch_df, products, ledger, once=True, tag=tag)

    _watch_inbox(files, ledger, run, ingest_batch)


def put_away(
    files: Inbox,
    sales: DataFrame,
    tables: Tables,
    model_dir: str,
    ledger_dir: str,
    totals_dir: str,
    run: StreamRun,
) -> VersionedTable:
    """Ingest each incoming PDF and assign a warehouse using the saved model and running sales totals.

    A batch's receipts, assignments and reports are committed atomically. Receipts that were
    already in the ledger, or that have no feasible warehouse, are left to the assign job.
    """
    model = load_model(tables.spark, model_dir)
    ledger = open_ledger(ledger_dir, tables.receipts)
    sales_run, files_run = (
        replace(run, checkpoint_dir=f"{run.checkpoint_dir}/{name}")
        for name in ("sales", "files")
    )
    with running_sales_totals(sales, totals_dir, sales_run) as get_current_totals:

        def ingest_and_assign_batch(batch_df: DataFrame, tag: str) -> None:
            texts_df = ingest.unbooked_texts(batch_df, ledger)
            validated_df, status_counts = ingest.judge_once(texts_df, tables.products)
            if status_counts:
                pending_df = ingest.with_new_ids(filter_accepted(validated_df), ledger)
                sales_df = totals_as_sales(
                    get_current_totals(), among=pending_df.select("product_id")
                )
                result = assign.assign_receipts(
                    pending_df, tables.replace(sales_history=sales_df), model
                )
                ledger.append(
                    result.rows,
                    tag,
                    rejected=rejected(validated_df),
                    **result.reports(),
                )
                result.announce(ledger.commits[-1].folder)

        _watch_inbox(files, ledger, files_run, ingest_and_assign_batch)
    return ledger


def book_new_deliveries(
    documents: DataFrame, products: DataFrame, ledger: VersionedTable, run: StreamRun
) -> None:
    """Ingest incoming texts, deduplicating deliveries within each batch and against the ledger."""

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        validated_df, _ = ingest.judge_once(batch_df, products)
        incoming_df = (
            filter_accepted(validated_df)
            .groupBy(*DELIVERY_KEYS)
            .agg(F.min("path").alias("path"))
        )
        incoming_df = with_serials(incoming_df, "deliveries")
        delivery_hash = xxhash64(*DELIVERY_KEYS).alias("delivery")
        same_date_df = ledger.versions(among=incoming_df.select("received_on"))
        existing_df = prefilter_by_keys(
            same_date_df.select(*DELIVERY_KEYS, delivery_hash),
            incoming_df.select(delivery_hash),
        )
        new_df = incoming_df.join(existing_df.distinct(), DELIVERY_KEYS, "left_anti")
        receipts_df = ingest.with_new_ids(materialize(new_df, "new-deliveries"), ledger)
        ledger.append(receipts_df, tag, rejected=rejected(validated_df))

    run.for_each_batch(documents, ledger, ingest_batch)


def merge_updates(updates: DataFrame, ledger: VersionedTable, run: StreamRun) -> None:
    """Merge warehouse updates. The ledger tracks each receipt's latest, so no watermark is needed."""
    run.for_each_batch(
        updates,
        ledger,
        lambda batch_df, tag: assign.apply_updates(ledger, batch_df, tag),
    )


def assign_incoming_receipts(
    receipts: DataFrame, tables: Tables, model_dir: str, target_dir: str, run: StreamRun
) -> VersionedTable:
    """Write one decision per incoming pending receipt to a decisions table, using the saved model."""
    model = load_model(tables.spark, model_dir)
    decisions_table = VersionedTable(tables.spark, target_dir, DECISIONS)

    def assign_batch(batch_df: DataFrame, tag: str) -> None:
        pending_df = materialize(batch_df, "arrivals", tables.spark)
        scored_df = model.score(build_feasible_candidate_rows(tables, pending_df))
        decisions_table.append(
            placement.decide_placements(pending_df, tables, scored_df), tag
        )

    run.for_each_batch(
        placement.filter_pending(receipts).drop("received_on"),
        decisions_table,
        assign_batch,
    )
    return decisions_table


def _watch_inbox(
    files: Inbox,
    ledger: VersionedTable,
    run: StreamRun,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Pass incoming files to ``process_batch``, polling for any that the file stream cannot see."""
    if isinstance(files, DataFrame):
        run.for_each_batch(
            inbox.scanned_files(files).select("path", "content"), ledger, process_batch
        )
        return
    last_listing_hash = None

    def process_missed_files() -> None:
        nonlocal last_listing_hash
        missed_df = materialize(
            inbox.overlooked_files(ledger.spark, files), "overlooked"
        )
        if (
            listing_hash := missed_df.agg(bit_xor(xxhash64("path"))).first()[0]
        ) != last_listing_hash:
            rejected_df = ledger.reports("rejected").join(
                missed_df, "path", "left_semi"
            )
            process_batch(
                inbox.with_content(
                    missed_df.join(rejected_df, "path", "left_anti"), files
                ),
                "",
            )
            last_listing_hash = listing_hash

    run.for_each_batch(
        read_file_stream(ledger.spark, files),
        ledger,
        process_batch,
        on_poll=process_missed_files,
    )
