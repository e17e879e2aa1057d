"""Streaming queries that run a job until all available input is processed and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.jobs.reporting import with_64_bit_columns
from stowline.operators.sizing import task_count
from stowline.plans.trial import create_scratch_ledger, create_scratch_model_dir
from stowline.sources.schemas import DELIVERY_KEYS, SCHEMAS
from stowline.sources.scratch import create_scratch_dir
from stowline.sources.tables import Tables
from stowline.sources.written import VersionedTable
from stowline.streaming import totals
from stowline.streaming.ledger import (
    ingest_files,
    book_new_deliveries,
    assign_incoming_receipts,
    merge_updates,
    put_away,
)
from stowline.streaming.runner import StreamRun, read_table_streams


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming PDF exactly once and return the appended receipts."""
    tables = Tables.parquet(spark, data_dir)
    streams = read_table_streams(spark, data_dir)
    ledger = create_scratch_ledger(tables)
    ingest_files(
        streams.receipt_files, tables.products, ledger, _create_stream_run(spark)
    )
    return _read_ingested_receipts(ledger).select("path", *SCHEMAS["receipts"].names)


def stream_putaway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming PDFs and return each receipt with its warehouse, or why it is unassigned."""
    tables = Tables.parquet(spark, data_dir)
    streams = read_table_streams(spark, data_dir)
    input_streams = streams.receipt_files, streams.sales_history
    job_dirs = (
        create_scratch_model_dir(tables),
        _create_target_dir(spark),
        _create_target_dir(spark),
    )
    ledger = put_away(
        *input_streams,
        tables,
        *job_dirs,
        _create_stream_run(spark, tables.sales_history)
    )
    decisions_df = _read_ingested_receipts(ledger).join(
        ledger.reports("decisions").drop("warehouse_id"), "receipt_id"
    )
    return decisions_df.select(
        "path", "receipt_id", *DELIVERY_KEYS, "status", "warehouse_id", "score"
    )


def stream_ingest_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming texts, skipping duplicate deliveries, and return the appended receipts."""
    tables = Tables.parquet(spark, data_dir)
    streams = read_table_streams(spark, data_dir)
    ledger = create_scratch_ledger(tables)
    book_new_deliveries(
        streams.receipt_texts, tables.products, ledger, _create_stream_run(spark)
    )
    return _read_ingested_receipts(ledger).select(*DELIVERY_KEYS, "receipt_id", "path")


def stream_assignment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all receipts after merging updates that may be late, duplicated or out of order."""
    ledger = create_scratch_ledger(Tables.parquet(spark, data_dir))
    merge_updates(
        read_table_streams(spark, data_dir).assignment_updates,
        ledger,
        _create_stream_run(spark),
    )
    return ledger.read().select(*SCHEMAS["receipts"].names, "update_id")


def incremental_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision per incoming pending receipt, using a previously saved model."""
    tables = Tables.parquet(spark, data_dir)
    receipts_stream = read_table_streams(spark, data_dir).receipts
    model_dir = create_scratch_model_dir(tables)
    return assign_incoming_receipts(
        receipts_stream,
        tables,
        model_dir,
        _create_target_dir(spark),
        _create_stream_run(spark),
    ).read()


def stream_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sales totals per product and warehouse, so scoring need not rescan the history."""
    sales_stream = read_table_streams(spark, data_dir).sales_history
    run = _create_stream_run(spark, Tables.parquet(spark, data_dir).sales_history)
    totals_table = totals.maintain_sales_totals(
        sales_stream, _create_target_dir(spark), run
    )
    return with_64_bit_columns(totals_table.read(), "units_sold")


def stream_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the training table incrementally as receipts and sales arrive."""
    tables = Tables.parquet(spark, data_dir)
    streams = read_table_streams(spark, data_dir)
    run = _create_stream_run(spark, tables.receipts, tables.sales_history)
    training_table = totals.maintain_training_rows(
        streams.receipts, streams.sales_history, tables, _create_target_dir(spark), run
    )
    return with_64_bit_columns(training_table.read(), "units_sold")


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intake by delivery date and category; late receipts count on their delivery date."""
    tables = Tables.parquet(spark, data_dir)
    streams = read_table_streams(spark, data_dir)
    intake_table = totals.maintain_daily_intake(
        streams.receipts,
        tables.products,
        _create_target_dir(spark),
        _create_stream_run(spark),
    )
    return with_64_bit_columns(intake_table.read(), "units")


def stream_category_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per category that has pending receipts but no accepting warehouse."""
    tables = Tables.parquet(spark, data_dir)
    streams = read_table_streams(spark, data_dir)
    alerts_table = totals.maintain_category_alerts(
        streams.receipts, tables, _create_target_dir(spark), _create_stream_run(spark)
    )
    return with_64_bit_columns(alerts_table.read(), "units")


def stream_time_to_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days each pending receipt waited for its first warehouse assignment."""
    tables = Tables.parquet(spark, data_dir)
    streams = read_table_streams(spark, data_dir)
    run = _create_stream_run(spark, tables.receipts, tables.assignment_updates)
    return totals.maintain_waiting_times(
        streams.receipts, streams.assignment_updates, _create_target_dir(spark), run
    ).read()


def _create_stream_run(spark: SparkSession, *state_input_dfs: DataFrame) -> StreamRun:
    """Create a one-off run. It never resumes, so state partitions can be sized from its inputs."""
    num_partitions = task_count(*state_input_dfs) if state_input_dfs else None
    return StreamRun(
        create_scratch_dir(spark, "checkpoint"), state_partitions=num_partitions
    )


def _create_target_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "table")


def _read_ingested_receipts(ledger: VersionedTable) -> DataFrame:
    return ledger.read().where(col("path").isNotNull())
