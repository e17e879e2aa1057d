"""Reports on inbox files and scanned documents, including ingest dry runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from stowline.functions import receipt_fields
from stowline.functions.numbers import (
    exact_sum,
    to_long_or_null,
    null_to_zero,
    to_utc_date,
    whole_seconds_between,
)
from stowline.operators import documents
from stowline.operators.joins import join_skewed
from stowline.operators.spelling import find_similar_pairs
from stowline.sources.inbox import is_scanned, open_inbox, scanned_files
from stowline.sources.schemas import DELIVERY_KEYS
from stowline.sources.scratch import materialize
from stowline.sources.tables import Source, Tables

NOT_SCANNED = "not_scanned"


def pdf_first_page_text(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Extract the first-page text of each inbox PDF, marking corrupt files as unreadable."""
    texts = documents.extract_page_texts(open_inbox(Tables.open(spark, source), folder))
    return texts.select("path", col("text").isNotNull().alias("readable"), "text")


def extract_receipt_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the product name, quantity and date from each scanned text and flag completeness."""
    return documents.with_parsed_fields(Tables.open(spark, source).receipt_texts).drop(
        "text"
    )


def resolve_product_names(spark: SparkSession, source: Source) -> DataFrame:
    """Count documents per product name and classify the name as unknown, resolved or ambiguous."""
    tables = Tables.open(spark, source)
    match_count = null_to_zero("match_count")
    outcome = (
        when(match_count == 0, "unknown")
        .when(match_count == 1, "resolved")
        .otherwise("ambiguous")
    )
    return (
        documents.count_product_names(tables.receipt_texts)
        .join(documents.build_name_lookup(tables.products), "product_name", "left")
        .select(
            "product_name",
            "document_count",
            match_count.alias("match_count"),
            outcome.alias("outcome"),
            "product_id",
        )
    )


def ingest_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count inbox files and the units they would book, by UTC day and status."""
    tables = Tables.open(spark, source)
    inbox = tables.receipt_files.withColumn("file_day", to_utc_date("modified_at"))
    validation_results = documents.judge(
        documents.extract_page_texts(inbox), tables.products
    )
    skipped_files = inbox.where(~is_scanned(col("path"))).withColumn(
        "status", lit(NOT_SCANNED)
    )
    pdf_count = when(col("status") != NOT_SCANNED, col("file_count")).otherwise(0)
    return (
        validation_results.unionByName(skipped_files, allowMissingColumns=True)
        .groupBy("file_day", "status")
        .agg(
            count("*").alias("file_count"),
            to_long_or_null(exact_sum("quantity")).alias("units"),
        )
        .withColumn("pdfs_found", F.sum(pdf_count).over(Window.partitionBy("file_day")))
    )


def rejected_scans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scanned texts that ingest would reject, with the reason and extracted name."""
    tables = Tables.open(spark, source)
    texts = tables.receipt_texts.withColumn(
        "name_read", receipt_fields.extract_product_name(col("text"))
    )
    validation_results = documents.judge(texts, tables.products)
    return validation_results.where(col("status") != documents.ACCEPTED).drop(
        *DELIVERY_KEYS
    )


def resent_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Find byte-identical duplicates of earlier PDFs, which ingest would book again."""
    pdfs = scanned_files(Tables.open(spark, source).receipt_files)
    digests = pdfs.where(length("content") > 0).select(
        "path", "modified_at", unhex(sha2("content", 256)).alias("digest")
    )
    digests = materialize(digests, "digests")
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct("modified_at", "path")).alias("original"),
            (count("*") - 1).alias("copy_count"),
        )
        .where(col("copy_count") > 0)
    )
    return (
        join_skewed(digests, originals, "digest")
        .where(col("path") != col("original.path"))
        .select(
            "path",
            col("original.path").alias("original_path"),
            "copy_count",
            whole_seconds_between("original.modified_at", "modified_at").alias(
                "seconds_later"
            ),
        )
    )


def loose_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find silent parse errors: truncated numbers, multiple items, names read from a later line."""
    text = col("text")
    return (
        Tables.open(spark, source)
        .receipt_texts.withColumn(
            "issue", explode(receipt_fields.detect_extraction_issues(text))
        )
        .select(
            "path",
            "issue",
            receipt_fields.extract_quantity_digits(text).alias("digits_read"),
        )
    )


def unknown_name_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Match each unknown name to the closest product within two edits, if any, ignoring case."""
    tables = Tables.open(spark, source)
    name_lookup = documents.build_name_lookup(tables.products)
    unknown_names = documents.count_product_names(tables.receipt_texts).join(
        name_lookup, "product_name", "left_anti"
    )
    unknown_names = materialize(
        unknown_names.withColumn("text", lower("product_name")), "unknown-names"
    )
    probe_names = (
        unknown_names.select("text")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    catalogue_names = (
        tables.products.where(col("name").isNotNull())
        .groupBy(lower("name").alias("text"))
        .agg(F.min("product_id").alias("id"))
    )
    probe_names = materialize(probe_names, "typed-names")
    catalogue_names = materialize(catalogue_names, "listed-names")
    best_match = F.min(struct("edit_distance", "target_id")).alias("best")
    suggestions = (
        find_similar_pairs(probe_names, catalogue_names)
        .groupBy(col("probe_text").alias("text"))
        .agg(best_match)
    )
    return unknown_names.join(suggestions, "text", "left").select(
        "product_name",
        "document_count",
        col("best.target_id").alias("suggested_product_id"),
        "best.edit_distance",
    )


def document_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile accepted documents with receipts per delivery and count those not yet booked."""
    tables = Tables.open(spark, source)
    document_counts = (
        documents.filter_accepted(
            documents.judge(tables.receipt_texts, tables.products)
        )
        .groupBy(*DELIVERY_KEYS)
        .agg(count("*").alias("document_count"), F.min("path").alias("first_path"))
    )
    receipt_counts = tables.receipts.groupBy(*DELIVERY_KEYS).agg(
        count("*").alias("receipt_count")
    )
    count_diff = col("document_count") - col("receipt_count")
    return (
        document_counts.join(receipt_counts, DELIVERY_KEYS, "left")
        .withColumn("receipt_count", null_to_zero("receipt_count"))
        .withColumn("unbooked", greatest(count_diff, lit(0)))
    )
