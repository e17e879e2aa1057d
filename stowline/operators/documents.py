"""Text extraction, field parsing and validation for receipt documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stowline.functions import receipt_fields
from stowline.functions.pdf import PageReader, first_page_text, read_first_page
from stowline.operators.joins import join_skewed
from stowline.operators.sizing import repartition_if_small
from stowline.sources.inbox import scanned_files
from stowline.sources.schemas import DELIVERY_KEYS

ACCEPTED = "accepted"


def extract_page_texts(
    inbox: DataFrame, page_reader: PageReader = read_first_page
) -> DataFrame:
    """Replace each scanned file's ``content`` with the ``text`` of its first page."""
    pdfs = repartition_if_small(scanned_files(inbox))
    return pdfs.withColumn("text", first_page_text(col("content"), page_reader)).drop(
        "content"
    )


def with_parsed_fields(documents: DataFrame) -> DataFrame:
    """Add ``product_name``, ``quantity``, ``date_text``, ``received_on`` and ``complete``."""
    text = col("text")
    date_text = col("date_text")
    extracted_columns = {
        "product_name": receipt_fields.extract_product_name(text),
        "quantity": receipt_fields.quantity(text),
        "date_text": receipt_fields.extract_date_text(text),
    }
    derived_columns = {
        "received_on": receipt_fields.parse_date(date_text),
        "complete": receipt_fields.is_complete(
            col("product_name"), col("quantity"), date_text
        ),
    }
    return documents.withColumns(extracted_columns).withColumns(derived_columns)


def build_name_lookup(products: DataFrame) -> DataFrame:
    """Return each catalogue ``product_name`` with its ``match_count`` and, if unique, ``product_id``."""
    return (
        products.where(col("name").isNotNull())
        .groupBy(col("name").alias("product_name"))
        .agg(
            count("*").alias("match_count"),
            when(count("*") == 1, F.min("product_id")).alias("product_id"),
        )
    )


def count_product_names(documents: DataFrame) -> DataFrame:
    """Return the ``document_count`` for each extracted ``product_name``."""
    product_name = receipt_fields.extract_product_name(col("text")).alias(
        "product_name"
    )
    grouped = documents.select(product_name).groupBy("product_name")
    # Filter on the count rather than the name to avoid evaluating the regex twice.
    return grouped.agg(count("product_name").alias("document_count")).where(
        "document_count > 0"
    )


def judge(documents: DataFrame, products: DataFrame) -> DataFrame:
    """Parse and validate documents, replacing ``text`` with ``status`` and the delivery columns.

    The delivery columns are null unless the document is accepted. The first matching status is used:
    unreadable, incomplete, unknown_product, ambiguous_product, invalid_product_id (the ID is 0),
    invalid_date, accepted.
    """
    return validate_fields(parse_fields(documents), products)


def parse_fields(documents: DataFrame) -> DataFrame:
    """Replace ``text`` with its parsed fields and a ``readable`` flag (first step of ``judge``)."""
    parsed_df = with_parsed_fields(documents).withColumn(
        "readable", col("text").isNotNull()
    )
    return parsed_df.drop("text", "date_text")


def validate_fields(parsed_df: DataFrame, products: DataFrame) -> DataFrame:
    """Replace the parsed fields with ``status`` and the delivery columns (second step of ``judge``)."""
    passthrough_columns = parsed_df.drop(
        "readable", "complete", "product_name", *DELIVERY_KEYS
    ).columns
    joined_df = join_skewed(
        parsed_df, build_name_lookup(products), "product_name", "left"
    )
    is_accepted = col("status") == ACCEPTED
    return joined_df.withColumn("status", _document_status()).select(
        *passthrough_columns,
        "status",
        *(when(is_accepted, col(name)).alias(name) for name in DELIVERY_KEYS)
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the accepted documents with their delivery columns."""
    return validated_df.where(col("status") == ACCEPTED).drop("status")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``status`` of documents that failed validation."""
    return validated_df.where(col("status") != ACCEPTED).select("path", "status")


def _document_status() -> Column:
    return (
        when(~col("readable"), "unreadable")
        .when(~col("complete"), "incomplete")
        .when(col("match_count").isNull(), "unknown_product")
        .when(col("match_count") > 1, "ambiguous_product")
        .when(col("product_id") == 0, "invalid_product_id")
        .when(col("received_on").isNull(), "invalid_date")
        .otherwise(ACCEPTED)
    )
