"""Match products to warehouses by ``accepted_categories``, stored as a string or a native array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.types import ArrayType

from stowline.functions.categories import (
    category_key,
    category_tokens,
    format_list_as_text,
)
from stowline.operators.sizing import broadcast_if_small


def accepted_tokens(warehouses: DataFrame) -> DataFrame:
    """Explode ``accepted_categories`` into one row per ``warehouse_id`` and distinct ``token``."""
    tokens = category_tokens(col("accepted_categories"))
    return warehouses.select("warehouse_id", explode(tokens).alias("token"))


def with_accepting_warehouses(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Join each row to every ``warehouse_id`` that accepts its ``category``."""
    return df.join(
        broadcast_if_small(accepted_tokens(warehouses)), _matches_category_token()
    ).drop("token")


def with_acceptance(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add ``accepted``: whether any warehouse accepts the row's ``category``."""
    tokens = broadcast_if_small(accepted_tokens(warehouses).select("token").distinct())
    is_accepted = col("token").isNotNull().alias("accepted")
    return df.join(tokens, _matches_category_token(), "left").select(
        *df.columns, is_accepted
    )


def filter_unaccepted(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    return with_acceptance(df, warehouses).where(~col("accepted")).drop("accepted")


def with_accepted_categories(df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add ``accepted_categories`` as a string, dropping rows whose warehouse is unknown."""
    return df.join(broadcast_if_small(listed_as_text(warehouses)), "warehouse_id")


def listed_as_text(warehouses: DataFrame) -> DataFrame:
    """Format each warehouse's ``accepted_categories`` as a string; strings and nulls are unchanged."""
    categories = col("accepted_categories")
    if isinstance(warehouses.schema["accepted_categories"].dataType, ArrayType):
        categories = format_list_as_text(categories)
    return warehouses.select("warehouse_id", categories.alias("accepted_categories"))


def fill_missing_warehouses(counts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return counts for exactly the warehouses in the master table, with 0 where missing."""
    return (
        warehouses.select("warehouse_id").join(counts, "warehouse_id", "left").fillna(0)
    )


def _matches_category_token() -> Column:
    return category_key(col("category")) == col("token")
