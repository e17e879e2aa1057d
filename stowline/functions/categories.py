"""The two representations of a warehouse's accepted categories.

The placement rule parses them into a set of lowercase tokens. The model treats the whole value as
one opaque string, so ``A,B`` and ``b, a`` accept the same products but are different features.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from stowline.functions.text import strip

# List punctuation removed before splitting. Braces are not included.
LIST_PUNCTUATION = "[]\"'"
# Placeholder for null values in model features.
MISSING_TEXT = "None"


def is_category_present(category: Column) -> Column:
    return category.isNotNull() & (category != "")


def category_key(category: Column) -> Column:
    """Normalize a product's category for matching against tokens: lowercased but not trimmed."""
    return lower(category)


def category_tokens(categories: Column) -> Column:
    """Parse a category list (an array, or a string in any common notation) into distinct tokens."""
    cleaned = translate(concat_ws(",", categories), LIST_PUNCTUATION, "")
    tokens = transform(split(cleaned, ","), lambda token: lower(strip(token)))
    return array_distinct(array_remove(tokens, ""))


def format_list_as_text(items: Column) -> Column:
    """Serialize an array as ``['a', None, 'b']``. Distinct arrays produce distinct strings."""

    def quote_item(item: Column) -> Column:
        quote = when(item.contains("'") & ~item.contains('"'), '"').otherwise("'")
        escape_pattern = concat(lit(r"[\\"), quote, lit("]"))
        return concat(quote, regexp_replace(item, escape_pattern, r"\\$0"), quote)

    joined = array_join(transform(items, quote_item), ", ", MISSING_TEXT)
    return concat(lit("["), joined, lit("]"))


def category_list_feature(categories_text: Column) -> Column:
    """Return a warehouse's category list as the single string feature that the model encodes."""
    return coalesce(categories_text, lit(MISSING_TEXT))
