"""Extract the product name, quantity and date from the text of a goods receipt.

The patterns are permissive and use the first match: ``1,500`` is parsed as 1, and a label with no
value captures the next line. ``detect_extraction_issues`` flags these cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract,
    when,
)

from stowline.functions.text import empty_to_null, strip

# The three labelled fields of a goods receipt. (?U) makes \s match any Unicode whitespace.
NAME_PATTERN = r"(?U)Producto:\s*([^\n]+)"
QUANTITY_PATTERN = r"(?U)Cantidad:\s*([0-9]+)"
DATE_PATTERN = r"(?U)Fecha de Ingreso:\s*([0-9]{2}-[0-9]{2}-[0-9]{4})"


def extract_product_name(text: Column) -> Column:
    return empty_to_null(strip(regexp_extract(text, NAME_PATTERN, 1)))


def extract_quantity_digits(text: Column) -> Column:
    return empty_to_null(regexp_extract(text, QUANTITY_PATTERN, 1))


def quantity(text: Column) -> Column:
    """Extract the quantity as a long; null if it is missing or overflows 64 bits."""
    return extract_quantity_digits(text).try_cast("long")


def extract_date_text(text: Column) -> Column:
    return empty_to_null(regexp_extract(text, DATE_PATTERN, 1))


def parse_date(date_text: Column) -> Column:
    """Parse a ``dd-MM-yyyy`` string; null for invalid dates and for the year 0000."""
    day, month, year = (date_text.substr(*span) for span in ((1, 2), (4, 2), (7, 4)))
    return when(year != "0000", concat_ws("-", year, month, day).try_cast("date"))


def is_complete(name: Column, units: Column, date_text: Column) -> Column:
    """Check that all three fields are present and the quantity is non-zero. Never returns null."""
    return name.isNotNull() & date_text.isNotNull() & units.isNotNull() & (units != 0)


def detect_extraction_issues(text: Column) -> Column:
    """Return an array of issue codes for cases where the patterns silently misparse the text."""
    checks = {
        "cut_number": regexp_extract(text, QUANTITY_PATTERN + "([.,][0-9])?", 2) != "",
        "several_quantities": regexp_count(text, lit(QUANTITY_PATTERN)) > 1,
        "several_products": regexp_count(text, lit(NAME_PATTERN)) > 1,
        "name_from_next_line": regexp_extract(text, NAME_PATTERN, 0).contains("\n"),
    }
    return array_compact(
        array(*(when(check, issue) for issue, check in checks.items()))
    )
