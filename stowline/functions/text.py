"""Text normalization shared by the document and category rules."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_replace, translate

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_for_matching(text: Column) -> Column:
    """Lowercase the text, strip Spanish accents, and keep only ASCII letters and digits."""
    unaccented = translate(lower(text), "áéíóúüñ", "aeiouun")
    return regexp_replace(unaccented, "[^a-z0-9]", "")
