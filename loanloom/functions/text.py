"""Column expressions for string cleaning and formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, format_string, lit, regexp_extract, when

from loanloom.functions.numbers import rounded_percent

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving others unchanged."""
    replaced = text
    for old, new in replacements.items():
        replaced = when(text == old, new).otherwise(replaced)
    return replaced


def extract_first_integer(text: Column | str) -> Column:
    """Extract the first digit sequence as an integer; null if there is none or it overflows."""
    return regexp_extract(text, "[0-9]+", 0).try_cast("int")


def format_share_label(value: Column | str, part: Column, whole: Column) -> Column:
    """Format a value and its percentage as a chart label, such as ``RENT (39.50%)``."""
    return format_string("%s (%.2f%%)", value, rounded_percent(part, whole))


def format_annotated_number(value: Column, note: str) -> Column:
    """Format a number to six decimal places with a source note, such as ``0.129900 (median)``."""
    return when(value.isNotNull(), format_string("%.6f (%s)", value, lit(note)))
