"""Text sanitization for spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, substring, when

# Leading characters that make a spreadsheet treat a cell as a formula.
FORMULA_PREFIXES = ("=", "+", "-", "@", "\t", "\r")
# Workbooks cannot store code points 0 to 31, except tab, line feed and carriage return.
ILLEGAL_CONTROL_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def escape_formula(text: Column) -> Column:
    """Prefix formula-like text with an apostrophe to prevent formula injection."""
    is_formula = substring(text, 1, 1).isin(*FORMULA_PREFIXES)
    return when(is_formula, concat(lit("'"), text)).otherwise(text)


def strip_control_chars(text: Column) -> Column:
    """Remove control characters that are not allowed in workbooks."""
    return regexp_replace(text, ILLEGAL_CONTROL_CHARS_PATTERN, "")


def sanitize_cell(value: Column) -> Column:
    """Convert a value to a spreadsheet-safe string.

    Control characters are stripped first because they can hide a formula prefix.
    """
    return escape_formula(strip_control_chars(value.cast("string")))
