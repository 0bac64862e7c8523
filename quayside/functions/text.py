"""Column expressions for parsing and formatting log text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.values import ColumnOrName, as_column, nan_to_null


def split_at_marker(text: ColumnOrName, marker: str) -> tuple[Column, Column]:
    """Split the text at the first `marker`. The second part starts with the marker, or is empty if it is absent."""
    before = F.substring_index(text, marker, 1)
    return before, F.substr(text, F.length(before) + 1)


def extract_all_matches(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract capture group `group` from every match of `pattern`, in order of occurrence."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def last_line(text: ColumnOrName) -> Column:
    """Return the last non-blank line, trimmed of spaces, tabs and CR, or null if there is none."""
    whitespace = F.lit(" \t\r\n")
    return F.nullif(
        F.btrim(F.substring_index(F.btrim(text, whitespace), "\n", -1), whitespace),
        F.lit(""),
    )


def format_fixed(
    value: ColumnOrName, template: str = "{}", decimals: int = 4
) -> Column:
    """Replace ``{}`` in `template` with the value, rounded half up. Return null only for a missing value."""
    prefix, suffix = template.split("{}")
    rounded = as_column(value).try_cast(f"decimal(38, {decimals})")
    formatted = F.replace(F.format_number(rounded, decimals), F.lit(","), F.lit(""))
    double_value = nan_to_null(value).cast("double")
    overflow_fallback = F.when(
        F.isnotnull(double_value), F.format_string(f"%.{decimals}f", double_value)
    )
    return F.concat(
        F.lit(prefix), F.coalesce(formatted, overflow_fallback), F.lit(suffix)
    )
