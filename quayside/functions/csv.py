"""Column expressions that split CSV text into records and fields, and cast the fields.

Fields are separated by commas. A double-quoted field may contain commas, line breaks and doubled quotes;
quotes anywhere else and backslashes are treated literally. Whitespace is not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import extract_all_matches
from quayside.functions.values import ColumnOrName, literal_array

# Missing-value tokens, matching the pandas defaults.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The pattern a field must fully match for each type. A cast alone is too lenient:
# it accepts '1d' and ' 1' as numbers and 'yes' as a boolean.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}

# All repetition is possessive, so matching takes linear time and long fields cannot overflow the stack.
_FIELD_START = r"(?<![^,\n])"
_OPEN_QUOTES = r'"(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|{_FIELD_START}{_OPEN_QUOTES}"?|"|\r(?!\n))++'
_FIELD = rf'\G((?:{_OPEN_QUOTES}")?+[^,]*+),'
_UNCLOSED = rf'\A(?:[^"]++|{_FIELD_START}{_OPEN_QUOTES}"|(?<=[^,\n])")*+"'


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records without their line endings. Empty lines outside quotes are skipped."""
    return extract_all_matches(text, _RECORD, 0)


def first_record(text: ColumnOrName) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def ends_inside_quotes(text: ColumnOrName) -> Column:
    """Check whether the text ends with an unterminated quoted field."""
    return F.regexp_like(text, F.lit(_UNCLOSED))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields are preserved, including trailing ones."""
    quote = F.lit('"')

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = F.startswith(field, quote) & F.endswith(field, quote)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), quote)).otherwise(field)

    unquoted_fields = F.transform(
        extract_all_matches(F.concat(record, F.lit(",")), _FIELD), unquote
    )
    return F.when(F.contains(record, quote), unquoted_fields).otherwise(
        F.split(record, ",")
    )


def is_missing_token(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return F.array_contains(literal_array(tokens, "string"), field)


def missing_to_null(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace the field with null if it exactly matches one of `tokens`."""
    return F.when(~is_missing_token(field, tokens), field)


def matches_any_type(field: Column, *data_types: str) -> Column:
    """Check whether the field fully matches the pattern for any of `data_types`."""
    patterns = "|".join(TYPE_PATTERNS[data_type] for data_type in data_types)
    return F.regexp_like(field, F.lit(rf"\A(?:{patterns})\z"))


def typed(
    field: Column, data_type: str, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Cast the field to string, bigint, double or boolean. Missing or invalid values become null."""
    if data_type == "string":
        return missing_to_null(field, tokens)
    return F.when(matches_any_type(field, data_type), field.try_cast(data_type))


def infer_narrowest_type(field: Column) -> Column:
    """Return the name of the narrowest type that can hold the field, or null if it is missing."""
    return (
        F.when(F.isnull(missing_to_null(field)), None)
        .when(~matches_any_type(field, "double", "boolean"), "string")
        .when(F.isnotnull(typed(field, "bigint")), "bigint")
        .when(matches_any_type(field, "boolean"), "boolean")
        .otherwise("double")
    )
