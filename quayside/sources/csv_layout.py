"""Column selection, type casting and validation rules for CSV files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv import (
    MISSING_TOKENS,
    TYPE_PATTERNS,
    is_missing_token,
    matches_any_type,
    typed,
)
from quayside.functions.values import literal_array

# Reasons for quarantining a file or record.
EMPTY = "empty"
MISSING_COLUMN = "missing_column"
SURPLUS_FIELDS = "surplus_fields"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class CsvLayout:
    """The expected schema of CSV files. Columns are resolved by name against each file's own header.

    `columns` maps header names to string, bigint, double or boolean. A file missing a `required` column is
    quarantined, as is a record with a type mismatch in such a column. In other columns, a mismatched field
    becomes null. With `keeps_text`, a load stores all fields as raw strings to be cast later.
    """

    columns: Mapping[str, str]
    required: Sequence[str] = ()
    keeps_text: bool = False
    missing_tokens: Sequence[str] = MISSING_TOKENS

    def __post_init__(self) -> None:
        unsupported = set(self.columns.values()) - {"string", *TYPE_PATTERNS}
        if unsupported:
            raise ValueError(
                f"A CSV column is string or one of {', '.join(TYPE_PATTERNS)}, not {min(unsupported)}."
            )

    def locate(self, splits: DataFrame) -> DataFrame:
        """Resolve columns against each split's header, adding their indexes as `slots` and any `file_fault`."""
        header = F.col("header")
        names = literal_array(list(self.columns), "string")
        missing_columns = F.array_except(literal_array(self.required, "string"), header)
        return splits.withColumns(
            {
                "slots": F.transform(
                    names, lambda name: F.array_position(header, name).cast("int") - 1
                ),
                "file_fault": F.when(F.isnull(header), EMPTY).when(
                    F.size(missing_columns) > 0, MISSING_COLUMN
                ),
            }
        )

    def record_fault(self, fields: Column) -> Column:
        """Return a record's quarantine reason, or null if it is valid. Requires the columns added by `locate`."""
        reason = F.when(F.size(fields) > F.size("header"), SURPLUS_FIELDS)
        for name in self.required:
            if self.columns[name] != "string":
                field = self._field(fields, name)
                is_valid = matches_any_type(
                    field, self.columns[name]
                ) | is_missing_token(field, self.missing_tokens)
                reason = reason.when(~is_valid, BAD_VALUE)
        return reason

    def values(self, fields: Column) -> list[Column]:
        """Return a record's typed columns in the order of `names`. Requires the columns added by `locate`.

        Pass the expression that splits the record, not a column holding its result. Spark evaluates it once and
        generates code for each column separately, instead of one method too large for the JIT compiler.
        """
        values = [
            typed(self._field(fields, name), dtype, self.missing_tokens)
            for name, dtype in self.columns.items()
        ]
        return [value.alias(f"value{index}") for index, value in enumerate(values)]

    def names(self, taken: Sequence[str] = ()) -> list[str]:
        """Return the column names, appending underscores to any that are empty or collide case-insensitively."""
        names, seen = [], {"", *map(str.lower, taken)}
        for name in self.columns:
            while name.lower() in seen:
                name += "_"
            seen.add(name.lower())
            names.append(name)
        return names

    def _field(self, fields: Column, name: str) -> Column:
        return F.get(fields, F.expr(f"slots[{list(self.columns).index(name)}]"))
