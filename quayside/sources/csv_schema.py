"""Schema inference for CSV files without a declared schema, based on all of their fields.

These functions take `parsed_df`, the output of `csv_reader.parse` for a layout with `keeps_text` set.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv import (
    TYPE_PATTERNS,
    is_missing_token,
    missing_to_null,
    infer_narrowest_type,
    typed,
)
from quayside.operators.lookup import Lookup

TYPES = (*TYPE_PATTERNS, "string")


def named_fields(parsed_df: DataFrame) -> DataFrame:
    """Unpivot to one row per record and header column, with `column_no`, `column_name` and `field`.

    `field` is null if the record is too short or was rejected. Exactly one row per header column of each valid
    file is flagged `is_first`, even if the file has no records.
    """
    return (
        parsed_df.filter("is_first OR serial IS NOT NULL")
        .withColumn("is_sound", F.isnotnull("serial"))
        .selectExpr(
            "is_first",
            "is_sound",
            "fields",
            "posexplode_outer(header) AS (column_no, column_name)",
        )
        .filter("column_no IS NOT NULL")
        .selectExpr(
            "is_first",
            "column_no",
            "column_name",
            "if(is_sound, get(fields, column_no), NULL) AS field",
        )
    )


def count_missing_tokens(parsed_df: DataFrame) -> DataFrame:
    """Count the occurrences of each missing-value token per column."""
    return (
        named_fields(parsed_df)
        .filter(is_missing_token(F.col("field")))
        .groupBy("column_name", F.col("field").alias("token"))
        .agg(F.count("*").alias("n_fields"))
    )


def infer_types(parsed_df: DataFrame, known_columns: Collection[str] = ()) -> DataFrame:
    """Infer the narrowest type that fits all values of each column not in `known_columns`, with supporting counts.

    Missing values don't affect the type, dates remain strings, and a column with no values defaults to double.
    """
    return (
        named_fields(parsed_df)
        .filter(~F.col("column_name").isin(list(known_columns)))
        .groupBy("column_name", infer_narrowest_type(F.col("field")).alias("type"))
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_first").alias("n_files"),
            F.sum(F.when(F.col("is_first"), F.col("column_no"))).alias("places"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(
                "CASE WHEN count(type) = 1 THEN max(type)"
                " WHEN any(type IN ('string', 'boolean')) THEN 'string' ELSE 'double' END AS inferred_type"
            ),
            F.sum("n_files").alias("n_files"),
            F.expr("sum(if(type IS NULL, 0, n)) AS n_values"),
            F.expr("sum(if(type IN ('string', 'boolean'), n, 0)) AS n_not_number"),
            F.try_divide(F.sum("places"), F.sum("n_files")).alias("usual_place"),
        )
    )


def to_column_types(types_df: DataFrame) -> dict[str, str]:
    """Collect `infer_types` output into a mapping of column name to type, ordered by average header position."""
    sorted_rows = sorted(
        types_df.select("usual_place", "column_name", "inferred_type").collect()
    )
    return {name: data_type for _, name, data_type in sorted_rows}


def to_text_maps(parsed_df: DataFrame) -> DataFrame:
    """Return each valid record's `file_id` and a `fields` map of any size, from column name to text or null."""
    names = F.array_distinct("header")
    fields = F.map_from_arrays(
        names, F.transform(names, lambda name: missing_to_null(_field(name)))
    )
    return parsed_df.filter("serial IS NOT NULL").select(
        "file_id", fields.alias("fields")
    )


def to_typed_maps(parsed_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Like `to_text_maps`, but return one map per type, such as `as_double`, using the output of `infer_types`."""

    def build_typed_map(data_type: str) -> Column:
        values = F.transform(data_type, lambda name: typed(_field(name), data_type))
        return F.map_from_arrays(data_type, values).alias(f"as_{data_type}")

    headers = (
        parsed_df.filter("is_first")
        .select("header")
        .distinct()
        .withColumn("column_name", F.explode("header"))
    )
    names = [
        F.collect_set(F.when(F.col("inferred_type") == t, F.col("column_name"))).alias(
            t
        )
        for t in TYPES
    ]
    header_lookup = Lookup.measured(
        headers.join(types_df, "column_name").groupBy("header").agg(*names), "header"
    )
    valid_df = header_lookup.join(
        parsed_df.filter("serial IS NOT NULL"), "inner", spread_by="serial"
    )
    return valid_df.select("file_id", *map(build_typed_map, TYPES))


def _field(name: Column) -> Column:
    return F.try_element_at("fields", F.array_position("header", name).cast("int"))
