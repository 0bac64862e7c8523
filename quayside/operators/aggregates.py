"""Counts, means and totals. Missing values (null and NaN) are skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import nan_to_null, quoted, sum_or_zero

TOTAL = "TOTAL"


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count `n_rows`, including rows with missing values."""
    return df.agg(F.count("*").alias("n_rows"))


def group_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute `mean_value` per non-null `key`. Keys with no values get a null mean."""
    key, value = quoted(key), quoted(value)
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.avg(nan_to_null(value)).alias("mean_value"))
    )


def column_totals(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Sum each measure per `by` group, or over the whole table. An empty sum is 0."""
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    return df.groupBy(*map(quoted, by)).agg(
        *count_exprs, *[sum_or_zero(quoted(name)).alias(name) for name in measures]
    )


def append_total_row(
    df: DataFrame, label: str, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Append a row of sums per `by` group, with `label` set to TOTAL and the remaining columns null."""
    totals_df = column_totals(df, measures, by).withColumn(label, F.lit(TOTAL))
    return df.unionByName(totals_df, allowMissingColumns=True)
