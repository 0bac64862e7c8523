"""Relational operators: filter, projection, union and deduplication."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import quoted


def filter_eq(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return rows where `column` equals `value`. Matching is case- and whitespace-sensitive; null never matches."""
    return df.filter(F.col(quoted(column)) == F.lit(value))


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    The optimizer pushes a filter below a projection by inlining the projection's expressions,
    which re-evaluates them for every reference. Filtering with a generator avoids this rewrite.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def project_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `aliases`, in mapping order."""
    return df.select(
        *[F.col(quoted(column)).alias(alias) for column, alias in aliases.items()]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Raises if their columns differ."""
    if not dfs:
        raise ValueError("There is no table to stack.")
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by `order_by`, optionally adding the key's row count as `count_as`.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    count_cols = [count_as] if count_as else []
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest, *[F.count("*").alias(name) for name in count_cols])
        .select(*key_cols, "_latest.*", *count_cols)
        .select(*df.columns, *count_cols)
    )
