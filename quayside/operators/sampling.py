"""Reproducible random samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.ordering import first_rows


def stratified_sample(
    df: DataFrame, key: str, size: int, position: str, seed: int = 0
) -> DataFrame:
    """Uniformly sample `size` rows per non-null `key`, or all of its rows if it has fewer.

    Selects the rows with the lowest hashes of `position`, so the sample is independent of row order
    and partitioning. `sample_no` numbers each key's sampled rows in input order, and `weight` is the number of
    input rows that each sampled row represents.
    """
    non_null_df = df.filter(F.isnotnull(key))
    sampled_df = first_rows(
        non_null_df,
        [F.xxhash64(position, F.lit(seed)), position],
        size,
        "_draw",
        by=[key],
    )
    weights_df = non_null_df.groupBy(key).agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    sample_no = F.row_number().over(Window.partitionBy(key).orderBy(position)) - 1
    return (
        sampled_df.withColumn("sample_no", sample_no)
        .join(weights_df, key)
        .drop("_draw")
    )
