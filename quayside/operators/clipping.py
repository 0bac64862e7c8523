"""A mean that is robust to data entry errors, using iterative sigma clipping on log values.

Each pass drops, per key, the values whose logarithm is too many standard deviations from the mean, until
a pass drops nothing. Passes usually affect only the tails, so the bulk of a key's values (its core) is
pre-aggregated into one row of moments, and passes read only that row and the tail rows. If a pass would clip
part of a core, the remaining values are rescanned and re-aggregated, which keeps the result exact.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import is_positive_finite
from quayside.operators.lookup import Lookup, fits_broadcast
from quayside.operators.relational import union_all
from quayside.workspace import checkpointed

# The core covers this fraction of the next pass's maximum allowed distance from the mean.
CORE_SHARE = 2 / 3

_WITHIN_BOUNDS = (
    "log_value BETWEEN lowest AND highest AND abs(log_value - center) <= reach"
)
_HAS_OUTLIERS = (
    "lowest < highest AND greatest(abs(lowest - center), abs(highest - center)) > reach"
)
_CORE_WITHIN_BOUNDS = (
    "greatest(abs(core_lowest - center), abs(core_highest - center)) <= reach"
)


def clipped_mean(
    df: DataFrame, key: str, value: str, position: str, n_sigma: float = 3.0
) -> DataFrame:
    """Compute `n_values`, `n_kept`, `n_rounds` and `clipped_mean` over each non-null key's finite positive values.

    `n_rounds` counts the passes that dropped outliers. The mean is over the retained values, not their logarithms.
    """
    if n_sigma < 2:
        raise ValueError(
            f"Clipping at {n_sigma} deviations would wear away sound values; use 2 or more."
        )
    values_df = df.filter(F.isnotnull(key) & is_positive_finite(value)).select(
        F.col(key).alias("key"),
        F.col(position).alias("position"),
        F.col(value).alias("value"),
        F.log(value).alias("log_value"),
    )
    stats_df = checkpointed(_compute_initial_stats(values_df, n_sigma))
    can_broadcast = fits_broadcast(stats_df)
    converged_dfs, partials_df = [], None
    for n_passes in count():
        converged_dfs.append(
            stats_df.filter(f"NOT ({_HAS_OUTLIERS})").withColumn(
                "n_rounds", F.lit(n_passes)
            )
        )
        unconverged_df = stats_df.filter(_HAS_OUTLIERS)
        [[cores_within_bounds]] = unconverged_df.selectExpr(
            f"every(({_CORE_WITHIN_BOUNDS}) IS TRUE)"
        ).collect()
        if cores_within_bounds is None:
            break
        bounds = Lookup(
            unconverged_df.select(
                "key", "n_values", "lowest", "highest", "center", "reach"
            ),
            "key",
            can_broadcast,
        )
        if not cores_within_bounds:
            partials_df = checkpointed(
                _aggregate_core(
                    bounds.join(values_df, "inner", spread_by="position").filter(
                        _WITHIN_BOUNDS
                    )
                )
            )
        remaining_df = bounds.join(
            partials_df, "inner", spread_by="tail_position"
        ).filter(f"is_core OR {_WITHIN_BOUNDS}")
        stats_df = checkpointed(_compute_pooled_stats(remaining_df, n_sigma))
    return union_all(converged_dfs).select(
        F.col("key").alias(key), "n_values", "n_kept", "n_rounds", "clipped_mean"
    )


def _compute_initial_stats(values_df: DataFrame, n_sigma: float) -> DataFrame:
    """Compute per-key statistics before the first pass, with null core bounds."""
    null_bound = F.lit(None).cast("double")
    return values_df.groupBy("key").agg(
        F.count("*").alias("n_values"),
        F.count("*").alias("n_kept"),
        F.avg("value").alias("clipped_mean"),
        F.min("log_value").alias("lowest"),
        F.max("log_value").alias("highest"),
        null_bound.alias("core_lowest"),
        null_bound.alias("core_highest"),
        F.avg("log_value").alias("center"),
        (F.stddev_samp("log_value") * n_sigma).alias("reach"),
    )


def _aggregate_core(values_df: DataFrame) -> DataFrame:
    """Aggregate each key's core into one row, keeping a separate row for each tail value."""
    tail_position = F.expr(
        f"if(abs(log_value - center) > {CORE_SHARE} * reach, position, NULL)"
    )
    return (
        values_df.groupBy("key", tail_position.alias("tail_position"))
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.avg("log_value").alias("log_value"),
            F.var_pop("log_value").alias("variance"),
            F.min("log_value").alias("part_lowest"),
            F.max("log_value").alias("part_highest"),
        )
        .withColumn("is_core", F.isnull("tail_position"))
    )


def _compute_pooled_stats(partials_df: DataFrame, n_sigma: float) -> DataFrame:
    """Compute per-key statistics by pooling the core and tail moments (Chan, Golub and LeVeque, 1979)."""
    moment_exprs = [
        "sum(n) AS n_kept",
        "sum(total) / sum(n) AS clipped_mean",
        "min(part_lowest) AS lowest",
        "max(part_highest) AS highest",
        "min(part_lowest) FILTER (WHERE is_core) AS core_lowest",
        "max(part_highest) FILTER (WHERE is_core) AS core_highest",
        "sum(n * log_value) / sum(n) AS center",
        "count_if(NOT is_core) AS n_tail",
        "sum(n * variance) AS core_squares",
        "var_pop(log_value) FILTER (WHERE NOT is_core) AS tail_variance",
        "avg(log_value) FILTER (WHERE is_core) - avg(log_value) FILTER (WHERE NOT is_core) AS gap",
    ]
    sum_of_squares = F.expr(
        "core_squares + coalesce(n_tail * tail_variance, 0)"
        " + coalesce(gap * gap * n_tail * (n_kept - n_tail) / n_kept, 0)"
    )
    return (
        partials_df.groupBy("key", "n_values")
        .agg(*map(F.expr, moment_exprs))
        .withColumn(
            "reach", F.sqrt(F.try_divide(sum_of_squares, F.col("n_kept") - 1)) * n_sigma
        )
        .drop("n_tail", "core_squares", "tail_variance", "gap")
    )
