"""Distribution of dutiable values: ranks, concentration, outliers and quantiles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import is_positive_finite, nan_to_null
from quayside.operators.lookup import Lookup
from quayside.operators.quantiles import exact_quantiles
from quayside.operators.ranges import RangedWindow
from quayside.plans.customs.columns import ORIGIN, RECORD_ID, VALUE

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY within each origin.
QUANTILE_ACCURACY = 5_000


def rank_within_origin(records: DataFrame) -> DataFrame:
    """Compute each non-missing value's rank, cumulative distribution and ratio to the mean within its origin."""
    valid_records = records.select(RECORD_ID, ORIGIN, VALUE).dropna()
    window = RangedWindow(valid_records, [F.negative(VALUE), RECORD_ID], by=[ORIGIN])
    return window.ranked(VALUE, "origin").selectExpr(
        *valid_records.columns,
        "origin.rank AS value_rank",
        "(origin.size - origin.rank + 1) / origin.size AS share_at_or_below",
        f"try_divide({VALUE}, origin.total / origin.size) AS ratio_to_mean",
    )


def compute_value_concentration(records: DataFrame) -> DataFrame:
    """Compute the running total and cumulative share of the finite positive values, in descending order."""
    valid_records = records.filter(is_positive_finite(VALUE)).select(RECORD_ID, VALUE)
    window = RangedWindow(valid_records, [F.negative(VALUE), RECORD_ID])
    return window.accumulated(VALUE, "sum").selectExpr(
        RECORD_ID,
        "sum.place AS sort_pos",
        VALUE,
        "sum.running AS running_value",
        "sum.running / sum.total AS running_share",
    )


def find_outliers(records: DataFrame, factor: float = 100.0) -> DataFrame:
    """Return the finite positive values that are more than `factor` times above or below their origin's median."""
    valid_records = records.filter(
        F.isnotnull(ORIGIN) & is_positive_finite(VALUE)
    ).select(RECORD_ID, ORIGIN, VALUE)
    medians = exact_quantiles(
        valid_records, [ORIGIN], VALUE, {"origin_median": 50}, RECORD_ID
    )
    value = F.col(VALUE)
    median = F.col("origin_median")
    side = F.when(value > median * factor, "high").when(value * factor < median, "low")
    return (
        Lookup.measured(medians, ORIGIN)
        .join(valid_records, "inner", spread_by=RECORD_ID)
        .select(*valid_records.columns, median, side.alias("side"))
        .filter(F.isnotnull("side"))
    )


def estimate_quantiles(
    records: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values` and approximate quantiles at `probabilities` per origin, in one pass without sorting."""
    value = nan_to_null(VALUE)
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        records.filter(F.isnotnull(ORIGIN))
        .groupBy(ORIGIN)
        .agg(
            F.count(value).alias("n_values"),
            *[F.get(quantiles, i).alias(name) for i, name in enumerate(probabilities)],
        )
    )
