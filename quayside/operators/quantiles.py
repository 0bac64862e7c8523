"""Order statistics for groups of any size.

Spark's exact `percentile` and `median` hold all distinct values of a group in one task's memory. The exact
operators here count the rows in each range of values and sort only the ranges that contain a target rank.
"""

import json
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import literal_array, nan_to_null
from quayside.operators.ranges import RangedWindow
from quayside.operators.search import count_boundaries_below

_POSITION = "_place"


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    tiebreak: str,
) -> DataFrame:
    """Compute `n_values` and one column per entry of `percentiles` for each group, without interpolation.

    Percentile P is the value at 1-based rank ceil(P * n_values / 100), and percentile 0 is the minimum.
    Missing values are skipped; groups with no values get null percentiles.
    """

    def percentile_index(size: Column, percentile: int) -> Column:
        return F.greatest(
            F.call_function("div", size * percentile + 99, F.lit(100)) - 1, F.lit(0)
        )

    value_or_null = nan_to_null(value)
    values_df = df.select(
        *by,
        F.isnull(value_or_null).alias("_missing"),
        value_or_null.alias(value),
        tiebreak,
    )
    window = RangedWindow(values_df, [value, tiebreak], [*by, "_missing"])
    selected_df = window.at(
        lambda size: F.array(
            *[percentile_index(size, p) for p in percentiles.values()]
        ),
        _POSITION,
        "_size",
    )
    size = F.col("_size")
    return selected_df.groupBy(*by).agg(
        F.max(F.when(F.col("_missing"), 0).otherwise(size)).alias("n_values"),
        *[
            F.max(
                F.when(
                    F.col(_POSITION) == percentile_index(size, percentile), F.col(value)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
    )


def exact_medians(
    df: DataFrame, by: Sequence[str], value: str, tiebreak: str
) -> DataFrame:
    """Compute `n_values` and `median` for each group with values, averaging the middle two for an even count."""
    middle_df = middle_values(
        df.filter(F.isnotnull(nan_to_null(value))), by, value, tiebreak
    )
    return middle_df.withColumn(
        "median", _midpoint(F.col("middle")[0], F.col("middle")[1])
    ).drop("middle")


def middle_values(
    df: DataFrame, by: Sequence[str], value: str, tiebreak: str
) -> DataFrame:
    """Return `n_values` and the two `middle` values (equal for an odd count) per group. Supports any data type."""
    window = RangedWindow(df.select(*by, value, tiebreak), [value, tiebreak], by)
    middle_df = window.at(
        lambda size: F.array(*_middle_positions(size)), _POSITION, "n_values"
    )
    return middle_df.groupBy(*by, "n_values").agg(
        F.array(F.min(value), F.max(value)).alias("middle")
    )


def array_middle(values: Column) -> Column:
    """Return the two middle values of a short array, as defined by `middle_values`."""
    sorted_values = F.sort_array(values)
    return F.array(
        *[F.get(sorted_values, index) for index in _middle_positions(F.size(values))]
    )


def approx_top_share(
    df: DataFrame, value: str, name: str, n_buckets: int = 512
) -> DataFrame:
    """Drop missing values and add `name`, the fraction of values that are strictly higher, within 1 / `n_buckets`.

    One pass computes approximate quantiles and a second buckets each value by them; no rows are shuffled.
    Equal values get equal fractions, and a higher value never gets a higher fraction.
    """
    valid_df = df.filter(F.isnotnull(nan_to_null(value))).withColumn(
        "_negated", F.negative(value).cast("double")
    )
    probabilities = literal_array(
        [bucket / n_buckets for bucket in range(1, n_buckets)], "double"
    )
    [[boundaries]] = valid_df.agg(
        F.percentile_approx("_negated", probabilities, 8 * n_buckets)
    ).collect()
    bucketed_df = count_boundaries_below(
        valid_df, "_negated", [json.dumps(bound) for bound in boundaries or []], name
    )
    return bucketed_df.withColumn(name, (F.col(name) + 0.5) / n_buckets).drop(
        "_negated"
    )


def _middle_positions(size: Column) -> list[Column]:
    return [F.shiftright(size - 1, 1), F.shiftright(size, 1)]


def _midpoint(low: Column, high: Column) -> Column:
    """Average `low` and `high`. Multiplying by 0.5 keeps decimals exact, whereas dividing would round them."""
    return (low + high) * F.lit(Decimal("0.5"))
