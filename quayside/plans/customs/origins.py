"""Trade aggregates by country of origin."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.values import (
    descending_sort_keys,
    is_positive_finite,
    nan_to_null,
    sum_or_zero,
)
from quayside.operators.aggregates import TOTAL
from quayside.operators.ordering import row_ordinal
from quayside.operators.regression import adjusted_means
from quayside.operators.relational import filter_eq
from quayside.plans.customs.columns import GOODS, ORIGIN, VALUE
from quayside.workspace import checkpointed

UNLISTED = "UNLISTED"

# A theta sketch retains 2 ** 14 hashes. Distinct counts are exact up to that cardinality, with 0.8% error above it.
SKETCH_LOG_SIZE = 14
SKETCHES_PER_MERGE = 1_000


def rank_goods_by_value(records: DataFrame, origin: str) -> DataFrame:
    """Rank goods from `origin` by total value, compared to the cent so floating-point error can't affect the order."""
    goods_totals = (
        filter_eq(records, ORIGIN, origin)
        .filter(F.isnotnull(GOODS))
        .groupBy(GOODS)
        .agg(
            F.count("*").alias("n_records"),
            sum_or_zero(VALUE).alias("total_value"),
            F.avg(nan_to_null(VALUE)).alias("mean_value"),
        )
    )
    return row_ordinal(
        checkpointed(goods_totals),
        [*descending_sort_keys(F.round("total_value", 2)), GOODS],
        "sort_pos",
    )


def roll_up_by_trade_zone(records: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Roll up record counts, values and duties at each `level`: origin, trade zone and grand total."""
    per_origin = records.groupBy(ORIGIN).agg(
        *_value_aggregates(), F.sum(nan_to_null("dutiestaxes")).alias("duties")
    )
    with_zones = per_origin.join(
        country_codes, F.col(ORIGIN) == F.col("iso3"), "left"
    ).fillna({"trade_zone": UNLISTED})
    # A rollup of empty input has no grand total. This row forces one; its null zone excludes it from other levels.
    placeholder_row = records.sparkSession.range(0, 1, 1, 1).select(
        F.col("id").alias("n_records")
    )
    level = F.when(F.grouping("trade_zone") == 1, "total").when(
        F.grouping(ORIGIN) == 1, "zone"
    )
    return (
        with_zones.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("trade_zone", ORIGIN)
        .agg(
            level.otherwise("origin").alias("level"),
            F.sum("n_records").alias("n_records"),
            F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_value"),
            F.coalesce(F.sum("duties"), F.lit(0.0)).alias("total_duties"),
            F.try_divide(F.sum("total"), F.sum("n_values")).alias("mean_value"),
        )
        .filter("level = 'total' OR trade_zone IS NOT NULL")
        .fillna({"trade_zone": TOTAL})
        .select(
            "level",
            "trade_zone",
            ORIGIN,
            "n_records",
            "total_value",
            "total_duties",
            "mean_value",
        )
    )


def compute_monthly_trend(records: DataFrame) -> DataFrame:
    """Compute the mean value, running mean and month-over-month ratio per origin and `lodged_at` month."""
    monthly = (
        records.dropna(subset=[ORIGIN, "lodged_at"])
        .groupBy(
            ORIGIN,
            F.trunc(F.col("lodged_at").cast("date"), "month").alias("month_start"),
        )
        .agg(*_value_aggregates())
        .withColumn("mean_value", F.try_divide("total", "n_values"))
    )
    window = Window.partitionBy(ORIGIN).orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    previous_mean = F.when(is_consecutive_month, F.lag("mean_value").over(window))
    return monthly.select(
        ORIGIN,
        "month_start",
        "n_records",
        "mean_value",
        F.try_divide(F.sum("total").over(window), F.sum("n_values").over(window)).alias(
            "running_mean"
        ),
        F.try_divide("mean_value", previous_mean).alias("ratio_to_previous"),
    )


def estimate_distinct_counts(
    records: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return `n_records` and approximate distinct counts per origin. `columns` maps output names to input columns.

    A theta sketch depends only on the set of values, so duplicates and row order don't affect the estimates.
    Partial sketches are merged in two stages so that no single task receives all the sketches of a skewed origin.
    """

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.theta_sketch_agg(hashed, SKETCH_LOG_SIZE)

    return (
        records.filter(F.isnotnull(ORIGIN))
        .groupBy(ORIGIN, F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(
            F.count("*").alias("n_records"),
            *[build_sketch(column).alias(name) for name, column in columns.items()],
        )
        .groupBy(ORIGIN)
        .agg(
            F.sum("n_records").alias("n_records"),
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_LOG_SIZE)).alias(
                    name
                )
                for name in columns
            ],
        )
    )


def compute_goods_adjusted_means(
    records: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Compute each origin's geometric mean value, both raw and adjusted for its mix of goods."""
    log_values = records.filter(is_positive_finite(VALUE)).select(
        ORIGIN, GOODS, F.log(VALUE).alias("log_value")
    )
    return adjusted_means(log_values, ORIGIN, GOODS, "log_value", n_iterations).select(
        ORIGIN,
        "n_values",
        F.exp("raw").alias("raw_level"),
        F.exp("adjusted").alias("adjusted_level"),
    )


def _value_aggregates() -> list[Column]:
    value = nan_to_null(VALUE)
    return [
        F.count("*").alias("n_records"),
        F.count(value).alias("n_values"),
        F.sum(value).alias("total"),
    ]
