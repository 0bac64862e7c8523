"""Queries on the distribution of dutiable values and each record's rank within it."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.values import nan_to_null
from quayside.operators.ordering import top_k
from quayside.operators.quantiles import approx_top_share, exact_quantiles
from quayside.plans.customs import values
from quayside.plans.customs.columns import (
    DESCRIPTION,
    GOODS,
    ORIGIN,
    PREVIEW_ROWS,
    RECORD_ID,
    VALUE,
)
from quayside.plans.customs.models import estimate_values
from quayside.sources.tables import CUSTOMS_RECORDS


def top_records_per_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five records by value for each origin."""
    records = CUSTOMS_RECORDS.read(spark, sf_dir).dropna(subset=ORIGIN)
    top_records = top_k(records, VALUE, PREVIEW_ROWS, RECORD_ID, by=[ORIGIN])
    return top_records.select(
        ORIGIN,
        "sort_pos",
        RECORD_ID,
        GOODS,
        DESCRIPTION,
        nan_to_null(VALUE).alias(VALUE),
    )


def value_rank_in_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each record with a value, compute its rank within its origin and its ratio to the origin's mean."""
    return values.rank_within_origin(CUSTOMS_RECORDS.read(spark, sf_dir))


def value_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure concentration as the cumulative share of total value over records in descending value order."""
    return values.compute_value_concentration(CUSTOMS_RECORDS.read(spark, sf_dir))


def origin_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each origin's exact quartiles and 99th percentile, which are robust to outliers, plus min and max."""
    percentiles = {
        "min_value": 0,
        "p25": 25,
        "p50": 50,
        "p75": 75,
        "p99": 99,
        "max_value": 100,
    }
    records = CUSTOMS_RECORDS.read(spark, sf_dir).dropna(subset=ORIGIN)
    return exact_quantiles(records, [ORIGIN], VALUE, percentiles, RECORD_ID)


def origin_value_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records whose value is above or below their origin's median by more than a factor of 100."""
    return values.find_outliers(CUSTOMS_RECORDS.read(spark, sf_dir))


def approx_origin_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each origin's median and upper quantiles in a single pass."""
    return values.estimate_quantiles(
        CUSTOMS_RECORDS.read(spark, sf_dir), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_value_percentile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each record with a value, estimate the fraction of records with a higher one. Much cheaper than sorting."""
    return approx_top_share(
        CUSTOMS_RECORDS.read(spark, sf_dir).select(RECORD_ID, VALUE), VALUE, "top_share"
    )


def value_estimate_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the value of records without one, and of held-out records for evaluation."""
    return estimate_values(CUSTOMS_RECORDS.read(spark, sf_dir))
