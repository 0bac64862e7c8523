"""Audit and fix data quality issues that bias the report: misspelt origins and resubmitted line items."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import sum_or_zero
from quayside.operators.aggregates import group_mean
from quayside.operators.relational import latest_per_key
from quayside.plans.customs.amendments import apply_amendments
from quayside.plans.customs.columns import ORIGIN, RECORD_ID, VALUE
from quayside.workspace import checkpointed

# Space, tab, CR, LF and no-break space.
WHITESPACE_CHARS = " \t\r\n\xa0"


def normalize_origin() -> Column:
    """Trim the origin and uppercase its ASCII letters, leaving other letters unchanged."""
    return F.translate(
        F.btrim(ORIGIN, F.lit(WHITESPACE_CHARS)),
        string.ascii_lowercase,
        string.ascii_uppercase,
    )


def audit_origins(records: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Classify each raw origin as listed, missing, fixable or unknown, with its record count and total value."""
    origin_totals = (
        records.groupBy(ORIGIN)
        .agg(F.count("*").alias("n_records"), sum_or_zero(VALUE).alias("total_value"))
        .withColumn("cleaned", F.nullif(normalize_origin(), F.lit("")))
    )
    status = (
        F.when(F.isnotnull("as_written"), "listed")
        .when(F.isnull("cleaned"), "missing")
        .when(F.isnotnull("once_cleaned"), "fixable")
        .otherwise("unknown")
    )
    return (
        origin_totals.join(
            country_codes.selectExpr("iso3 AS as_written"),
            F.col(ORIGIN) == F.col("as_written"),
            "left",
        )
        .join(
            country_codes.selectExpr("iso3 AS once_cleaned"),
            F.col("cleaned") == F.col("once_cleaned"),
            "left",
        )
        .select(
            ORIGIN,
            status.alias("status"),
            F.coalesce("as_written", "once_cleaned").alias("iso3"),
            "n_records",
            "total_value",
        )
    )


def last_versions(records: DataFrame) -> DataFrame:
    """Return the latest version of each declaration line item, with its version count as `n_versions`.

    Records with a null `entry_id` or `item_no` are never deduplicated.
    """
    fallback_key = F.when(F.isnull("entry_id") | F.isnull("item_no"), F.col(RECORD_ID))
    line_items = records.withColumn("own_line", fallback_key)
    return latest_per_key(
        line_items, ["entry_id", "item_no", "own_line"], [RECORD_ID], "n_versions"
    ).drop("own_line")


def compute_cleaned_means(
    records: DataFrame, amendments: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Compare the reported and cleaned mean values for each origin in `country_codes` that has records.

    Cleaning applies amendments, then keeps the latest version of each line item, then normalizes origins.
    """
    amended = apply_amendments(records, amendments).select(
        RECORD_ID, "entry_id", "item_no", ORIGIN, VALUE
    )
    cleaned_means = group_mean(
        last_versions(amended).withColumn(ORIGIN, normalize_origin()), ORIGIN, VALUE
    )
    reported_means = group_mean(records, ORIGIN, VALUE).withColumnRenamed(
        "mean_value", "reported_mean"
    )
    return (
        checkpointed(cleaned_means)
        .join(country_codes, F.col(ORIGIN) == F.col("iso3"), "semi")
        .join(reported_means, ORIGIN, "left")
        .select(ORIGIN, "reported_mean", F.col("mean_value").alias("cleaned_mean"))
        .withColumn("ratio", F.try_divide("cleaned_mean", "reported_mean"))
    )
