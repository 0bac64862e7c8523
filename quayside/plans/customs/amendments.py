"""Merge amendments into the loaded records and incrementally refresh the monthly means.

The amendments input must be the full history to date. The latest amendment per record takes precedence, so
duplicates and arrival order do not affect the result.
"""

import datetime
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.values import literal_array, nan_to_null
from quayside.operators.lookup import Lookup
from quayside.operators.relational import filter_eq, latest_per_key
from quayside.plans.customs.columns import ORIGIN, RECORD_ID, VALUE
from quayside.sources.versioned import VersionedTable, publish
from quayside.workspace import checkpointed, run_concurrently

UPSERT = "upsert"
DELETE = "delete"
AMENDMENT_ORDER = ("amended_at", "amendment_id")
SUMMARY_SCHEMA = f"month_start date, {ORIGIN} string, n_records bigint, n_values bigint, mean_value double"


def is_usable() -> Column:
    return F.coalesce(F.col("change_kind").isin(UPSERT, DELETE), F.lit(False))


def apply_amendments(records_df: DataFrame, amendments_df: DataFrame) -> DataFrame:
    """Apply upserts and deletes, adding each record's `state` (kept, updated or inserted) and `amendment_id`.

    The merge is idempotent, so `records_df` may be the result of an earlier merge.
    The records are not shuffled if the latest amendments are small enough to broadcast.
    """
    if "state" not in records_df.columns:
        records_df = records_df.withColumns(
            {"state": F.lit("kept"), "amendment_id": F.lit(None).cast("bigint")}
        )
    latest_df = latest_per_key(
        amendments_df.filter(is_usable()), [RECORD_ID], AMENDMENT_ORDER
    )
    change = F.struct("change_kind", "amendment_id", ORIGIN, VALUE).alias("change")
    change_lookup = Lookup.measured(latest_df.select(RECORD_ID, change), RECORD_ID)

    needs_update = F.expr(
        "change IS NOT NULL AND NOT change.amendment_id <=> amendment_id"
    )
    new_values = {
        name: F.col(f"change.{name}") for name in (ORIGIN, VALUE, "amendment_id")
    }
    new_values["state"] = F.lit("updated")
    retained_df = (
        change_lookup.join(records_df, "left", spread_by=RECORD_ID)
        .filter(~F.col("change.change_kind").eqNullSafe(DELETE))
        .withColumns(
            {
                name: F.when(needs_update, value).otherwise(F.col(name))
                for name, value in new_values.items()
            }
        )
        .select(*records_df.columns)
    )
    matched_ids_df = change_lookup.join(
        records_df.select(RECORD_ID), "semi", spread_by=RECORD_ID
    )
    inserted_df = (
        change_lookup.table.select(RECORD_ID, "change.*")
        .filter(F.col("change_kind") == UPSERT)
        .join(matched_ids_df, RECORD_ID, "anti")
        .select(
            RECORD_ID, ORIGIN, VALUE, F.lit("inserted").alias("state"), "amendment_id"
        )
    )
    return retained_df.unionByName(inserted_df, allowMissingColumns=True)


def run_merge(
    records_df: DataFrame, amendments_df: DataFrame, output: str
) -> DataFrame:
    """Publish the merged table to `records` and quarantine amendments with an unknown change kind in `set_aside`."""
    merged_df, _ = run_concurrently(
        records_df.sparkSession,
        lambda: publish(
            apply_amendments(records_df, amendments_df), f"{output}/records"
        ),
        lambda: publish(
            amendments_df.filter(~is_usable()).distinct(), f"{output}/set_aside"
        ),
    )
    return merged_df


def run_mean_refresh(
    records_df: DataFrame, amendments_df: DataFrame, output: str
) -> DataFrame:
    """Write a snapshot of the means per origin after each month's amendments, and return all months.

    Each month is a separate table, versioned by the cumulative number of amendments it reflects. A rerun therefore
    skips up-to-date months, and a late-arriving amendment recomputes its own month and all later ones.
    `records_df` must be the same in every run; use a different `output` for different records.
    """
    spark = records_df.sparkSession
    month_start = F.trunc(F.col("amended_at").cast("date"), "month")
    valid_df = amendments_df.filter(is_usable()).withColumn("month_start", month_start)
    monthly_counts = dict(
        sorted(
            valid_df.groupBy("month_start")
            .agg(F.count_distinct("amendment_id"))
            .collect()
        )
    )
    target_versions = dict(zip(monthly_counts, accumulate(monthly_counts.values())))
    tables = {
        month: VersionedTable(spark, f"{output}/{month:%Y-%m}")
        for month in target_versions
    }

    def find_snapshot_path(month: datetime.date) -> str | None:
        versions = tables[month].versions(before=target_versions[month] + 1)
        return next(
            (
                version.folder
                for version in versions
                if version.number == target_versions[month]
            ),
            None,
        )

    pending_months = [
        month for month in target_versions if find_snapshot_path(month) is None
    ]
    if pending_months:
        means_df = checkpointed(
            _means_as_of(_sums_by_validity_period(records_df, valid_df), pending_months)
        )
        write_tasks = [
            partial(
                tables[m].replace,
                filter_eq(means_df, "month_start", m),
                version=target_versions[m],
            )
            for m in pending_months
        ]
        run_concurrently(spark, *write_tasks)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(
        *map(find_snapshot_path, target_versions)
    )


def _sums_by_validity_period(
    records_df: DataFrame, amendments_df: DataFrame
) -> DataFrame:
    """Count and sum record versions by origin and validity period, from month `since` to `until` (exclusive).

    Each month's means can be derived from these without subtraction. This takes one scan of the records for any
    number of months, and avoids the floating-point error from subtracting a very large superseded value.
    """
    version_window = Window.partitionBy(RECORD_ID).orderBy("since")
    versions_df = checkpointed(
        latest_per_key(amendments_df, [RECORD_ID, "month_start"], AMENDMENT_ORDER)
        .withColumnRenamed("month_start", "since")
        .withColumns(
            {
                "until": F.lead("since").over(version_window),
                "no": F.row_number().over(version_window),
            }
        )
    )
    first_change_lookup = Lookup.measured(
        versions_df.filter("no = 1").selectExpr(RECORD_ID, "since AS until"), RECORD_ID
    )
    originals_df = first_change_lookup.join(
        records_df, "left", spread_by=RECORD_ID
    ).select(ORIGIN, VALUE, "until")
    upserts_df = versions_df.filter(F.col("change_kind") == UPSERT).select(
        ORIGIN, VALUE, "since", "until"
    )
    value = nan_to_null(VALUE)
    return (
        upserts_df.unionByName(originals_df, allowMissingColumns=True)
        .filter(F.isnotnull(ORIGIN))
        .groupBy(ORIGIN, "since", "until")
        .agg(
            F.count("*").alias("n_records"),
            F.count(value).alias("n_values"),
            F.sum(value).alias("total"),
        )
    )


def _means_as_of(
    period_sums_df: DataFrame, months: Sequence[datetime.date]
) -> DataFrame:
    return (
        period_sums_df.withColumn(
            "month_start", F.explode(literal_array(months, "date"))
        )
        .filter("(since > month_start OR until <= month_start) IS NOT TRUE")
        .groupBy("month_start", ORIGIN)
        .agg(
            F.expr("sum(n_records) AS n_records"),
            F.expr("sum(n_values) AS n_values"),
            F.expr("try_divide(sum(total), sum(n_values)) AS mean_value"),
        )
    )
