"""Queries that filter, sort, profile, amend and export the loaded customs records."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import aggregates, ordering, relational
from quayside.operators.profile import column_profile
from quayside.plans.customs.amendments import run_merge
from quayside.plans.customs.columns import (
    CHINA,
    DESCRIPTION,
    ORIGIN,
    PREVIEW_ROWS,
    RECORD_ID,
    VALUE,
)
from quayside.plans.customs.export import run_export
from quayside.plans.customs.quality import last_versions
from quayside.plans.customs.report import filter_by_origin
from quayside.sources.tables import CUSTOMS_AMENDMENTS, CUSTOMS_RECORDS
from quayside.sources.versioned import publish
from quayside.workspace import new_scratch_path


def filter_eq(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records from China with all columns, renumbered in input order."""
    return filter_by_origin(CUSTOMS_RECORDS.read(spark, sf_dir), CHINA, RECORD_ID)


def head_n(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five records from China in input order."""
    matches = relational.filter_eq(CUSTOMS_RECORDS.read(spark, sf_dir), ORIGIN, CHINA)
    return ordering.head_n(matches, PREVIEW_ROWS, RECORD_ID)


def sort_desc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort and number all records by descending dutiable value, and write them in that order."""
    sorted_records = ordering.sort_desc(
        CUSTOMS_RECORDS.read(spark, sf_dir), VALUE, RECORD_ID
    )
    return publish(sorted_records, new_scratch_path(spark, "sorted"))


def top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five records with the highest dutiable value."""
    return ordering.top_k(
        CUSTOMS_RECORDS.read(spark, sf_dir), VALUE, PREVIEW_ROWS, RECORD_ID
    )


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each record's ID, along with its origin and dutiable value under short aliases."""
    aliases = {RECORD_ID: RECORD_ID, ORIGIN: "origin", VALUE: "value_php"}
    return relational.project_columns(CUSTOMS_RECORDS.read(spark, sf_dir), aliases)


def row_ordinal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the records in `lodged_at` order, which differs from input order when records arrive late."""
    records = CUSTOMS_RECORDS.read(spark, sf_dir).select(RECORD_ID, "lodged_at")
    return ordering.row_ordinal(records, ["lodged_at", RECORD_ID], "lodged_pos")


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records."""
    return aggregates.row_count(CUSTOMS_RECORDS.read(spark, sf_dir))


def customs_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing and distinct values in each column of the records."""
    return column_profile(CUSTOMS_RECORDS.read(spark, sf_dir))


def resent_record_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate resubmitted declaration lines, keeping the latest version of each."""
    return last_versions(CUSTOMS_RECORDS.read(spark, sf_dir))


def customs_amendment_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest amendments into the records as updates, inserts or deletes."""
    records = CUSTOMS_RECORDS.read(spark, sf_dir)
    amendments = CUSTOMS_AMENDMENTS.read(spark, sf_dir)
    return run_merge(records, amendments, new_scratch_path(spark, "merged"))


def origin_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the records as Latin-1 CSV partitioned by origin, and read them back."""
    exported = run_export(
        CUSTOMS_RECORDS.read(spark, sf_dir), new_scratch_path(spark, "export")
    )
    return exported.select(RECORD_ID, "folder", ORIGIN, "port", DESCRIPTION, VALUE)
