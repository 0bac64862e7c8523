"""Queries on the delivered CSV files, which are stored as bytes in `customs_files`."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.comparison import run_comparison
from quayside.plans.customs import deliveries
from quayside.plans.customs.columns import (
    DEFAULT_CHUNKS,
    EXPORT,
    EXTRACT_SIZES,
    GOODS,
    ORIGIN,
    VALUE,
)
from quayside.plans.customs.deliveries import DELIVERY_COLUMNS
from quayside.plans.customs.report import run_field_report, run_report
from quayside.plans.customs.transcode import run_transcode, verify_copies
from quayside.sources import csv_reader
from quayside.sources.archive import read_archive_splits, extract_archive
from quayside.sources.tables import CUSTOMS_FILES, CUSTOMS_RECORDS
from quayside.workspace import new_scratch_path


def customs_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full report from CSV: the first records from China, the mean value per origin and the top values."""
    return run_report(
        spark,
        _extract_customs_files(spark, sf_dir),
        new_scratch_path(spark, "report"),
        declared=DELIVERY_COLUMNS,
    )


def customs_chunked_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full report from CSV in four chunks and merge the results."""
    output = new_scratch_path(spark, "report")
    return run_report(
        spark,
        _extract_customs_files(spark, sf_dir),
        output,
        n_chunks=DEFAULT_CHUNKS,
        declared=DELIVERY_COLUMNS,
    )


def customs_inferred_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full report on files with arbitrary columns, inferring the schema and returning per-field results."""
    return run_field_report(
        spark, _extract_customs_files(spark, sf_dir), new_scratch_path(spark, "report")
    )


def customs_csv_transcode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcode each file to UTF-8, then read the copy back to count its records and non-ASCII characters."""
    copies = run_transcode(
        spark, _extract_customs_files(spark, sf_dir), new_scratch_path(spark, "copies")
    )
    return verify_copies(copies).drop("file_path", "copy_path")


def customs_comparison_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark the unchunked and chunked reports, returning row counts and elapsed seconds per task."""
    return run_comparison(
        spark,
        _extract_customs_files(spark, sf_dir),
        new_scratch_path(spark, "comparison"),
    )


def customs_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid CSV records into one typed table, numbered in input order."""
    return deliveries.run_load(
        spark, _extract_customs_files(spark, sf_dir), new_scratch_path(spark, "load")
    )


def customs_csv_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each file's header, count its malformed records and identify any earlier file it duplicates."""
    return deliveries.validate_deliveries(CUSTOMS_FILES.read(spark, sf_dir))


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all CSV files, taking column names from their headers and inferring the types."""
    return csv_reader.csv_scan(spark, _extract_customs_files(spark, sf_dir))


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the narrowest type for each CSV column and return it with the supporting counts."""
    return deliveries.run_schema_inference(
        spark,
        _extract_customs_files(spark, sf_dir),
        new_scratch_path(spark, "inferred"),
    )


def csv_missing_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences of each missing-value token per CSV column."""
    rows = csv_reader.parse(
        read_archive_splits(CUSTOMS_FILES.read(spark, sf_dir)),
        csv_reader.SCHEMALESS_LAYOUT,
    )
    return deliveries.run_missing_value_cleanup(
        rows, new_scratch_path(spark, "cleaned")
    )


def scan_first_n(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the first 100,000 CSV records in file order as a working extract, and the first 1,000 as a preview."""
    return deliveries.read_first_n_records(
        spark,
        _extract_customs_files(spark, sf_dir),
        EXTRACT_SIZES,
        [GOODS, ORIGIN, VALUE],
    )


def union_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the CSV records to the loaded records, matching columns by name and numbering rows consecutively."""
    splits = read_archive_splits(CUSTOMS_FILES.read(spark, sf_dir))
    return deliveries.append_deliveries(
        CUSTOMS_RECORDS.read(spark, sf_dir), splits, [GOODS, ORIGIN, EXPORT, VALUE]
    )


def _extract_customs_files(spark: SparkSession, sf_dir: str) -> str:
    return extract_archive(CUSTOMS_FILES.read(spark, sf_dir))
