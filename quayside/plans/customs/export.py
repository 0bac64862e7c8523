"""Export records as CSV, partitioned by origin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans.customs.columns import ORIGIN, RECORD_ID
from quayside.plans.customs.deliveries import DELIVERY_COLUMNS
from quayside.settings import LISTING_PARALLELISM, cap_at_core_count, configured
from quayside.sources.csv_layout import CsvLayout
from quayside.sources.csv_pieces import read_splits, scan_files
from quayside.sources.csv_reader import read_records
from quayside.sources.csv_writer import publish_csv

OTHER = "OTHER"

# Only empty fields are read as null in an export, so values such as a port named 'NA' are preserved.
EXPORT_LAYOUT = CsvLayout(
    {RECORD_ID: "bigint", **DELIVERY_COLUMNS}, missing_tokens=("",)
)


def run_export(records: DataFrame, output: str) -> DataFrame:
    """Publish all records as Latin-1 CSV and read them back with their `folder` partition value.

    Origins that aren't three uppercase letters go to the OTHER partition. A rerun overwrites the whole export.
    """
    folder = F.when(F.col(ORIGIN).rlike(r"\A[A-Z]{3}\z"), F.col(ORIGIN)).otherwise(
        OTHER
    )
    export_path = publish_csv(
        records.withColumn("folder", folder), output, partition_by="folder"
    )
    spark = records.sparkSession
    with configured(spark, cap_at_core_count(spark, LISTING_PARALLELISM)):
        splits = read_splits(scan_files(spark.read, export_path))
    folder_from_path = F.regexp_extract("file_path", r"/folder=([A-Z]+)/[^/]*$", 1)
    return read_records(
        splits.withColumn("folder", folder_from_path), EXPORT_LAYOUT, leading=["folder"]
    )
