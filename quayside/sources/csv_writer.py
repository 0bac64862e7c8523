"""Write Latin-1 CSV files with headers, in the format that `csv_reader` expects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import nan_to_null
from quayside.sources.csv_pieces import LATIN_1
from quayside.sources.versioned import VersionedTable

CSV_OPTIONS = {
    "header": True,
    "encoding": LATIN_1,
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_csv_field(name: str, data_type: str) -> Column:
    """Format a column as a CSV field string.

    Line breaks are normalized to LF, NaN becomes an empty field, and infinity is written as a number that
    overflows to infinity when parsed. The encoder later replaces characters outside Latin-1 with '?'.
    """
    if data_type == "string":
        return F.replace(
            F.replace(name, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
        )
    if data_type in ("float", "double"):
        return F.replace(
            nan_to_null(name).cast("string"), F.lit("Infinity"), F.lit("1e999")
        )
    return F.col(name).cast("string")


def publish_csv(df: DataFrame, path: str, partition_by: str) -> str:
    """Publish `df` at `path` as CSV partitioned by `partition_by`, and return the new version's directory.

    Previous exports are then hidden, not deleted, so a recursive read of `path` sees no duplicates.
    Rebalancing coalesces a small partition into one file and spreads a skewed one across many tasks.
    """
    formatted_df = df.hint("rebalance", partition_by).select(
        *[
            name if name == partition_by else format_csv_field(name, dtype).alias(name)
            for name, dtype in df.dtypes
        ]
    )
    writer = (
        formatted_df.write.format("csv")
        .options(**CSV_OPTIONS)
        .partitionBy(partition_by)
    )
    table = VersionedTable(df.sparkSession, path)
    version_dir = table.save(writer)
    table.hide_superseded()
    return version_dir
