"""Delivered files archived in a table, each with a unique `file_id` and its raw bytes in `content`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.csv_pieces import is_large, read_splits, scan_files
from quayside.sources.storage import write_files
from quayside.workspace import new_scratch_path


def extract_archive(archive: DataFrame) -> str:
    """Extract the files to a new scratch directory and return its path. File names preserve IDs and order."""
    output_dir = new_scratch_path(archive.sparkSession, "deliveries")
    write_files(archive.select(_file_name().alias("name"), "content"), output_dir)
    return output_dir


def read_archive_splits(archive: DataFrame) -> DataFrame:
    """Read the CSV splits of the archived files directly from the table.

    Only files too large for one task are extracted, so that they can be read in parallel.
    """
    files = with_size(archive)
    large_files = scan_files(
        archive.sparkSession.read, extract_archive(files.filter(is_large(files)))
    )
    small_files = repartition_across_cores(files.filter(~is_large(files))).select(
        _file_name().alias("file_path"), "size", "content"
    )
    return read_splits(small_files.unionByName(large_files)).withColumn(
        "file_path", _file_name()
    )


def with_size(archive: DataFrame) -> DataFrame:
    return archive.withColumn("size", F.length("content").cast("bigint"))


def repartition_across_cores(archive: DataFrame) -> DataFrame:
    """Repartition the archive by `file_id` if it has too few partitions to use every core."""
    n_cores = archive.sparkSession.sparkContext.defaultParallelism
    return (
        archive.repartition(n_cores, "file_id")
        if archive.rdd.getNumPartitions() < n_cores
        else archive
    )


def _file_name() -> Column:
    return F.format_string("delivery_%d.csv", "file_id")
