"""Transcode delivered files to UTF-8 and verify that the copies load without data loss."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.customs.deliveries import REQUIRED_COLUMNS_LAYOUT
from quayside.sources.csv_pieces import LATIN_1, file_id, scan_files
from quayside.sources.csv_reader import load_csv
from quayside.sources.storage import copy_as_utf_8, list_empty_files
from quayside.sources.versioned import publish


class TranscodeResult(NamedTuple):
    folder: str
    files: DataFrame


def run_transcode(
    spark: SparkSession, input_path: str, output: str, encoding: str = LATIN_1
) -> TranscodeResult:
    """Write a lossless UTF-8 copy of every file to a new folder under `output`, and publish a manifest as `files`."""
    source_files = (
        scan_files(spark.read, input_path)
        .select("file_path")
        .union(list_empty_files(spark, input_path))
    )
    folder = f"{output}/utf-8-{uuid.uuid4().hex[:12]}"
    copied_files = copy_as_utf_8(source_files, input_path, folder, encoding)
    return TranscodeResult(
        folder, publish(copied_files.select(file_id(), "*"), f"{output}/files")
    )


def verify_copies(copies: TranscodeResult) -> DataFrame:
    """Load the copies and add per-file counts of valid records and their non-ASCII characters to the manifest."""
    n_non_ascii = F.length(
        F.regexp_replace(F.array_join("fields", ""), r"\p{ASCII}+", "")
    )
    counts = (
        load_csv(
            copies.files.sparkSession,
            copies.folder,
            REQUIRED_COLUMNS_LAYOUT,
            encoding="utf-8",
        )
        .rows.filter("serial IS NOT NULL")
        .groupBy(
            F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))).alias(
                "copy_path"
            )
        )
        .agg(F.count("*").alias("n_kept"), F.sum(n_non_ascii).alias("n_non_ascii"))
    )
    return copies.files.join(counts, "copy_path", "left").fillna(
        {"n_kept": 0, "n_non_ascii": 0}
    )
