"""Queries that split the records into four consecutive chunks and measure how chunking biases the means."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.values import nan_to_null
from quayside.operators import chunks, ordering
from quayside.plans.customs.chunking import chunking_bias, describe_chunks, extract_bias
from quayside.plans.customs.columns import (
    CHINA,
    DEFAULT_CHUNKS,
    EXTRACT_SIZES,
    ORIGIN,
    RECORD_ID,
    VALUE,
)
from quayside.sources.tables import CUSTOMS_RECORDS


def chunk_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each record a row index in input order and a chunk ID."""
    return chunks.chunk_assign(
        CUSTOMS_RECORDS.read(spark, sf_dir).select(RECORD_ID), DEFAULT_CHUNKS, RECORD_ID
    )


def row_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the second chunk's full records, selected by row index range."""
    records = CUSTOMS_RECORDS.read(spark, sf_dir)
    return ordering.relative_slice(
        records,
        lambda n: tuple(chunks.chunk_boundaries(n, DEFAULT_CHUNKS)[:2]),
        RECORD_ID,
    )


def chunk_group_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and count of dutiable values per chunk and origin."""
    return chunks.chunk_group_mean(_read_chunked_records(spark, sf_dir), ORIGIN, VALUE)


def mean_of_chunk_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each origin's unweighted mean of chunk means, as in the chunked report. This is not the true mean."""
    return chunks.mean_of_chunk_means(
        _read_chunked_records(spark, sf_dir), ORIGIN, VALUE
    )


def sort_within_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank records by dutiable value within each chunk."""
    ranked = chunks.sort_within_chunks(
        _read_chunked_records(spark, sf_dir), VALUE, RECORD_ID
    )
    return ranked.select(
        RECORD_ID, chunks.CHUNK, "chunk_pos", ORIGIN, nan_to_null(VALUE).alias(VALUE)
    )


def chunk_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each chunk: bounds, row count, count of records from China, distinct origin count and value range."""
    return describe_chunks(_read_chunked_records(spark, sf_dir), CHINA)


def chunk_mean_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each origin's mean of chunk means with its true mean, for 1 to 64 chunks."""
    return chunking_bias(
        CUSTOMS_RECORDS.read(spark, sf_dir), chunk_counts=(1, 2, 4, 8, 16, 64)
    )


def first_n_mean_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each origin's mean over the first 100,000 and 1,000 records with its mean over all records."""
    return extract_bias(CUSTOMS_RECORDS.read(spark, sf_dir), EXTRACT_SIZES)


def _read_chunked_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return chunks.with_chunks(
        CUSTOMS_RECORDS.read(spark, sf_dir), DEFAULT_CHUNKS, RECORD_ID
    )
