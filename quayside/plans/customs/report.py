"""The customs report: filter records by origin, compute the mean value per origin, and sort records by value.

The three tasks are independent, and each reads all records. `Analysis` runs them over the whole input.
`ChunkedAnalysis` runs them per chunk of consecutive records and merges the results, which gives the same
matches and sort order, but an unweighted mean of the per-chunk means.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.values import quoted
from quayside.operators.aggregates import group_mean
from quayside.operators.chunks import (
    CHUNK,
    CHUNK_POS,
    check_chunk_count,
    chunk_id_at,
    concatenate_chunks,
    mean_of_chunk_means,
    merge_sorted_chunks,
    sort_within_chunks,
    tally_values,
)
from quayside.operators.ordering import row_ordinal, sort_desc
from quayside.operators.ranges import Tally
from quayside.operators.relational import filter_eq
from quayside.plans.customs.columns import (
    CHINA,
    DESCRIPTION,
    ORIGIN,
    PREVIEW_ROWS,
    ROW_ID,
    VALUE,
)
from quayside.plans.customs.deliveries import InferredLoadResult, run_inferred_load
from quayside.sources.csv_pieces import LATIN_1
from quayside.sources.csv_schema import TYPES
from quayside.sources.versioned import publish
from quayside.workspace import run_concurrently, store_with_count, staged

ADDED_COLUMNS = ("match_pos", "sort_pos", CHUNK, CHUNK_POS)


def filter_by_origin(
    records: DataFrame,
    origin: str,
    position_column: str,
    n_positions: int | None = None,
) -> DataFrame:
    """Return the full records that exactly match `origin`, renumbered in input order as `match_pos`.

    If `position_column` is known to range from 0 up to `n_positions`, pass that bound to save two scans.
    """
    matches = filter_eq(records, ORIGIN, origin)
    if n_positions is None:
        return row_ordinal(matches, [position_column], "match_pos")
    tally = Tally.of_positions(matches, position_column, n_positions)
    return row_ordinal(tally.rows, [position_column], "match_pos", tally=tally).drop(
        tally.block
    )


def compute_origin_means(records: DataFrame) -> DataFrame:
    """Compute the exact `mean_value` per origin, numbering the origins in code point order as `origin_pos`."""
    return _add_origin_position(group_mean(records, ORIGIN, VALUE))


def merge_chunk_means(chunked: DataFrame) -> DataFrame:
    """Like `compute_origin_means`, but `mean_value` is the unweighted mean of the per-chunk means."""
    merged = mean_of_chunk_means(chunked, ORIGIN, VALUE)
    return _add_origin_position(merged.withColumnRenamed("mean_of_means", "mean_value"))


class TaskResult(NamedTuple):
    rows: DataFrame
    n_rows: int


@dataclass(frozen=True)
class Analysis:
    """Filter, aggregate and sort tasks. Each publishes its full result under `output` and returns it with a row count.

    Pass `n_rows` if the record count is known, to avoid recounting in the tasks.
    """

    records: DataFrame
    output: str
    origin: str = CHINA
    n_rows: int | None = None

    def filter(self) -> TaskResult:
        return self._publish(self._matches(), "matches")

    def aggregate(self) -> TaskResult:
        return self._publish(self._means(), "means")

    def sort(self) -> TaskResult:
        return self._publish(self._sorted(), "sorted")

    def answer_all(self) -> list[DataFrame]:
        results = run_concurrently(
            self.records.sparkSession, self.filter, self.aggregate, self.sort
        )
        return [result.rows for result in results]

    def in_chunks(self, n_chunks: int) -> "ChunkedAnalysis":
        n_rows = self.records.count() if self.n_rows is None else self.n_rows
        chunked = self.records.withColumn(CHUNK, chunk_id_at(ROW_ID, n_rows, n_chunks))
        return ChunkedAnalysis(
            chunked, self.output, self.origin, n_rows=n_rows, n_chunks=n_chunks
        )

    def _publish(self, df: DataFrame, name: str) -> TaskResult:
        return TaskResult(
            *store_with_count(df, store=partial(publish, path=f"{self.output}/{name}"))
        )

    def _matches(self) -> DataFrame:
        return filter_by_origin(self.records, self.origin, ROW_ID, self.n_rows)

    def _means(self) -> DataFrame:
        return compute_origin_means(self.records)

    def _sorted(self) -> DataFrame:
        return sort_desc(self.records, VALUE, ROW_ID, n_rows=self.n_rows)


@dataclass(frozen=True, kw_only=True)
class ChunkedAnalysis(Analysis):
    """Run each task per chunk and merge the results. `chunk_pos` is a row's position within its chunk's result."""

    n_rows: int
    n_chunks: int

    def _matches(self) -> DataFrame:
        matches = filter_eq(self.records, ORIGIN, self.origin)
        tally = Tally.of_positions(matches, ROW_ID, self.n_rows, [CHUNK], self.n_chunks)
        per_chunk = row_ordinal(
            tally.rows, [ROW_ID], CHUNK_POS, by=[CHUNK], tally=tally
        )
        return concatenate_chunks(
            staged(per_chunk.drop(tally.block)), "match_pos", tally
        )

    def _means(self) -> DataFrame:
        return merge_chunk_means(self.records)

    def _sorted(self) -> DataFrame:
        tally = tally_values(self.records, VALUE, ROW_ID, self.n_rows, self.n_chunks)
        per_chunk = sort_within_chunks(tally.rows, VALUE, ROW_ID, self.n_rows, tally)
        return merge_sorted_chunks(
            staged(per_chunk), VALUE, "sort_pos", self.n_rows, tally
        ).drop(tally.block)


def load_for_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    limit: int | None,
    encoding: str,
    declared: Mapping[str, str],
) -> InferredLoadResult:
    """Parse the deliveries once for all tasks, keeping the `declared` columns and all source columns."""
    return run_inferred_load(
        spark, input_path, output, limit, encoding, declared, ADDED_COLUMNS
    )


def run_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    origin: str = CHINA,
    limit: int | None = None,
    n_chunks: int | None = None,
    encoding: str = LATIN_1,
    declared: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a CSV file or folder, publish the `matches`, `means` and `sorted` results, and return a summary.

    The load publishes `records` and `quarantine`. Set `limit` to load only the first records, and `n_chunks` to
    run the chunked analysis. Records keep all source columns, with types inferred unless given in `declared`.
    """
    if n_chunks is not None:
        check_chunk_count(n_chunks)
    records, n_records, _ = load_for_report(
        spark, input_path, output, limit, encoding, declared or {}
    )
    analysis = Analysis(records, output, origin, n_records)
    return summarize(
        *(analysis if n_chunks is None else analysis.in_chunks(n_chunks)).answer_all()
    )


def run_field_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    origin: str = CHINA,
    limit: int | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Like `run_report` for any schema, but unpivot all matches and the top records to one summary row per field."""
    records, n_records, column_types = run_inferred_load(
        spark, input_path, output, limit, encoding, reserved=ADDED_COLUMNS
    )
    matches, means, sorted_records = Analysis(
        records, output, origin, n_records
    ).answer_all()

    def build_field_struct(header_name: str, stored_name: str) -> Column:
        values_by_type = {
            dtype: (
                F.col(quoted(stored_name))
                if dtype == column_types[header_name]
                else F.lit(None)
            )
            for dtype in TYPES
        }
        metadata = F.lit(header_name).alias("column_name"), F.lit(
            column_types[header_name]
        ).alias("inferred_type")
        return F.struct(
            *metadata,
            *[
                value.cast(dtype).alias(f"as_{dtype}")
                for dtype, value in values_by_type.items()
            ],
        )

    fields = F.inline(
        F.array(*map(build_field_struct, column_types, records.columns[2:]))
    )
    top_records = sorted_records.filter(F.col("sort_pos") < PREVIEW_ROWS)
    all_means = means.selectExpr(
        "'aggregate' AS section",
        "origin_pos AS pos",
        f"{ORIGIN} AS as_string",
        "mean_value AS as_double",
    )
    return (
        matches.select(
            F.lit("filter").alias("section"),
            F.col("match_pos").alias("pos"),
            ROW_ID,
            fields,
        )
        .union(top_records.select(F.lit("sort"), "sort_pos", ROW_ID, fields))
        .unionByName(all_means, allowMissingColumns=True)
    )


def summarize(
    matches: DataFrame, means: DataFrame, sorted_records: DataFrame
) -> DataFrame:
    """Combine the first matches, all means and the top records by value into one summary, labelled by `section`."""
    description_columns, chunk_columns = (
        {name} & set(matches.columns) for name in (DESCRIPTION, CHUNK)
    )
    preview_columns = [
        ROW_ID,
        ORIGIN,
        *description_columns,
        f"{VALUE} AS value_php",
        *chunk_columns,
    ]
    previews = (
        matches.selectExpr("'filter' AS section", "match_pos AS pos", *preview_columns)
        .unionByName(
            sorted_records.selectExpr(
                "'sort' AS section", "sort_pos AS pos", *preview_columns
            )
        )
        .filter(F.col("pos") < PREVIEW_ROWS)
    )
    all_means = means.selectExpr(
        "'aggregate' AS section", "origin_pos AS pos", ORIGIN, "mean_value AS value_php"
    )
    return previews.unionByName(all_means, allowMissingColumns=True)


def _add_origin_position(means: DataFrame) -> DataFrame:
    materialized, n_origins = store_with_count(means)
    return row_ordinal(materialized, [ORIGIN], "origin_pos", n_rows=n_origins)
