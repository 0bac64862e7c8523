"""Read CSV files into typed, sequentially numbered records, quarantining invalid files and records.

Files are read, tokenized and validated once, and the result is materialized. Row numbers come from counting each
split's records over a few narrow columns and looking up the split's offset. The text is never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv import split_fields
from quayside.operators.lookup import Lookup
from quayside.operators.ranges import RangedWindow
from quayside.operators.relational import filter_computed
from quayside.settings import CSV_OPEN_COST_BYTES, FILE_OPEN_COST, configured
from quayside.sources.csv_layout import EMPTY, CsvLayout
from quayside.sources.csv_pieces import (
    LATIN_1,
    file_id,
    file_order,
    read_leading_splits,
    read_splits,
    scan_files,
)
from quayside.sources.csv_schema import to_column_types, infer_types
from quayside.sources.storage import list_empty_files
from quayside.workspace import store_with_count, staged

# The initial estimate of bytes per requested record, and its multiplier when a read yields too few records.
# These only affect how much extra input is read, never the result.
INITIAL_BYTES_PER_RECORD = 256
ESTIMATE_GROWTH_FACTOR = 4

SCHEMALESS_LAYOUT = CsvLayout({}, keeps_text=True)


def read_records(
    splits: DataFrame, layout: CsvLayout, leading: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return unnumbered valid records with the `leading` split columns first, in one pass with no shuffle."""
    records = layout.locate(splits).selectExpr(
        "*", "explode(if(file_fault IS NULL, records, NULL)) AS record"
    )
    fields = split_fields(F.col("record"))
    typed_df = records.select(
        *leading, *layout.values(fields), layout.record_fault(fields).alias("fault")
    )
    return (
        filter_computed(typed_df, F.isnull("fault"))
        .drop("fault")
        .toDF(*leading, *layout.names(taken=leading))
    )


def parse(
    splits: DataFrame,
    layout: CsvLayout,
    store: Callable[[DataFrame], DataFrame] = staged,
) -> DataFrame:
    """Materialize one row per record, plus one for each split that is empty or belongs to an invalid file.

    Valid records have the layout's values and a `serial` that is consecutive within the split. Quarantined rows
    have a `reason` and their raw text in `rejected`. One row per valid file is flagged `is_first`.
    """
    fields = split_fields(F.col("record"))
    file_error = F.expr("if(opens_file, file_fault, NULL)")
    validated_df = (
        layout.locate(splits)
        .selectExpr(
            "*",
            "posexplode_outer(if(file_fault IS NULL, records, NULL)) AS (index, record)",
        )
        .select(
            "file_path",
            "file_id",
            "piece",
            "index",
            F.expr(
                "opens_file AND file_fault IS NULL AND coalesce(index, 0) = 0 AS is_first"
            ),
            F.coalesce(file_error, layout.record_fault(fields)).alias("reason"),
            F.expr("coalesce(record, array_join(header, ',')) AS rejected"),
            *(
                ["header", fields.alias("fields")]
                if layout.keeps_text
                else layout.values(fields)
            ),
        )
    )
    serial = F.when(
        F.isnull("reason") & F.isnotnull("index"), F.monotonically_increasing_id()
    )
    parsed_df = validated_df.withColumns(
        {"serial": serial, "rejected": F.expr("if(reason IS NULL, NULL, rejected)")}
    )
    with configured(
        parsed_df.sparkSession,
        {FILE_OPEN_COST: CSV_OPEN_COST_BYTES.get(parsed_df.sparkSession)},
    ):
        return store(parsed_df)


def set_aside(parsed_df: DataFrame) -> DataFrame:
    """Return the files and records rejected by `parse`, each with a `reason` and the record or header text."""
    return parsed_df.filter("reason IS NOT NULL").selectExpr(
        "file_id", "file_path", "reason", "rejected AS record"
    )


def parse_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Build `set_aside` input rows for zero-byte files, which produce no splits."""
    return list_empty_files(spark, path).select(
        "file_path",
        file_id(),
        F.lit(EMPTY).alias("reason"),
        F.lit(None).cast("string").alias("rejected"),
    )


def numbered(parsed_df: DataFrame, per_file: bool = False) -> DataFrame:
    """Return the valid rows from `parse` with a zero-based row number `place`, either global or `per_file`."""
    valid_df = parsed_df.filter("serial IS NOT NULL")
    counts, n_splits = store_with_count(
        valid_df.groupBy("file_path", "piece").agg(
            F.count("*").alias("n_kept"), F.min("serial").alias("first_serial")
        )
    )
    join_key = F.struct("file_path", "piece").alias("key")
    offsets = (
        RangedWindow(
            counts,
            [*file_order(), "piece"],
            ["file_path"] if per_file else [],
            n_splits,
        )
        .accumulated("n_kept", "sum")
        .select(join_key, F.expr("sum.running - n_kept - first_serial AS shift"))
    )
    joined_df = Lookup.measured(offsets, "key").join(
        valid_df.select("*", join_key), "inner", spread_by="key"
    )
    return joined_df.withColumn("place", F.col("serial") + F.col("shift"))


def to_typed_records(
    df: DataFrame, layout: CsvLayout, row_id_col: str = "row_id"
) -> DataFrame:
    """Select the row number (as `row_id_col`), `file_id` and the layout's typed columns from `numbered` output."""
    if "fields" in df.columns:
        df = layout.locate(df).select(
            "place", "file_id", *layout.values(F.col("fields"))
        )
    names = layout.names(taken=[row_id_col, "file_id"])
    return df.select(
        "place", "file_id", *[f"value{index}" for index in range(len(names))]
    ).toDF(row_id_col, "file_id", *names)


@dataclass(frozen=True)
class CsvLoad:
    """The parsed CSV input at `path`. With a `limit`, the input is truncated after that many valid records."""

    parsed: DataFrame
    layout: CsvLayout
    path: str
    limit: int | None

    @cached_property
    def records(self) -> DataFrame:
        return self.records_as(self.layout)

    def records_as(self, layout: CsvLayout) -> DataFrame:
        """Return valid records with `row_id` and `file_id` first. Any `layout` works if raw text was stored."""
        df = (
            self._numbered
            if self.limit is None
            else self._numbered.filter(F.col("place") < self.limit)
        )
        return to_typed_records(df, layout)

    @property
    def rows(self) -> DataFrame:
        """The output of `parse`, truncated at the record limit if there is one."""
        return self.parsed.filter(self._is_before_end)

    @property
    def quarantine(self) -> DataFrame:
        empty_files = parse_empty_files(self.parsed.sparkSession, self.path)
        combined_df = self.parsed.unionByName(
            empty_files, allowMissingColumns=True
        ).filter(self._is_before_end)
        return set_aside(combined_df).hint("rebalance", "file_path")

    @cached_property
    def _numbered(self) -> DataFrame:
        return numbered(self.parsed)

    @cached_property
    def _is_before_end(self) -> Column:
        if not self.limit:
            return F.lit(self.limit is None)
        sort_keys = [*file_order(), F.col("piece"), F.col("index")]
        last_record_df = self._numbered.filter(F.col("place") == self.limit - 1).select(
            *sort_keys
        )
        for row in last_record_df.collect():
            upper_bound = [
                F.lit(value).cast(field.dataType)
                for value, field in zip(row, last_record_df.schema)
            ]
            return F.struct(*sort_keys) <= F.struct(*upper_bound)
        return F.lit(True)


def load_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    limit: int | None = None,
    encoding: str = LATIN_1,
) -> CsvLoad:
    """Load a CSV file or directory. With a `limit`, return at most that many records and stop reading early."""
    return CsvLoad(
        _parse_at_least(scan_files(spark.read, path), layout, limit, encoding),
        layout,
        path,
        limit,
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    limit: int | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read any CSV file or directory, prepending `row_id` and `file_id` and dropping records with extra fields.

    If `columns` is omitted, the schema is inferred from the returned records.
    """
    if columns is not None:
        return load_csv(spark, path, CsvLayout(columns), limit, encoding).records
    csv_load = load_csv(spark, path, SCHEMALESS_LAYOUT, limit, encoding)
    return csv_load.records_as(CsvLayout(to_column_types(infer_types(csv_load.rows))))


def _parse_at_least(
    files: DataFrame, layout: CsvLayout, min_records: int | None, encoding: str
) -> DataFrame:
    """Parse all of `files`, or a prefix of the input containing at least `min_records` valid records."""
    if min_records is not None:
        if min_records < 0:
            raise ValueError(
                f"The record limit must not be negative, got {min_records}."
            )
        [[total_bytes]] = files.selectExpr("coalesce(sum(size), 0)").collect()
        n_bytes = max(min_records, 1) * INITIAL_BYTES_PER_RECORD
        while n_bytes < total_bytes:
            parsed_df = parse(read_leading_splits(files, n_bytes, encoding), layout)
            if parsed_df.filter("serial IS NOT NULL").count() >= min_records:
                return parsed_df
            n_bytes *= ESTIMATE_GROWTH_FACTOR
    return parse(read_splits(files, encoding), layout)
