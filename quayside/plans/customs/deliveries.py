"""Validate and load the delivered CSV files."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv import split_fields
from quayside.functions.values import literal_array, nan_to_null
from quayside.operators.lookup import Lookup
from quayside.operators.ordering import row_ordinal
from quayside.operators.relational import union_all
from quayside.plans.customs.columns import ORIGIN, RECORD_ID, ROW_ID, VALUE
from quayside.sources.archive import (
    read_archive_splits,
    repartition_across_cores,
    with_size,
)
from quayside.sources.csv_layout import BAD_VALUE, SURPLUS_FIELDS, CsvLayout
from quayside.sources.csv_pieces import LATIN_1, is_large, read_whole_files
from quayside.sources.csv_reader import (
    SCHEMALESS_LAYOUT,
    to_typed_records,
    load_csv,
    numbered,
    parse,
)
from quayside.sources.csv_schema import (
    to_column_types,
    to_text_maps,
    to_typed_maps,
    infer_types,
    count_missing_tokens,
)
from quayside.sources.versioned import publish
from quayside.workspace import (
    checkpointed,
    run_concurrently,
    store_with_count,
    store_with_metrics,
)

DELIVERY_COLUMNS = {
    "entry_id": "bigint",
    "item_no": "bigint",
    "lodged_at": "string",
    "port": "string",
    "importer_id": "bigint",
    "hscode": "string",
    "goodsdescription": "string",
    "countryorigin_iso3": "string",
    "countryexport_iso3": "string",
    "preferential": "boolean",
    "netmasskg": "double",
    "dutiablevaluephp": "double",
    "dutiestaxes": "double",
}

# Layout for files with an unknown schema. Origin and value are required because every analysis needs them.
REQUIRED_COLUMNS_LAYOUT = CsvLayout(
    {ORIGIN: "string", VALUE: "double"}, required=(ORIGIN, VALUE), keeps_text=True
)


class InferredLoadResult(NamedTuple):
    records: DataFrame
    n_records: int
    columns: dict[str, str]


def build_delivery_layout(names: Sequence[str] = tuple(DELIVERY_COLUMNS)) -> CsvLayout:
    """Build a CSV layout for the columns in `names`, always including origin and value."""
    return CsvLayout(
        {name: DELIVERY_COLUMNS[name] for name in [*names, ORIGIN, VALUE]},
        REQUIRED_COLUMNS_LAYOUT.required,
    )


def run_load(
    spark: SparkSession,
    input_path: str,
    output: str,
    limit: int | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Publish the deliveries as a typed `records` table, with invalid input going to `quarantine`.

    If `limit` is set, only the first `limit` records are loaded. Columns not in `DELIVERY_COLUMNS` are dropped.
    """
    loaded = load_csv(spark, input_path, build_delivery_layout(), limit, encoding)
    return _publish_load(loaded.records, loaded.quarantine, output)


def run_inferred_load(
    spark: SparkSession,
    input_path: str,
    output: str,
    limit: int | None = None,
    encoding: str = LATIN_1,
    declared: Mapping[str, str] | None = None,
    reserved: Sequence[str] = (),
) -> InferredLoadResult:
    """Like `run_load`, but infer the schema from the files and also return their header names and types.

    Columns in `declared` are always included, with their declared types. The origin is always stored as a raw
    string. Column names that collide with `reserved` get an underscore.
    """
    loaded = load_csv(spark, input_path, REQUIRED_COLUMNS_LAYOUT, limit, encoding)
    declared = dict(declared or {})
    column_types = declared | to_column_types(
        infer_types(loaded.rows, declared)
    ) or dict(REQUIRED_COLUMNS_LAYOUT.columns)
    layout = CsvLayout({**column_types, ORIGIN: "string"})
    id_columns = [ROW_ID, "file_id"]
    records = loaded.records_as(layout).toDF(
        *id_columns, *layout.names(taken=[*id_columns, *reserved])
    )
    published, n_records = store_with_count(
        records, store=lambda df: _publish_load(df, loaded.quarantine, output)
    )
    return InferredLoadResult(published, n_records, column_types)


def run_schema_inference(
    spark: SparkSession,
    input_path: str,
    output: str,
    limit: int | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Infer column types, publish `records` with one map column per type, and return the inferred types."""
    rows = load_csv(spark, input_path, SCHEMALESS_LAYOUT, limit, encoding).rows
    inferred_types = checkpointed(infer_types(rows))
    publish(to_typed_maps(rows, inferred_types), f"{output}/records")
    return inferred_types.drop("usual_place")


def run_missing_value_cleanup(rows: DataFrame, output: str) -> DataFrame:
    """Publish parsed `rows` as text `records` with missing-value tokens set to null, and return the token counts."""
    token_counts, _ = run_concurrently(
        rows.sparkSession,
        partial(publish, count_missing_tokens(rows), f"{output}/tokens"),
        partial(publish, to_text_maps(rows), f"{output}/records"),
    )
    return token_counts


def read_first_n_records(
    spark: SparkSession, input_path: str, limits: Sequence[int], names: Sequence[str]
) -> DataFrame:
    """Return the first `n_limit` input records for each of `limits`. Reading stops soon after the largest limit."""
    records = load_csv(
        spark, input_path, build_delivery_layout(names), limit=max(limits)
    ).records
    n_limit = F.explode(literal_array(limits, "bigint")).alias("n_limit")
    return records.select(n_limit, "*").filter(F.col(ROW_ID) < F.col("n_limit"))


def validate_deliveries(archive: DataFrame) -> DataFrame:
    """Return each archived file's load status, its malformed record counts and the file it duplicates, if any."""
    files = repartition_across_cores(with_size(archive))
    # Compute every file's size and digest, and validate all but the large files, in a single pass.
    column_exprs = {
        "digest": F.sha2("content", 256),
        "content": F.when(~is_large(files), F.col("content")),
    }
    file_stats, [n_large] = store_with_metrics(
        _count_records_per_file(
            read_whole_files(files.withColumns(column_exprs)),
            "file_id",
            "file_name",
            "size",
            "digest",
        ),
        F.count_if(is_large(files)),
    )
    if n_large:
        large_files = file_stats.filter(is_large(file_stats)).select(
            "file_id", "file_name", "size", "digest"
        )
        counts = _count_records_per_file(
            read_archive_splits(archive.join(large_files, "file_id", "semi")), "file_id"
        )
        file_stats = checkpointed(
            file_stats.filter(~is_large(file_stats)).unionByName(
                large_files.join(counts, "file_id")
            )
        )
    duplicate_digests = (
        file_stats.groupBy("digest")
        .agg(F.min("file_id").alias("original"))
        .filter(F.count("*") > 1)
    )
    return (
        Lookup.measured(duplicate_digests, "digest")
        .join(file_stats, "left", spread_by="file_id")
        .withColumn("copy_of", F.nullif("original", "file_id"))
        .drop("size", "digest", "original")
    )


def append_deliveries(
    records: DataFrame, splits: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Append the records parsed from `splits` to `records`, with consecutive row IDs and the columns in `names`."""
    layout = build_delivery_layout(names)
    n_existing = records.count()
    existing = row_ordinal(
        records.withColumn(VALUE, nan_to_null(VALUE)),
        [RECORD_ID],
        ROW_ID,
        n_rows=n_existing,
    )
    incoming = to_typed_records(numbered(parse(splits, layout)), layout, ROW_ID)
    incoming = incoming.withColumn(ROW_ID, F.col(ROW_ID) + n_existing)
    return union_all(
        [
            df.select(ROW_ID, F.lit(source).alias("source"), *names)
            for source, df in {"records": existing, "files": incoming}.items()
        ]
    )


def _publish_load(records: DataFrame, quarantine: DataFrame, output: str) -> DataFrame:
    published, _ = run_concurrently(
        records.sparkSession,
        partial(publish, records, f"{output}/records"),
        partial(publish, quarantine, f"{output}/quarantine"),
    )
    return published


def _count_records_per_file(splits: DataFrame, *file_columns: str) -> DataFrame:
    layout = build_delivery_layout(names=())
    fields = F.col("fields")
    return (
        layout.locate(splits)
        .select(
            *file_columns,
            "file_fault",
            "header",
            "slots",
            F.explode_outer("records").alias("record"),
        )
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("fault", layout.record_fault(fields))
        .groupBy(*file_columns, F.coalesce("file_fault", F.lit("ok")).alias("status"))
        .agg(
            F.count("record").alias("n_records"),
            F.count_if(F.col("fault") == SURPLUS_FIELDS).alias("n_surplus"),
            F.count_if(F.array_size(fields) < F.array_size("header")).alias("n_short"),
            F.count_if(F.isnull("file_fault") & (F.col("fault") == BAD_VALUE)).alias(
                "n_bad_value"
            ),
        )
        .withColumn(
            "n_kept",
            F.expr("if(status = 'ok', n_records - n_surplus - n_bad_value, 0)"),
        )
    )
