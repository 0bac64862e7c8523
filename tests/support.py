"""Helpers for comparing results and inspecting query plans."""

import contextlib
import importlib
import io
import math
import uuid
from pathlib import Path

import duckdb

from quayside.queries import catalog
from quayside.sources.storage import children
from quayside.workspace import get_shared_folder

DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_query_sql(name):
    """Return the DuckDB SQL for the named query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{catalog()[name].__module__}_sql"), name.upper(), None
    )


def run_sql(statement, tables_dir):
    """Run a DuckDB statement on a directory of Parquet tables and return its (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(statement)
        types = [
            DUCKDB_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, statement, tables_dir):
    expected_dtypes, expected_rows = run_sql(statement, tables_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    assert len(actual) == len(expected)
    for got, wanted in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{tuple(got)} != {tuple(wanted)}"


def rows(df, *order_by):
    """Collect the rows as tuples, sorted by the `order_by` columns."""
    return [
        tuple(row)
        for row in sorted(
            df.collect(), key=lambda row: [row[name] for name in order_by]
        )
    ]


def column(df, name, order_by):
    return [
        value
        for value, _ in rows(df.selectExpr(name, f"{order_by} AS _order"), "_order")
    ]


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_stage_metrics(spark, job_group):
    """Return Spark's metrics for the stages that have run in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        context.statusStore().lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def count_rows_read(spark, action):
    """Run `action` and return the number of rows its jobs read from files."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, job_group))


def list_staging_dirs(spark):
    return {
        path
        for path in children(spark, get_shared_folder(spark))
        if Path(path).name.startswith("staged-")
    }


def _order(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
