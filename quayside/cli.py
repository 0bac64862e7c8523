"""The command line: ``python -m quayside COMMAND``, or this package's ``__main__.py`` under spark-submit."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.comparison import run_comparison
from quayside.plans.customs.amendments import run_mean_refresh, run_merge
from quayside.plans.customs.columns import CHINA, DEFAULT_CHUNKS
from quayside.plans.customs.deliveries import (
    run_load,
    run_missing_value_cleanup,
    run_schema_inference,
)
from quayside.plans.customs.export import run_export
from quayside.plans.customs.report import run_report
from quayside.plans.customs.transcode import run_transcode
from quayside.plans.runs.logs import read_log_files, run_assembly
from quayside.plans.runs.outcomes import run_outcome_report
from quayside.plans.runs.timings import run_timings
from quayside.queries import catalog
from quayside.session import build_session
from quayside.sources.csv_pieces import LATIN_1
from quayside.sources.csv_reader import SCHEMALESS_LAYOUT, load_csv
from quayside.sources.tables import (
    CUSTOMS_AMENDMENTS,
    CUSTOMS_RECORDS,
    JOB_RUNS,
    RUN_CHECKPOINTS,
    RUN_LOG_LINES,
    RUN_LOGS,
)
from quayside.sources.versioned import publish
from quayside.streaming.customs import (
    daily_feed,
    build_delivery_pipeline,
    leaders_feed,
    mean_feed,
    origin_feed,
)
from quayside.streaming.runs import progress_feed, timing_feed

Arguments = argparse.Namespace

TABLE_FEEDS = {
    "matches": (CUSTOMS_RECORDS, origin_feed),
    "means": (CUSTOMS_RECORDS, mean_feed),
    "leaders": (CUSTOMS_RECORDS, leaders_feed),
    "days": (CUSTOMS_RECORDS, daily_feed),
    "timings": (RUN_LOG_LINES, timing_feed),
    "progress": (RUN_CHECKPOINTS, progress_feed),
}

ARGUMENTS = {
    "input": {"help": "a CSV file, or a folder of them"},
    "tables": {"help": "the folder of Parquet tables"},
    "logs": {
        "help": "a Parquet table with run_id and log, or with --text a folder of one log file per run"
    },
    "output": {"help": "the folder to publish the results in"},
    "feed": {"choices": ["deliveries", *TABLE_FEEDS]},
    "source": {
        "help": "for deliveries the folder where CSV files arrive, otherwise the folder of tables"
    },
    "name": {
        "choices": list(catalog()),
        "metavar": "name",
        "help": "one of the names that 'list' prints",
    },
    "--origin": {
        "default": CHINA,
        "help": "the origin to filter on (default: %(default)s)",
    },
    "--limit": {"type": int, "help": "read only this many records"},
    "--encoding": {
        "default": LATIN_1,
        "help": "the encoding of the input (default: %(default)s)",
    },
    "--chunks": {
        "type": int,
        "help": "answer in this many batches and merge the answers",
    },
    "--text": {"action": "store_true", "help": "the logs are text files"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for input this often, e.g. '1 minute'",
    },
    "--output": {"help": "also publish the result in this folder"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows of the result to print (default: %(default)s)",
    },
}


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Filter by origin, take the mean value per origin, and sort by value."""
    summary = run_report(
        spark,
        args.input,
        args.output,
        args.origin,
        args.limit,
        args.chunks,
        args.encoding,
    )
    return summary.orderBy(summary["section"] == "aggregate", "section", "pos")


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Time the plain report against the chunked one."""
    n_chunks = DEFAULT_CHUNKS if args.chunks is None else args.chunks
    table = run_comparison(
        spark, args.input, args.output, args.origin, args.limit, n_chunks, args.encoding
    )
    return table.orderBy("task_pos")


def timings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn run logs into timing tables."""
    logs = (
        read_log_files(spark, args.logs) if args.text else spark.read.parquet(args.logs)
    )
    return run_timings(logs, args.output).orderBy("run_id", "task_pos")


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load customs CSV files into one typed table."""
    return run_load(spark, args.input, args.output, args.limit, args.encoding)


def infer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load any CSV files with inferred types."""
    return run_schema_inference(
        spark, args.input, args.output, args.limit, args.encoding
    )


def clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load any CSV files as text, with null for every spelling of a missing value."""
    loaded = load_csv(spark, args.input, SCHEMALESS_LAYOUT, args.limit, args.encoding)
    return run_missing_value_cleanup(loaded.rows, args.output)


def transcode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy CSV files as UTF-8."""
    return run_transcode(spark, args.input, args.output, args.encoding).files


def outcomes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Say of every launched run whether it was timed, failed, lost or unreadable."""
    tables = (
        table.read(spark, args.tables) for table in (JOB_RUNS, RUN_LOGS, RUN_LOG_LINES)
    )
    return run_outcome_report(*tables, args.output).orderBy("n_rows", "n_workers")


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the records as CSV, one folder per origin."""
    return run_export(CUSTOMS_RECORDS.read(spark, args.tables), args.output)


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the amendments into the records."""
    return run_merge(*_read_records_and_amendments(spark, args), args.output)


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the means per origin after each month's amendments."""
    return run_mean_refresh(*_read_records_and_amendments(spark, args), args.output)


def assemble(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild run logs from their shipped lines."""
    return run_assembly(RUN_LOG_LINES.read(spark, args.tables), args.output)


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a table up to date with what has arrived since the last time."""
    if args.feed in TABLE_FEEDS:
        table, make_feed = TABLE_FEEDS[args.feed]
        options = {"origin": args.origin} if make_feed is origin_feed else {}
        feed = make_feed(table.read_stream(spark, args.source), args.output, **options)
    else:
        feed = build_delivery_pipeline(spark, args.source, args.output)
    if args.every is None:
        return feed.catch_up()
    feed.start(args.every).awaitTermination()
    return feed.read()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query."""
    result = catalog()[args.name](spark, args.tables)
    return publish(result, args.output) if args.output else result


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Spark jobs for customs records and run logs."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(job: Callable[[SparkSession, Arguments], DataFrame], *names: str) -> None:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in (*names, "--rows"):
            command.add_argument(name, **ARGUMENTS[name])

    for job in (report, compare):
        add(job, "input", "output", "--origin", "--limit", "--chunks", "--encoding")
    add(timings, "logs", "output", "--text")
    for job in (load, infer, clean):
        add(job, "input", "output", "--limit", "--encoding")
    add(transcode, "input", "output", "--encoding")
    for job in (export, merge, refresh, assemble, outcomes):
        add(job, "tables", "output")
    add(stream, "feed", "source", "output", "--origin", "--every")
    add(query, "name", "tables", "--output")
    commands.add_parser("list", help="Print the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in catalog().items():
            print(f"{name}: {function.__doc__}")
    else:
        args.job(build_session(), args).show(args.rows, truncate=40)


def _read_records_and_amendments(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return CUSTOMS_RECORDS.read(spark, args.tables), CUSTOMS_AMENDMENTS.read(
        spark, args.tables
    )
