"""Input table definitions. Each table is a file or directory named ``<name>.parquet`` in the tables directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader for new files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, which avoids reading files for schema inference."""

    name: str
    schema: str

    def read(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            f"{tables_dir}/{self.name}.parquet"
        )

    def read_stream(
        self, spark: SparkSession, tables_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Stream the table's files in the order they were added."""
        # The file source requires a directory or a glob. The braces form a glob that also matches a single file.
        return (
            build_file_stream_reader(spark, files_per_batch)
            .schema(self.schema)
            .parquet(f"{tables_dir}/{{{self.name}.parquet}}")
        )


CUSTOMS_RECORDS = Table(
    "customs_records",
    "record_id bigint, entry_id bigint, item_no bigint, lodged_at timestamp_ntz, port string, "
    "importer_id bigint, hscode string, goodsdescription string, countryorigin_iso3 string, "
    "countryexport_iso3 string, preferential boolean, netmasskg double, dutiablevaluephp double, "
    "dutiestaxes double",
)
CUSTOMS_FILES = Table(
    "customs_files",
    "file_id bigint, file_name string, delivered_at timestamp_ntz, content binary",
)
CUSTOMS_AMENDMENTS = Table(
    "customs_amendments",
    "amendment_id bigint, record_id bigint, amended_at timestamp_ntz, change_kind string, "
    "countryorigin_iso3 string, dutiablevaluephp double",
)
ORIGIN_CODES = Table("origin_codes", "iso3 string, trade_zone string")
JOB_RUNS = Table(
    "job_runs",
    "run_id bigint, started_at timestamp_ntz, host string, n_processes int, n_rows bigint, exit_code int",
)
RUN_LOGS = Table("run_logs", "run_id bigint, log string, stderr string")
RUN_LOG_LINES = Table(
    "run_log_lines",
    "run_id bigint, line_no int, emitted_at timestamp_ntz, line_text string",
)
RUN_CHECKPOINTS = Table(
    "run_checkpoints",
    "checkpoint_id bigint, run_id bigint, process_rank int, label string, clock_at timestamp_ntz",
)
