"""Write a stream to a table with exactly-once semantics across restarts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.settings import LISTING_PARALLELISM, cap_at_core_count, configured
from quayside.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamingPipeline:
    """A streaming query and its sink table under `output`; `read` returns the table's current contents.

    The checkpoint is also stored under `output` to keep it in sync with the table: a pipeline recreated with
    the same `output` resumes where the previous one stopped. `backlog_settings` apply during `catch_up`.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    read: Callable[[], DataFrame]
    backlog_settings: Mapping[str, object] = field(default_factory=dict, hash=False)

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start the query, polling for new input every `interval` until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the sink table."""
        # By default Spark lists each backlog file in a separate task, which takes longer than reading the file.
        with configured(
            self.spark,
            {
                **cap_at_core_count(self.spark, LISTING_PARALLELISM),
                **self.backlog_settings,
            },
        ):
            self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        return (
            self.writer.option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )


def build_upsert_pipeline(
    aggregated_df: DataFrame, output: str, table_name: str, key_columns: Sequence[str]
) -> StreamingPipeline:
    """Materialize a streaming aggregation as `table_name`, upserting only the groups each micro-batch changes."""
    table = VersionedTable(
        aggregated_df.sparkSession,
        f"{output}/{table_name}",
        key_columns,
        aggregated_df.schema,
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamingPipeline(aggregated_df.sparkSession, writer, output, table.read)
