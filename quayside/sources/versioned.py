"""Versioned output tables with atomic commits.

Each write goes to a new, numbered directory under the table's path and is committed once Spark writes its
``_SUCCESS`` marker. A failed job therefore leaves the previous data readable, and a rerun supersedes it
atomically, even on storage without atomic rename. Nothing is ever overwritten or deleted.

A directory named v7-from4-... covers versions 4 to 7, so a "from0" directory is a full snapshot. Streams use
the batch ID as the version. A batch replayed after a restart writes the same version again, and readers use
only one of the two copies. A table has a single writer at a time, which lists the directories once and then
tracks them in memory, so the cost per batch doesn't grow with the number of previous batches.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.relational import latest_per_key
from quayside.sources.storage import children, exists, hide

# The number of versions merged into one at each level of tiered compaction.
MERGE_FAN_IN = 16
# The maximum number of compaction levels for appended rows.
APPEND_MERGES = 2

# Column metadata entry that flags the table's key columns in the stored schema.
_IS_KEY = "quayside.key"
_FOLDER = r"/v([0-9]+)-from([0-9]+)-[0-9a-f]+"


class Version(NamedTuple):
    number: int
    since: int
    folder: str


class VersionedTable:
    """With a `key`, reads return the latest row per key. With a `schema`, an unpublished table reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str = "",
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self._known_before: dict[int, list[Version]] = {}

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the active versions, newest first, optionally as of just before version `before`."""
        if before in self._known_before:
            return self._known_before[before]
        active = []
        for version in sorted(self._listed(), reverse=True):
            if (before is None or version.number < before) and exists(
                self.spark, f"{version.folder}/_SUCCESS"
            ):
                active.append(version)
                before = version.since
        return active

    def read(self, before: int | None = None) -> DataFrame:
        versions = self.versions(before)
        if not versions and not self.schema:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        rows = self._scan(versions)
        return self._newest(rows) if len(versions) > 1 else rows.drop("_version")

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Publish `rows` as a full snapshot and return a DataFrame over the written files."""
        return self._write(rows, version, since=0)

    def append(self, rows: DataFrame, version: int) -> None:
        """Append `rows`. Compacting small, recent versions limits the directory count without rewriting old rows."""
        self._merge(rows, version, MERGE_FAN_IN**APPEND_MERGES)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Write new or changed rows, periodically compacting them with earlier versions.

        Both the number of directories to read and the number of rewrites per row are logarithmic in `version`.
        """
        self._merge(rows, version, version + 1)

    def save(
        self, writer: DataFrameWriter, version: int | None = None, since: int = 0
    ) -> str:
        """Write a version (the next by default) with a configured writer of any format, and return its directory."""
        previous = self.versions(before=version)
        if version is None:
            version = previous[0].number + 1 if previous else 0
        version_dir = f"{self.path}/v{version:08d}-from{since}-{uuid.uuid4().hex[:12]}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version_dir
        )
        retained = [v for v in previous if v.number < since]
        self._known_before = {
            version + 1: [Version(version, since, version_dir), *retained]
        }
        return version_dir

    def hide_superseded(self) -> None:
        """Hide inactive version directories from readers that scan the table's path recursively."""
        for version in set(self._listed()) - set(self.versions()):
            hide(self.spark, version.folder)

    def _listed(self) -> list[Version]:
        matches = [
            re.search(f"{_FOLDER}$", directory)
            for directory in children(self.spark, self.path)
        ]
        return [
            Version(int(match[1]), int(match[2]), match.string)
            for match in matches
            if match
        ]

    def _merge(self, rows: DataFrame, version: int, max_versions: int) -> None:
        n_versions = 1
        while (
            n_versions < max_versions
            and (version + 1) % (n_versions * MERGE_FAN_IN) == 0
        ):
            n_versions *= MERGE_FAN_IN
        self._known_before = {version: self.versions(before=version)}
        to_compact = [
            v for v in self._known_before[version] if v.number > version - n_versions
        ]
        if to_compact:
            new_rows = self._marked(rows).withColumn("_version", F.lit(version))
            rows = self._newest(new_rows.unionByName(self._scan(to_compact)))
        self._write(
            rows, version, since=to_compact[-1].since if to_compact else version
        )

    def _write(self, rows: DataFrame, version: int | None, since: int) -> DataFrame:
        version_dir = self.save(
            self._marked(rows).write.format("parquet"), version, since
        )
        return self.spark.read.schema(rows.schema).parquet(version_dir)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        version_number = F.regexp_extract(
            "_metadata.file_path", f"{_FOLDER}/[^/]*$", 1
        ).cast("bigint")
        return reader.parquet(*[version.folder for version in versions]).withColumn(
            "_version", version_number
        )

    def _marked(self, rows: DataFrame) -> DataFrame:
        """Flag the key columns in the schema metadata and clear flags inherited from other tables."""
        for field in rows.schema:
            if (field.name in self.key) != field.metadata.get(_IS_KEY, False):
                rows = rows.withMetadata(
                    field.name, {**field.metadata, _IS_KEY: field.name in self.key}
                )
        return rows

    def _newest(self, rows: DataFrame) -> DataFrame:
        key = self.key or [
            field.name for field in rows.schema if field.metadata.get(_IS_KEY)
        ]
        return (latest_per_key(rows, key, ["_version"]) if key else rows).drop(
            "_version"
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at `path` with `rows` and return a DataFrame over the written files."""
    return VersionedTable(rows.sparkSession, path).replace(rows)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at `path`. Key columns, if any, come from the stored schema."""
    return VersionedTable(spark, path).read()
