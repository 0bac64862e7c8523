"""Check that published tables survive failures and reruns, and that staging data uses the configured directory."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside.settings import LISTING_PARALLELISM, cap_at_core_count, configured
from quayside.sources import versioned
from quayside.sources.archive import extract_archive
from quayside.sources.storage import children
from quayside.sources.versioned import VersionedTable, publish, read_published
from quayside.workspace import create_local_temp_folder, staged, store_with_cleanup
from tests.support import column, rows, list_staging_dirs


def test_republish_supersedes_previous_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    first_version_df = publish(spark.range(3), str(tmp_path))
    publish(spark.range(5, 7), str(tmp_path))
    assert column(read_published(spark, str(tmp_path)), "id", "id") == [5, 6]
    assert first_version_df.count() == 3 and (tmp_path / "notes.txt").exists()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id"),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 3


def test_reading_unpublished_table_raises_unless_schema_is_given(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    assert VersionedTable(spark, str(tmp_path), schema="id bigint").read().isEmpty()


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert column(table.read(), "id", "id") == [0, 1]


def test_upserts_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 2)
    table = VersionedTable(spark, str(tmp_path), key=["id"])
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("batch", F.lit(batch_id)),
            batch_id,
        )
        assert rows(table.read(), "id") == [
            (key, min(key, batch_id)) for key in range(batch_id + 2)
        ]
    assert [(version.since, version.number) for version in table.versions()] == [
        (6, 6),
        (4, 5),
        (0, 3),
    ]


def test_writer_lists_table_once_and_compacts_appends(spark, tmp_path, monkeypatch):
    listing_calls = []
    monkeypatch.setattr(
        versioned,
        "children",
        lambda *args: listing_calls.append(args) or children(*args),
    )
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 3)
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in range(50):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert len(listing_calls) == 1
    assert [version.since for version in table.versions()] == [
        49,
        48,
        45,
        36,
        27,
        18,
        9,
        0,
    ]
    assert column(read_published(spark, str(tmp_path)), "id", "id") == list(range(50))


def test_extract_archive_preserves_bytes(spark):
    archive_df = spark.createDataFrame(
        [(7, b"\xf1\r\n\x00"), (-1, b"")], "file_id bigint, content binary"
    )
    output_dir = Path(extract_archive(archive_df).removeprefix("file:"))
    assert {path.name: path.read_bytes() for path in output_dir.iterdir()} == {
        "delivery_7.csv": b"\xf1\r\n\x00",
        "delivery_-1.csv": b"",
    }


def test_step_cleans_up_only_its_own_staging_tables(spark):
    input_df = staged(spark.range(3))
    initial_dirs = list_staging_dirs(spark)

    def run_step():
        doubled_df = store_with_cleanup(
            lambda: staged(input_df).selectExpr("2 * id AS id")
        )
        assert len(list_staging_dirs(spark) - initial_dirs) == 1
        return doubled_df.union(input_df)

    result_df = store_with_cleanup(run_step)
    assert len(list_staging_dirs(spark) ^ initial_dirs) == 1
    assert column(result_df, "id", "id") == [0, 0, 1, 2, 2, 4]
    assert column(input_df, "id", "id") == [0, 1, 2]


def test_failed_step_cleans_up_staging_tables(spark):
    initial_dirs = list_staging_dirs(spark)
    with pytest.raises(PySparkException):
        store_with_cleanup(lambda: staged(spark.range(3)).select("missing"))
    assert list_staging_dirs(spark) == initial_dirs


def test_staging_uses_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://example.org:7077"])
def test_local_temp_folder_is_rejected_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_local_temp_folder(master)


def test_parallelism_is_never_increased_and_is_restored(spark):
    with configured(spark, cap_at_core_count(spark, LISTING_PARALLELISM)):
        with configured(spark, {LISTING_PARALLELISM: 1}):
            assert cap_at_core_count(spark, LISTING_PARALLELISM) == {
                LISTING_PARALLELISM: 1
            }
        assert (
            int(spark.conf.get(LISTING_PARALLELISM))
            == spark.sparkContext.defaultParallelism
        )
    assert spark.conf.get(LISTING_PARALLELISM, None) is None
