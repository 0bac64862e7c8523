"""Filesystem operations that DataFrame readers and writers don't provide.

Tasks access files through pyarrow, so paths must be on storage that both Spark and pyarrow support.
Functions that run on executors are nested so they are pickled by value and don't need this package installed there.
"""

import codecs
import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HADOOP_S3 = "^s3a:"
_ARROW_S3 = "s3:"
# Characters that Spark does not percent-encode in file URIs.
_URI_SAFE = "/!$&'()*+,;=:@"
_COPY_BLOCK_BYTES = 1024 * 1024


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, filesystem = _hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """List the paths of a directory's entries, or return an empty list if it doesn't exist."""
    hadoop_path, filesystem = _hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def hide(spark: SparkSession, path: str) -> None:
    """Prefix a file or directory name with an underscore so that readers of its parent directory skip it."""
    parent_dir, name = posixpath.split(path)
    hadoop_path, filesystem = _hadoop_path(spark, path)
    if not filesystem.rename(
        hadoop_path, _hadoop_path(spark, f"{parent_dir}/_{name}")[0]
    ):
        raise OSError(f"{path} could not be renamed.")


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_path` of each zero-byte data file. Spark's readers silently skip these.

    Listing runs on executors: one task lists the top-level directory, then its subtrees are listed in parallel.
    """
    filesystem, root = arrow_path(spark, path)
    root_uri = _resolve_uri(spark, path)

    def make_lister(
        recursive: bool,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def list_entries(entry: fs.FileInfo) -> list[str]:
            selector = fs.FileSelector(entry.path, recursive=recursive)
            infos = [entry] if entry.is_file else filesystem.get_file_info(selector)
            paths = [
                info.path
                for info in infos
                if (info.size == 0 if info.is_file else not recursive)
            ]
            return [
                quote(suffix, _URI_SAFE)
                for p in paths
                if not re.search("/[._]", suffix := p[len(root) :])
            ]

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffix in (
                suffix for batch in batches for suffix in batch["suffix"].to_pylist()
            ):
                suffixes = list_entries(
                    filesystem.get_file_info(root + unquote(suffix))
                )
                yield pa.record_batch({"suffix": pa.array(suffixes, pa.string())})

        return list_partition

    top_df = (
        spark.range(0, 1, 1, 1)
        .select(F.lit("").alias("suffix"))
        .mapInArrow(make_lister(False), "suffix string")
    )
    empty_files = top_df.repartition("suffix").mapInArrow(
        make_lister(True), "suffix string"
    )
    return empty_files.select(F.concat(F.lit(root_uri), "suffix").alias("file_path"))


def copy_as_utf_8(
    files: DataFrame, source: str, target_dir: str, encoding: str
) -> DataFrame:
    """Lazily transcode each `file_path` under `source` to UTF-8, in blocks, at the same relative path in `target_dir`.

    Adds `copy_path`, `was_valid_utf8` for the source file, and the copy's `n_bytes` and `copy_sha256`.
    """
    spark = files.sparkSession
    (source_fs, source_root), (target_fs, target_root) = arrow_path(
        spark, source
    ), arrow_path(spark, target_dir)
    source_uri, target_uri = (
        unquote(_resolve_uri(spark, path)) for path in (source, target_dir)
    )
    decoder_cls = codecs.getincrementaldecoder(encoding)
    target_fs.create_dir(target_root)

    def copy_file(file_path: str) -> dict:
        suffix = unquote(file_path).removeprefix(source_uri)
        target_suffix = suffix or f"/{posixpath.basename(source_root)}"
        temp_path = posixpath.join(target_root, f".{uuid.uuid4().hex}")
        decoder = decoder_cls()
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("ignore")
        digest = hashlib.sha256()
        n_bytes = n_invalid = 0
        with source_fs.open_input_file(source_root + suffix) as source_file:
            with target_fs.open_output_stream(temp_path, compression=None) as stream:
                while block := source_file.read(_COPY_BLOCK_BYTES):
                    transcoded = decoder.decode(block).encode()
                    digest.update(transcoded)
                    n_bytes += stream.write(transcoded)
                    n_invalid += len(block) - len(utf8_decoder.decode(block).encode())
                decoder.decode(b"", final=True)
        target_fs.create_dir(posixpath.dirname(target_root + target_suffix))
        target_fs.move(temp_path, target_root + target_suffix)
        metadata = {
            "was_valid_utf8": not n_invalid,
            "n_bytes": n_bytes,
            "copy_sha256": digest.hexdigest(),
        }
        return {
            "file_path": file_path,
            "copy_path": target_uri + target_suffix,
            **metadata,
        }

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist(
                list(map(copy_file, batch["file_path"].to_pylist()))
            )

    schema = "file_path string, copy_path string, was_valid_utf8 boolean, n_bytes bigint, copy_sha256 string"
    return files.mapInArrow(copy_partition, schema)


def make_file_writer(
    spark: SparkSession, target_dir: str
) -> Callable[[str, bytes | pa.Buffer], None]:
    """Return a function that tasks call with a name and content to write a file to `target_dir`.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial file and
    task retries are idempotent.
    """
    filesystem, root = arrow_path(spark, target_dir)
    filesystem.create_dir(root)

    def write_file(name: str, content: bytes | pa.Buffer) -> None:
        temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, posixpath.join(root, name))

    return write_file


def write_files(files: DataFrame, target_dir: str) -> None:
    """Write each row's `content` to the file `name` in `target_dir`."""
    write_file = make_file_writer(files.sparkSession, target_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                write_file(name, content.as_buffer())
            yield batch.select(["name"])

    files.select("name", "content").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()


def read_lines(spans: DataFrame) -> DataFrame:
    """For each span, read the lines of `file_path` that begin in the byte range [`start`, `stop`).

    Adds `content`, the complete lines including line feeds, and `offset`, the position of the first line.
    Adjacent spans therefore cover each line exactly once.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, span in enumerate(
                batch.select(["uri", "start", "stop"]).to_pylist()
            ):
                filesystem, path = fs.FileSystem.from_uri(span["uri"])
                with filesystem.open_input_file(path) as file:
                    start, end = (
                        find_next_line_start(file, span[bound])
                        for bound in ("start", "stop")
                    )
                    content = file.read_at(end - start, start)
                row = batch.slice(index, 1).append_column(
                    "offset", pa.array([start], pa.int64())
                )
                yield row.append_column("content", pa.array([content], pa.binary()))

    def find_next_line_start(file: pa.NativeFile, offset: int) -> int:
        while 0 < offset < file.size():
            block = file.read_at(65_536, offset - 1)
            if b"\n" in block:
                return offset + block.index(b"\n")
            offset += len(block)
        return min(offset, file.size())

    with_uri = spans.withColumn(
        "uri", F.regexp_replace("file_path", _HADOOP_S3, _ARROW_S3)
    )
    return with_uri.mapInArrow(
        read_partition, f"{with_uri.schema.toDDL()}, offset bigint, content binary"
    ).drop("uri")


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. As in Spark, a path without a scheme uses the cluster's default filesystem."""
    hadoop_path, filesystem = _hadoop_path(spark, path)
    return (
        filesystem.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace(":///", ":/", 1)
    )


def arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub(_HADOOP_S3, _ARROW_S3, _resolve_uri(spark, path))
    )
