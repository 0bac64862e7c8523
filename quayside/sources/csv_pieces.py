"""Read CSV files as a DataFrame of splits: chunks of complete records, each small enough for one row.

Spark's CSV source is unsuitable for these files. It applies the first file's column order to all files, can't
distinguish an empty field from an absent one, and reads a file with quoted line breaks in a single task.

Each split has a `file_path`, a `file_id`, a byte offset (`piece`), a first-split flag (`opens_file`), the file's
`header` (null if there is none) and its raw `records`. A small file is a single split. A large file is split at
record boundaries, which are found in parallel by computing each block's final quote state for both initial states,
outside and inside quotes (Ge et al., "Speculative Distributed CSV Data Parsing", SIGMOD 2019).
"""

import codecs
import math

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quayside.functions.csv import (
    ends_inside_quotes,
    first_record,
    split_fields,
    split_records,
)
from quayside.operators.ranges import RangedWindow
from quayside.settings import CSV_SPLIT_BYTES
from quayside.sources.storage import read_lines
from quayside.workspace import checkpointed

LATIN_1 = "ISO-8859-1"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
MAX_SPLITS_PER_TASK = 64
SAMPLE_LINES = 100

# Maps Python's canonical name for each supported encoding to Spark's charset name.
_CHARSETS = {"iso8859-1": LATIN_1, "utf-8": "UTF-8", "ascii": "US-ASCII"}
_TRAILING_NUMBER = r"(?<=[/_])(-?[0-9]+)\.[^./]*$"


def to_spark_charset(encoding: str) -> str:
    """Return Spark's charset name for any Python alias of an encoding, such as latin-1 or latin1."""
    name = codecs.lookup(encoding).name
    if name not in _CHARSETS:
        raise ValueError(
            f"The encoding must be one of {', '.join(_CHARSETS.values())}, not {encoding!r}."
        )
    return _CHARSETS[name]


def file_id() -> Column:
    """Extract the file name's numeric suffix from `file_path` (17 for imports_17.csv), or null if it has none."""
    return (
        F.regexp_extract("file_path", _TRAILING_NUMBER, 1)
        .try_cast("bigint")
        .alias("file_id")
    )


def file_order() -> list[Column]:
    """Return sort keys that order files by path, comparing suffixes numerically so part_2 precedes part_10."""
    return [
        F.regexp_replace("file_path", _TRAILING_NUMBER, ""),
        file_id(),
        F.col("file_path"),
    ]


def scan_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return the `file_path`, `size` and `content` of a file, or of all files under a directory.

    Filters on `file_path` and `size` prune the listing, and a file is opened only if its content is used.
    """
    files = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    return files.selectExpr(
        "_metadata.file_path", "_metadata.file_size AS size", "content"
    )


def is_large(files: DataFrame) -> Column:
    return F.col("size") > CSV_SPLIT_BYTES.get(files.sparkSession)


def read_splits(files: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Read all splits of `files`, which has the `scan_files` schema. Large files don't need `content` populated."""
    return _pieces(files.withColumn("read_until", F.col("size")), encoding)


def read_leading_splits(
    files: DataFrame, n_bytes: int, encoding: str = LATIN_1
) -> DataFrame:
    """Read only the splits in roughly the first `n_bytes` of the input, which must be larger than `n_bytes`."""
    listing = RangedWindow(
        checkpointed(files.drop("content")), file_order()
    ).accumulated("size", "bytes")
    [last_file] = (
        listing.filter(
            f"bytes.running - size < {n_bytes} AND bytes.running >= {n_bytes}"
        )
        .select(
            *file_order(), F.expr(f"size - (bytes.running - {n_bytes}) AS read_until")
        )
        .collect()
    )
    last_key = [
        F.lit(last_file[0]),
        F.lit(last_file.file_id).cast("bigint"),
        F.lit(last_file.file_path),
    ]
    read_until = F.when(
        F.col("file_path") == last_file.file_path, last_file.read_until
    ).otherwise(F.col("size"))
    leading_files = files.filter(F.struct(*file_order()) <= F.struct(*last_key))
    return _pieces(leading_files.withColumn("read_until", read_until), encoding)


def read_whole_files(files: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Read each file as a single split, preserving its other columns."""
    splits = files.withColumns(
        {"piece": F.lit(0).cast("bigint"), "opens_file": F.lit(True)}
    )
    return _tokenize_splits(splits, F.get("records", 0), encoding)


def _pieces(files: DataFrame, encoding: str) -> DataFrame:
    splits = read_whole_files(
        files.filter(~is_large(files)).select("file_path", "content"), encoding
    )
    large_files = files.filter(is_large(files)).drop("content")
    [[large_bytes]] = large_files.selectExpr("sum(read_until)").collect()
    if large_bytes:
        spans = read_lines(
            _compute_record_spans(large_files, large_bytes, to_spark_charset(encoding))
        )
        raw_splits = spans.selectExpr(
            "file_path", "start AS piece", "opens_file", "header", "content"
        )
        splits = splits.unionByName(
            _tokenize_splits(raw_splits, F.col("header"), encoding)
        )
    return splits.withColumn("file_id", file_id())


def _tokenize_splits(splits: DataFrame, header: Column, encoding: str) -> DataFrame:
    data_records = F.expr("if(opens_file, slice(records, 2, size(records)), records)")
    return (
        splits.withColumn(
            "records", split_records(F.decode("content", to_spark_charset(encoding)))
        )
        .withColumns({"header": split_fields(header), "records": data_records})
        .drop("content")
    )


def _compute_record_spans(files: DataFrame, n_bytes: int, encoding: str) -> DataFrame:
    """Divide files into record-aligned byte ranges from `start` to `stop`, each with its file's `header`."""
    spark = files.sparkSession
    block_bytes = math.ceil(CSV_SPLIT_BYTES.get(spark) / 4)
    n_blocks = n_bytes // block_bytes + 1
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(min(n_blocks, n_cores), n_blocks // MAX_SPLITS_PER_TASK)
    # Assign each file's blocks to partitions round-robin, which is balanced and deterministic across retries.
    partition_id = F.expr(
        f"cast(pmod(hash(file_path) + start div {block_bytes}, {n_partitions}) AS int)"
    )

    blocks = files.selectExpr(
        "*", f"explode(sequence(0L, read_until - 1, {block_bytes})) AS start"
    )
    blocks = blocks.withColumn("stop", F.col("start") + block_bytes).repartitionById(
        n_partitions, partition_id
    )
    file_window = Window.partitionBy("file_path").orderBy("start")
    end_of_file = F.expr("if(read_until = size, size, NULL)")
    spans = checkpointed(
        _find_record_starts(read_lines(blocks))
        .select(
            "file_path",
            "start",
            F.coalesce(F.lead("start").over(file_window), end_of_file).alias("stop"),
            (F.row_number().over(file_window) == 1).alias("opens_file"),
        )
        .filter(F.isnotnull("stop"))
    )
    headers = read_lines(
        spans.filter("opens_file").repartition(n_cores, "file_path")
    ).select("file_path", first_record(F.decode("content", encoding)).alias("header"))
    return spans.join(headers, "file_path").repartitionById(n_partitions, partition_id)


def _find_record_starts(blocks: DataFrame) -> DataFrame:
    """Return the `start` offset of the first record that begins in each block of lines.

    Blocks where no record begins are dropped, except a file's last block, so blank files are still detected.
    A block either resets the quote state (its final state is independent of its initial state), preserves it
    or toggles it. A block therefore starts inside quotes if, counting from the last block that reset the state,
    an odd number of blocks end inside quotes when parsed from outside quotes.
    """
    file_window = Window.partitionBy("file_path").orderBy("block")
    since_reset_window = Window.partitionBy("file_path", "n_settled").orderBy("block")
    return (
        _compute_quote_transitions(blocks)
        .withColumn(
            "n_settled", F.count_if(F.expr("opens = stays_open")).over(file_window)
        )
        .withColumn(
            "ends_inside", F.count_if("opens").over(since_reset_window) % 2 == 1
        )
        .withColumn(
            "skip",
            F.when(
                F.lag("ends_inside").over(file_window), F.col("rest_of_record")
            ).otherwise(0),
        )
        .filter("skip < length AND (has_text OR offset + length = size)")
        .selectExpr("file_path", "size", "read_until", "offset + skip AS start")
    )


def _compute_quote_transitions(blocks: DataFrame) -> DataFrame:
    """Compute each block's final quote state for both possible initial states.

    `opens` is true if the block ends inside quotes when it starts outside them, and `stays_open` if it does when
    it starts inside them. When it starts inside, its first `rest_of_record` bytes continue an earlier record.
    """

    def prepend_quote(text: Column) -> Column:
        return F.concat(F.lit('"'), text)

    # The last lines usually give the same final state for both initial states, so earlier lines can be ignored.
    text = F.col("text")
    text_to_scan = F.col("telling")
    tail = F.substring_index(text, "\n", -SAMPLE_LINES)
    tail_determines_state = ends_inside_quotes(tail) == ends_inside_quotes(
        prepend_quote(tail)
    )
    # Latin-1 has one character per byte, so string lengths equal byte offsets regardless of the file's encoding.
    decoded = blocks.withColumn("text", F.decode("content", LATIN_1))
    return decoded.withColumn(
        "telling", F.when(tail_determines_state, tail).otherwise(text)
    ).select(
        "file_path",
        "size",
        "read_until",
        "offset",
        F.col("start").alias("block"),
        F.length("content").alias("length"),
        text.rlike(r"[^\r\n]|\r(?!\n)").alias("has_text"),
        ends_inside_quotes(text_to_scan).alias("opens"),
        ends_inside_quotes(prepend_quote(text_to_scan)).alias("stays_open"),
        (F.length(first_record(prepend_quote(text))) - 1).alias("rest_of_record"),
    )
