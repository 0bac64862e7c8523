"""Shared helpers for corpus operators: tokenization, document keys, and joining results back to input rows."""

import math
import string
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import extract_all_matches
from quayside.functions.values import ColumnOrName
from quayside.operators.lookup import Lookup
from quayside.settings import TASK_MIN_ROWS
from quayside.workspace import store_with_count

WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def lowercase_words(
    text: ColumnOrName, pattern: str = WHITESPACE_WORD_PATTERN
) -> Column:
    """Lowercase A-Z and extract the words matching `pattern`. Null text yields an empty array."""
    return extract_all_matches(
        F.translate(
            null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
        ),
        pattern,
        0,
    )


def word_count(text: ColumnOrName, pattern: str = WHITESPACE_WORD_PATTERN) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("bigint")


def shingle_hashes(words: str, length: int) -> Column:
    """Return the XXH64 hash of each space-joined shingle of `length` words.

    An array with fewer words forms a single shingle; an empty array yields null.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(F.concat_ws(" ", F.slice(words, start, length))),
    )
    return F.when(F.size(words) > 0, hashes)


def assign_fold(doc_id: str, n_folds: int) -> Column:
    """Return the document's zero-based fold for a train/test split, or null for a null id."""
    return F.crc32(F.col(doc_id).cast("string")) % n_folds


def document_key(doc_id: str, text: str) -> Column:
    """Build a key that identifies a document even if ids are null or duplicated. Keys sort by id, nulls last.

    Rows with the same id and text are treated as the same document.
    """
    return F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("digest"),
    )


def hash_128(*values: ColumnOrName) -> Column:
    """Return a 128-bit hash, with negligible collision risk even across trillions of values."""
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str] = ()
) -> DataFrame:
    """Add the `fields` of `struct` (all by default) to `df` as columns. The struct is evaluated once per row."""
    struct_col = unique_column_name(df, "fields")
    packed = df.withColumn(struct_col, struct)
    fields = fields or packed.schema[struct_col].dataType.names
    return packed.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def enrich_from_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    spread_by: Column | None = None,
) -> DataFrame:
    """Left join `df` on `key` to the unique "key" column of `lookup_df`, adding the columns from `build_columns`.

    `build_columns` receives the matched row as a struct, or null if there is no match. For skewed join keys,
    `spread_by` distinguishes rows that share a key. `df` is shuffled only if the lookup is too large to broadcast.
    """
    match_col = unique_column_name(df, "fact")
    lookup = Lookup.measured(
        lookup_df.select(
            "key", F.struct(*lookup_df.drop("key").columns).alias(match_col)
        ),
        "key",
    )
    keyed = df.select(
        F.struct("*").alias("row"),
        key.alias("key"),
        (key if spread_by is None else spread_by).alias("spread"),
    )
    joined = lookup.join(
        keyed, "left", spread_by="key" if spread_by is None else "spread"
    )
    return (
        joined.select("row.*", match_col)
        .withColumns(dict(build_columns(F.col(match_col))))
        .drop(match_col)
    )


def apply_isolated_step(
    docs: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply `step` and return the rows it retains, with its `output_cols` added.

    The step sees only `input_cols`, so it cannot overwrite unrelated columns.
    """
    result = step(docs.select(*input_cols, F.struct("*").alias("row")))
    row = reduce(
        lambda struct, name: struct.withField(name, F.col(name)),
        output_cols,
        F.col("row"),
    )
    return result.select(row.alias("row")).select("row.*")


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the maximum useful number of tasks for `n_rows` narrow rows."""
    return max(1, math.ceil(n_rows / TASK_MIN_ROWS.get(spark)))


def compact_and_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a frequently read DataFrame of narrow rows and coalesce it by row count to limit task overhead."""
    checkpointed, n_rows = store_with_count(df)
    return checkpointed.coalesce(estimate_task_count(df.sparkSession, n_rows))
