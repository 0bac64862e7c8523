"""Join a computed lookup table with one row per key to a much larger table whose join key may be skewed."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import quoted
from quayside.settings import BROADCAST_MAX_BYTES, TASK_MAX_ROWS
from quayside.workspace import checkpointed, store_with_metrics

FIELD_OVERHEAD_BYTES = 16
MAX_SALTED_KEYS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit. Scans `df` once."""
    [[size]] = df.select(_size_in_bytes(df)).collect()
    return size <= BROADCAST_MAX_BYTES.get(df.sparkSession)


def _size_in_bytes(df: DataFrame) -> Column:
    field_bytes = [
        f"coalesce(octet_length(string({quoted(name)})), 0)" for name in df.columns
    ]
    row_bytes = " + ".join([f"{FIELD_OVERHEAD_BYTES * len(df.columns)}L", *field_bytes])
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


@dataclass(frozen=True)
class Lookup:
    """A lookup `table` with one row per `key`. `is_small` means it, or a superset of it, fits the broadcast limit."""

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def measured(cls, table: DataFrame, key: str) -> "Lookup":
        stored_df, [size] = store_with_metrics(table, _size_in_bytes(table))
        return cls(stored_df, key, size <= BROADCAST_MAX_BYTES.get(table.sparkSession))

    def join(
        self, df: DataFrame, how: Literal["inner", "left", "semi"], spread_by: str
    ) -> DataFrame:
        """Join `df` to the lookup table: a broadcast join if it is small, else a shuffle join with hot keys salted.

        `spread_by` distinguishes rows that share a key. If it is the join key itself, no key can be hot.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        if spread_by == self.key:
            return df.join(self.table, self.key, how)

        # Identify keys by hash so that the hot key list is bounded in bytes as well as rows.
        key_hash = F.xxhash64(
            F.col(self.key).try_cast(df.schema.toNullable()[self.key].dataType)
        )
        n_salts = F.ceil(F.count("*") / TASK_MAX_ROWS.get(df.sparkSession)).alias(
            "_n_salts"
        )
        hot_keys_df = (
            df.groupBy(key_hash.alias("_hash")).agg(n_salts).filter("_n_salts > 1")
        )
        hot_keys_df = F.broadcast(
            checkpointed(hot_keys_df.orderBy(F.desc("_n_salts")).limit(MAX_SALTED_KEYS))
        )

        def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = input_df.join(
                hot_keys_df, key_hash == F.col("_hash"), "left"
            ).fillna({"_n_salts": 1})
            return joined_df.selectExpr(
                *map(quoted, input_df.columns), f"{salt_expr} AS _salt"
            )

        salted_df = add_salt(df, f"pmod(xxhash64({quoted(spread_by)}), _n_salts)")
        replicated_lookup_df = add_salt(
            self.table, "explode(sequence(0L, _n_salts - 1))"
        )
        return salted_df.join(replicated_lookup_df, [self.key, "_salt"], how).drop(
            "_salt"
        )
