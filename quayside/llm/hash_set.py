"""A broadcast Bloom filter with 64-bit blocks, bounded in size regardless of the number of hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.settings import BROADCAST_MAX_BYTES

# Upper bound on the size of one block as a row of a broadcast table.
BLOCK_BYTES = 64
# The lowest bits of a hash select its block. The six bits at each of these offsets select one bit in the block.
BIT_INDEX_SHIFTS = (46, 52, 58)


def bloom_prefilter(df: DataFrame, row_hash: Column, hashes_df: DataFrame) -> DataFrame:
    """Keep rows whose `row_hash` is in the single-column `hashes_df`, plus some false positives. `df` is not shuffled.

    With the default broadcast limit, the false positive rate is about 1 in 600 for one million hashes
    and 1 in 18 for five million.
    """
    n_blocks = (
        1
        << max(BROADCAST_MAX_BYTES.get(df.sparkSession) // BLOCK_BYTES, 1).bit_length()
        - 1
    )
    member = F.col("member")
    blocks_df = (
        hashes_df.toDF("member")
        .groupBy(member.bitwiseAND(n_blocks - 1).alias("_block"))
        .agg(F.bit_or(_bits(member)).alias("_bits"))
    )
    has_all_bits = _bits(row_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    might_contain = (
        row_hash.bitwiseAND(n_blocks - 1) == F.col("_block")
    ) & has_all_bits
    return df.join(F.broadcast(blocks_df), might_contain).drop("_block", "_bits")


def _bits(hash_col: Column) -> Column:
    first, second, third = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int"),
        )
        for shift in BIT_INDEX_SHIFTS
    )
    return first.bitwiseOR(second).bitwiseOR(third)
