"""64-bit SimHash fingerprints (Charikar, STOC 2002): texts that share most features have a small Hamming distance."""

import math
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
HALF_BITS = FINGERPRINT_BITS // 2
MAX_TABLES = 256

# Counters are packed into longs (SWAR): sixteen 4-bit counters per chunk of hashes, then two 32-bit counters per text.
HANDFUL = 7
NIBBLE_LOW_BIT_MASK = 0x1111111111111111
HALF_LOW_BIT_MASK = 1 << HALF_BITS | 1


def simhash(
    texts: DataFrame, hash_of: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Replace each text's `features` array with its `fingerprint`. The other columns must uniquely identify a text.

    A bit is set if it is set in more than half of the feature hashes, so a null or empty array gives 0. A duplicated
    text yields one row per partition that contains it. Assumes under 2^30 features per partition to avoid overflow.
    """
    keys = texts.drop("features").columns
    offset = F.col("at")
    n_features = F.coalesce(F.array_size("features"), F.lit(0))
    hashes = [
        F.when(offset + i < n_features, hash_of(F.get("features", offset + i)))
        .otherwise(0)
        .alias(f"hash{i}")
        for i in range(HANDFUL)
    ]
    nibbles = [
        " + ".join(
            f"(shiftright(hash{i}, {bit}) & {NIBBLE_LOW_BIT_MASK})"
            for i in range(HANDFUL)
        )
        + f" AS nibbles{bit}"
        for bit in range(4)
    ]
    bit_counts = [
        F.expr(
            f"coalesce(sum(shiftright(nibbles{bit % 4}, {bit - bit % 4}) & {15 * HALF_LOW_BIT_MASK}), 0) AS tally{bit}"
        )
        for bit in range(HALF_BITS)
    ]
    # Bias each counter so that bit 30 is set if and only if its count exceeds half the number of features.
    bias = F.expr(
        f"({2**30 - 1} - shiftright(coalesce(sum(n_hashes), 0), 1)) * {HALF_LOW_BIT_MASK} AS head_start"
    )
    bits = [
        f"shiftleft(shiftright(tally{bit} + head_start, 30) & {HALF_LOW_BIT_MASK}, {bit})"
        for bit in range(HALF_BITS)
    ]
    return (
        texts.withColumn(
            "at", F.explode(F.sequence(F.lit(0), n_features, F.lit(HANDFUL)))
        )
        .select(
            *keys,
            F.least(n_features - offset, F.lit(HANDFUL)).alias("n_hashes"),
            *hashes,
        )
        .selectExpr(*keys, "n_hashes", *nibbles)
        .groupBy(*keys, F.spark_partition_id())
        .agg(bias, *bit_counts)
        .selectExpr(*keys, f"{' | '.join(bits)} AS fingerprint")
    )


def block_masks(max_bits: int, n_fingerprints: int) -> list[int]:
    """Return signed masks such that fingerprints within `max_bits` match under at least one (Manku et al., WWW 2007).

    When split into b blocks, fingerprints within Hamming distance k match on at least b - k blocks, so each
    combination of b - k blocks is a mask. Larger inputs use more blocks, which reduces false-positive candidates
    without changing the result.
    """
    if not 0 <= max_bits < HALF_BITS:
        raise ValueError(
            f"The bit distance must be from 0 to {HALF_BITS - 1}, got {max_bits}."
        )
    n_blocks = max_bits + 2
    while (
        n_fingerprints > 2 ** (FINGERPRINT_BITS * (1 - max_bits / n_blocks))
        and math.comb(n_blocks + 1, max_bits) <= MAX_TABLES
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_bits)]
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]
