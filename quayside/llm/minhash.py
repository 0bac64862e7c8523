"""MinHash LSH banding to bucket texts that share many character n-grams. No Python runs on the executors.

A text's n-gram hashes are placed on a hash ring, and a band is the first few hashes after its anchor. Two texts whose
n-grams have Jaccard similarity J collide in a band of w hashes with a probability of about J^w. The first hash after
a mark (a fixed ring position) matches with probability J, so a signature of many such hashes filters out false positives.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import let
from quayside.llm.hash_set import bloom_prefilter
from quayside.llm.tiles import TILE_ROWS
from quayside.operators.lookup import Lookup
from quayside.settings import configured
from quayside.workspace import staged, store_with_cleanup

N_BANDS = 32
N_MARKS = 64
# Marks are even and hashes are odd, so they never collide. Every second mark is the anchor of a band.
MARKS = range(-(2**31), 2**31, 2**32 // N_MARKS)
# A signature stores eight bits of the hash after each mark, bit-sliced across its longs. Unrelated texts that share
# a band match at about two marks; pairs that banding finds at least half the time match at about eighteen or more.
MIN_AGREEING_MARKS = 5
SIGNATURE = [f"bits{bit}" for bit in range(8)]
LOWEST_BITS = 0x0101010101010101
# Maximum number of bands shuffled at a time.
BANDS_PER_SCAN = 8
PADDING = "  "
# The JVM does not JIT-compile larger methods, so whole-stage codegen must not fuse the work for all marks into one.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}


class LengthTier(NamedTuple):
    """LSH parameters for pairs whose longer text has between `shortest` and `longest` characters."""

    shortest: int
    longest: int
    ngram: int
    width: int
    n_rings: int
    is_signed: bool


# An edit changes a larger fraction of a short text's n-grams, and with so few n-grams a single ring would produce
# duplicate bands. Short texts also have too few n-grams for a signature.
LENGTH_TIERS = (
    LengthTier(1, 16, 3, 2, 32, False),
    LengthTier(17, 44, 5, 2, 16, False),
    LengthTier(45, 128, 6, 3, 4, True),
    LengthTier(129, 2**31 - 1, 8, 3, 1, True),
)


def assign_band_buckets(texts: DataFrame, min_ratio: float) -> DataFrame:
    """Return each `node` and its `sketch`, once per `bucket` in which its `text` may be similar to another node's.

    The search only targets pairs whose shorter text is at least `min_ratio` times the length of the longer one.
    Near-duplicates share many bands, so buckets with identical members are deduplicated.
    """

    def find_candidates() -> DataFrame:
        return _prune_isolated_members(
            store_with_cleanup(lambda: _find_band_collisions(texts, min_ratio)),
            min_ratio,
        )

    return _deduplicate_buckets(store_with_cleanup(find_candidates), "node").drop(
        "is_hot"
    )


def may_be_similar(left: Column, right: Column, min_ratio: float) -> Column:
    """Check whether two bucket members' sketches pass the length and signature filters. Missing values pass.

    Frequent n-grams cause false-positive collisions, whose number grows quadratically with corpus size.
    This check discards them without reading their texts.
    """
    mismatches = reduce(
        lambda acc, bits: acc.bitwiseOR(bits),
        (left[name].bitwiseXOR(right[name]) for name in SIGNATURE),
    )
    signatures_agree = N_MARKS - F.bit_count(mismatches) >= MIN_AGREEING_MARKS
    lengths = left["length"], right["length"]
    return F.coalesce(
        _passes_length_filter(F.least(*lengths), min_ratio, F.greatest(*lengths))
        & signatures_agree,
        F.lit(True),
    )


def _passes_length_filter(
    length: Column, min_ratio: float, longer_length: Column
) -> Column:
    """Check that `length` is at least `min_ratio` times `longer_length`, rounding down to avoid false negatives."""
    return length >= F.floor(min_ratio * longer_length)


def _find_band_collisions(texts: DataFrame, min_ratio: float) -> DataFrame:
    """Return a row per ring and shared `bucket`, with the ring's `node` and `sketch` and the bucket's `is_hot` flag."""
    with configured(texts.sparkSession, CODEGEN_METHOD_LIMIT_CONF):
        bands = staged(
            _compute_bands(_build_hash_rings(texts, min_ratio)).withColumn(
                "ring_id", F.monotonically_increasing_id()
            )
        )

    def find_shared_buckets() -> DataFrame:
        scans = [
            staged(_shared_bucket_entries(bands, first_band))
            for first_band in range(0, N_BANDS, BANDS_PER_SCAN)
        ]
        return _deduplicate_buckets(
            reduce(lambda acc, df: acc.union(df), scans), "ring_id"
        )

    entries = store_with_cleanup(find_shared_buckets)
    rings = bands.select("ring_id", "node", "sketch")
    sketches = bloom_prefilter(
        rings, F.xxhash64("ring_id"), entries.select(F.xxhash64("ring_id"))
    )
    return entries.join(sketches, "ring_id")


def _build_hash_rings(texts: DataFrame, min_ratio: float) -> DataFrame:
    """Compute each text's sorted `hashes` per `ring`, for its own length tier and any longer tier it could match."""
    tiers = F.array(
        *(
            F.struct(*(F.lit(n).alias(name) for name, n in tier._asdict().items()))
            for tier in LENGTH_TIERS
        )
    )
    # Fixed-width code units can be sliced at any offset without scanning from the start of the text.
    code_units = F.encode(F.concat(F.lit(PADDING), "text", F.lit(PADDING)), "UTF-16BE")

    def hash_ngrams(encoded: Column) -> Column:
        n_bytes = F.col("n_bytes")
        starts = F.sequence(F.lit(1), F.length(encoded) - n_bytes + 1, F.lit(2))
        return F.transform(
            starts,
            lambda start: F.hash("ring", F.substr(encoded, start, n_bytes)).bitwiseOR(
                1
            ),
        )

    return (
        texts.select(
            "node", F.length("text").alias("length"), code_units.alias("units")
        )
        .select("*", F.inline(tiers))
        .filter(
            (F.col("length") <= F.col("longest"))
            & _passes_length_filter(F.col("length"), min_ratio, F.col("shortest"))
        )
        .selectExpr(
            "*", "2 * ngram AS n_bytes", "explode(sequence(0, n_rings - 1)) AS ring"
        )
        .withColumn(
            "hashes", F.sort_array(F.array_distinct(let(F.col("units"), hash_ngrams)))
        )
    )


def _compute_bands(rings: DataFrame) -> DataFrame:
    """Return each ring's `sketch` and a column per band. Within a tier, a band is non-null on one ring per text."""

    def band_expr(band: int) -> str:
        band_hashes = f"slice(wrapped, after{band * N_MARKS // N_BANDS} + 1, width)"
        return f"if({band} % n_rings = ring, hash({band_hashes}), NULL) AS band{band}"

    def packed_bytes_expr(group: int) -> str:
        terms = [
            f"shiftleft(shiftright(get(wrapped, after{8 * group + i}), 1) & 255L, {8 * i})"
            for i in range(8)
        ]
        return f"if(is_signed, {' | '.join(terms)}, NULL) AS bytes{group}"

    def bit_slice_expr(bit: int) -> str:
        terms = [
            f"shiftleft(shiftright(bytes{group}, {bit}) & {LOWEST_BITS}, {group})"
            for group in range(8)
        ]
        return f"{' | '.join(terms)} AS {SIGNATURE[bit]}"

    offset_exprs = [
        f"int(array_position(marked, {mark})) - {n + 1} AS after{n}"
        for n, mark in enumerate(MARKS)
    ]
    wrapped_expr = "concat(hashes, slice(hashes, 1, width)) AS wrapped"
    sketch_expr = (
        f"struct(length, {', '.join(map(bit_slice_expr, range(8)))}) AS sketch"
    )
    return (
        rings.withColumn(
            "marked", F.sort_array(F.concat("hashes", F.array(*map(F.lit, MARKS))))
        )
        .selectExpr(
            "node",
            "length",
            "width",
            "n_rings",
            "is_signed",
            "ring",
            wrapped_expr,
            *offset_exprs,
        )
        .selectExpr(
            "node",
            "length",
            *map(packed_bytes_expr, range(8)),
            *map(band_expr, range(N_BANDS)),
        )
        .selectExpr("node", sketch_expr, *(f"band{band}" for band in range(N_BANDS)))
    )


def _shared_bucket_entries(bands: DataFrame, first_band: int) -> DataFrame:
    """Return every `ring_id` in each multi-member `bucket`, for `BANDS_PER_SCAN` bands starting at `first_band`."""
    buckets = ", ".join(
        f"band{band} + {band << 32}L"
        for band in range(first_band, first_band + BANDS_PER_SCAN)
    )
    entries = (
        bands.selectExpr("ring_id", f"explode(array({buckets})) AS bucket")
        .filter("bucket IS NOT NULL")
        .repartition("bucket")
    )
    # Spark reuses the shuffle exchange as long as both sides need both columns and this is an inner join.
    shared = (
        entries.groupBy("bucket")
        .agg((F.min("ring_id") < F.max("ring_id")).alias("shared"))
        .filter("shared")
    )
    return entries.join(shared.hint("shuffle_hash"), "bucket").drop("shared")


def _deduplicate_buckets(entries: DataFrame, member_col: str) -> DataFrame:
    """Keep the entries of one `bucket` per distinct member set, and flag buckets larger than a tile as `is_hot`."""
    is_hot = F.count("*") > TILE_ROWS.get(entries.sparkSession)
    digests = entries.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64(member_col)).alias("roster"), is_hot.alias("is_hot")
    )
    buckets = digests.groupBy("roster").agg(
        F.min("bucket").alias("bucket"), F.bool_or("is_hot").alias("is_hot")
    )
    return Lookup.measured(buckets.drop("roster"), "bucket").join(
        entries, "inner", spread_by=member_col
    )


def _prune_isolated_members(entries: DataFrame, min_ratio: float) -> DataFrame:
    """Drop members with no candidate match in their bucket. Hot buckets skip this and are compared in tiles later."""
    # Spark reuses the shuffle exchange as long as both sides need all three columns and neither renames them.
    cold_entries = entries.filter("NOT is_hot").selectExpr(
        "bucket", "struct(ring_id, node) AS ring", "sketch"
    )
    is_bucket_pair = F.expr("own.bucket = other.bucket AND own.ring != other.ring")
    join_condition = is_bucket_pair & may_be_similar(
        F.col("own.sketch"), F.col("other.sketch"), min_ratio
    )
    matched = cold_entries.alias("own").join(
        cold_entries.alias("other").hint("merge"), join_condition, "semi"
    )
    hot_entries = entries.filter("is_hot").select("node", "bucket", "sketch")
    return matched.select("ring.node", "bucket", "sketch").union(hot_entries)
