"""Cluster fingerprints by Hamming distance using joins on their bit blocks. No Python runs on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import literal_array
from quayside.llm.components import connected_components
from quayside.llm.corpus import compact_and_checkpoint
from quayside.llm.simhash import block_masks
from quayside.llm.tiles import TILE_ROWS, with_part_counts
from quayside.operators.lookup import Lookup
from quayside.settings import SHUFFLE_PARTITIONS
from quayside.workspace import staged

# Comparing a tile's pairs costs far more than shuffling its rows, so buckets are split across cores down to this size.
MIN_TILE_ROWS = 64
TASKS_PER_CORE = 4


def assign_buckets(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Return each row of `nodes` once per `bucket` in which its `fingerprint` may be close to another node's.

    Only distinct fingerprints, without their payload, are bucketed. Most have no neighbour and are filtered out.
    A member's `weight` is the sum of `copies` over all nodes with the same fingerprint.
    """
    shared_copies = F.when(F.count("*") > 1, F.sum("copies")).alias("shared_copies")
    fingerprints = staged(nodes.groupBy("fingerprint").agg(shared_copies))
    masks = literal_array(block_masks(max_bits, fingerprints.count()), "bigint")
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))

    # Hot buckets bypass the neighbour filter, whose self-join would send each of them to a single task.
    bucketed = with_part_counts(
        entries.withColumn("bucket", _bucket_id()), "fingerprint"
    )
    unskewed = bucketed.filter("n_parts = 1").select("fingerprint", "mask")
    # Both sides of the self-join reuse one shuffle exchange, as long as neither renames its columns.
    same_bucket = _bucket_id("own.fingerprint", "own.mask") == _bucket_id(
        "other.fingerprint", "other.mask"
    )
    has_neighbour = F.expr(
        f"bit_count(own.fingerprint ^ other.fingerprint) BETWEEN 1 AND {max_bits}"
    )
    matched = unskewed.alias("own").join(
        unskewed.alias("other").hint("merge"), same_bucket & has_neighbour, "semi"
    )
    duplicates = fingerprints.filter("shared_copies IS NOT NULL").selectExpr(
        "*", "-1L AS mask"
    )
    buckets = (
        matched.unionByName(
            bucketed.filter("n_parts > 1").select("fingerprint", "mask")
        )
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(
            F.collect_list(_bucket_id()).alias("buckets"),
            F.max("shared_copies").alias("shared_copies"),
        )
    )
    members = Lookup.measured(buckets, "fingerprint").join(
        nodes, "inner", spread_by="node"
    )
    weight = F.coalesce("shared_copies", "copies").alias("weight")
    return compact_and_checkpoint(
        members.select(*nodes.columns, weight, F.explode("buckets").alias("bucket"))
    )


def cluster_candidates(
    members: DataFrame,
    max_bits: int,
    confirm: Callable[[DataFrame], DataFrame],
    screen: Callable[[Column, Column], Column] | None = None,
    contents: DataFrame | None = None,
) -> DataFrame:
    """Return the `connected_components` of the node pairs within Hamming distance `max_bits` that `confirm` keeps.

    `members` comes from `assign_buckets` and has a `node` and its number of `copies`. Each member is first compared
    with its bucket's two leaders: the node with the most copies, and one with the highest `weight`, which tends to
    lie near the centre of a near-duplicate cluster. This links most of a cluster with a few comparisons per member.
    A second pass compares only pairs from different components, so no edge is missed and pairs within a component
    are never generated.

    Unlinked members of the same bucket produce a quadratic number of pairs. These are streamed from the join
    directly into `confirm`, and are never materialized or shuffled. Two members are compared only once, however
    many buckets they share.

    If `screen` is given, members must also have a `sketch`, and a pair is compared only if `screen` accepts its
    two sketches. A node with multiple sketches counts as multiple members.
    If `contents` is given (one row per `node` with its `content`), pairs include both contents as `a` and `b`.
    """
    member = F.struct("node", "fingerprint", *(["sketch"] if screen else []))

    def is_candidate(other: Column) -> Column:
        is_close = (
            F.bit_count(F.col("fingerprint").bitwiseXOR(other["fingerprint"]))
            <= max_bits
        )
        return (
            is_close & screen(F.col("sketch"), other["sketch"]) if screen else is_close
        )

    top_by_copies = F.max_by(member, F.struct("copies", "node"))
    top_by_weight = F.max_by(member, F.struct("weight", "copies", "node"))
    leaders = Lookup.measured(
        members.groupBy("bucket").agg(
            F.array(top_by_copies, top_by_weight).alias("leaders")
        ),
        "bucket",
    )
    leader_cols = F.col("leaders")[0], F.col("leaders")[1]
    candidates = [
        F.when((F.col("node") != leader["node"]) & is_candidate(leader), leader["node"])
        for leader in leader_cols
    ]
    with_leaders = staged(
        leaders.join(members, "inner", spread_by="node").select(
            "bucket",
            member.alias("member"),
            F.array_contains("leaders", member).alias("leads"),
            F.array(*candidates).alias("others"),
        )
    ).withColumn("node", F.col("member.node"))
    leader_pairs = with_leaders.select(
        "node", F.explode("others").alias("other")
    ).filter("other IS NOT NULL")
    components = connected_components(
        confirm(_with_contents(staged(_deduplicate_pairs(leader_pairs)), contents))
    )
    clustered = Lookup.measured(components, "node").join(
        with_leaders, "left", spread_by="node"
    )
    pending = _pending_bucket_members(
        clustered.selectExpr(
            "bucket", "member", "coalesce(component, node) AS component", "leads"
        ),
        contents,
    )
    cross_component_edges = confirm(
        _pairs_across_groups(pending, is_candidate(F.col("host")))
    )
    return connected_components(components.union(cross_component_edges))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep one row per unordered (`node`, `other`) pair."""
    return (
        pairs.withColumn("pair", F.sort_array(F.array("node", "other")))
        .dropDuplicates(["pair"])
        .drop("pair")
    )


def _with_contents(pairs: DataFrame, contents: DataFrame | None) -> DataFrame:
    """Join `contents`, if given, to the pairs as `a` and `b`. `other` is skewed because leaders are in many pairs."""
    if contents is None:
        return pairs
    other_contents = Lookup(
        contents.selectExpr("node AS other", "content AS b"), "other", is_small=False
    )
    joined = other_contents.join(
        pairs.join(contents, "node"), "inner", spread_by="node"
    )
    return joined.selectExpr("node", "other", "content AS a", "b")


def _multi_component_buckets(clustered: DataFrame) -> DataFrame:
    """Return each `bucket` whose non-leaders span multiple components, with its `largest` component and `n_tiles`."""
    spark = clustered.sparkSession
    n_members = F.sum("count")
    min_tiles = F.least(
        F.ceil(n_members / MIN_TILE_ROWS), F.lit(spark.sparkContext.defaultParallelism)
    )
    return (
        clustered.filter("NOT leads")
        .groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.greatest(F.ceil(n_members / TILE_ROWS.get(spark)), min_tiles).alias(
                "n_tiles"
            ),
            F.count("*").alias("n_components"),
        )
        .filter("n_components > 1")
        .drop("n_components")
    )


def _pending_bucket_members(
    clustered: DataFrame, contents: DataFrame | None
) -> DataFrame:
    """Return each member, with its content, once per `bucket` in which it still has pairs to compare.

    `settled` lists the member's `buckets` that it leads or that have a lower id. Their pairs are already covered.
    """
    pending_buckets = Lookup.measured(_multi_component_buckets(clustered), "bucket")
    membership_sql = "struct(bucket, n_tiles, component != largest AS visits)"
    members = (
        pending_buckets.join(clustered, "left", spread_by="member")
        .groupBy("member", "component")
        .agg(
            F.expr("collect_set(bucket) AS buckets"),
            F.expr("collect_set(bucket) FILTER (WHERE leads) AS led"),
            F.expr(
                f"collect_set({membership_sql}) FILTER (WHERE n_tiles IS NOT NULL AND NOT leads) AS seats"
            ),
        )
        .filter("size(seats) > 0")
        .select("member.*", "component", "buckets", "led", "seats")
    )
    return (
        staged(members if contents is None else members.join(contents, "node"))
        .selectExpr("*", "inline(seats)")
        .withColumn(
            "settled", F.expr("concat(led, filter(buckets, other -> other < bucket))")
        )
        .drop("seats", "led")
    )


def _pairs_across_groups(members: DataFrame, is_candidate: Column) -> DataFrame:
    """Generate cross-component candidate pairs, replicating members outside the largest component to every tile."""
    spark = members.sparkSession
    salted = members.select(
        "bucket",
        F.pmod(F.xxhash64("node"), "n_tiles").alias("tile"),
        F.struct("*").alias("host"),
    )
    replicated = members.filter("visits").selectExpr(
        "*", "explode(sequence(0L, n_tiles - 1)) AS tile"
    )
    # Fix the partition count: AQE would coalesce partitions by byte size, a poor proxy for the number of pairs.
    n_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    replicated, salted = (
        side.repartition(n_tasks, "bucket", "tile") for side in (replicated, salted)
    )
    is_new_pair = F.expr(
        "NOT arrays_overlap(settled, host.buckets) AND NOT arrays_overlap(host.settled, buckets)"
    )
    content_cols = (
        ["content AS a", "host.content AS b"] if "content" in members.columns else []
    )
    return (
        replicated.join(salted.hint("merge"), ["bucket", "tile"])
        .filter(
            is_candidate
            & F.expr("NOT host.visits OR host.component < component")
            & is_new_pair
        )
        .selectExpr("node", "host.node AS other", *content_cols)
    )


def _bucket_id(fingerprint: str = "fingerprint", mask: str = "mask") -> Column:
    return F.xxhash64(F.col(fingerprint).bitwiseAND(F.col(mask)), mask)
