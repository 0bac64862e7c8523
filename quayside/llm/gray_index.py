"""Hamming-distance self-join using a hierarchical index of Gray-ordered fingerprints (after Tang et al., EDBT 2015).

Neighbours in Gray order share their leading bits. Each index node covers a contiguous range of fingerprints and
stores their common bits as a mask and a pattern. If two nodes' patterns differ in more bits than the threshold
allows, all pairs below them are pruned.

A single ordering prunes little, since the allowed differences may all fall in its leading bits. The fingerprints
are therefore indexed in several orderings with different leading bit blocks, such that a matching pair agrees on
the leading blocks of at least one. The subtrees below those blocks are independent and distributed across Spark tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import literal_array
from quayside.llm.batches import local_components, run_starts
from quayside.llm.components import connected_components
from quayside.llm.simhash import FINGERPRINT_BITS, block_masks
from quayside.llm.tiles import WHOLE, tile_batches, assign_tiles
from quayside.operators.lookup import Lookup

FAN_OUT = 4
MAX_PAIRS = 50_000


class Level(NamedTuple):
    """One tree level. Stores each node's common leaf bits, first leaf index and child offset."""

    mask: np.ndarray
    pattern: np.ndarray
    first_leaf: np.ndarray
    children: np.ndarray


def group_by_hamming_distance(nodes_df: DataFrame, max_bits: int) -> DataFrame:
    """Return the `connected_components` of `node`s whose distinct `fingerprint`s differ in at most `max_bits` bits."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile in tile_batches(batches):
            index = GrayIndex(
                batch["fingerprint"].to_numpy().view(np.uint64),
                tile,
                batch["side"].to_numpy(),
            )
            a, b = index.spanning_links(max_bits)
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    leading_mask = F.explode(
        literal_array(block_masks(max_bits, nodes_df.count()), "bigint")
    ).alias("leading")
    bucketed_df = nodes_df.select("fingerprint", leading_mask).selectExpr(
        "fingerprint", "xxhash64(fingerprint & leading, leading) AS bucket"
    )
    edges_df = assign_tiles(bucketed_df, "fingerprint").mapInArrow(
        find_edges, "a bigint, b bigint"
    )
    components_df = connected_components(edges_df.distinct()).toDF(
        "fingerprint", "root"
    )
    members_df = nodes_df.join(
        components_df.union(components_df.select("root", "root").distinct()),
        "fingerprint",
    )
    min_nodes = Lookup.measured(
        members_df.groupBy("root").agg(F.min("node").alias("component")), "root"
    )
    return (
        min_nodes.join(members_df, "inner", spread_by="node")
        .filter("node != component")
        .select("node", "component")
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected Gray code sequence."""
    rank, shift = codes.copy(), 1
    while shift < FINGERPRINT_BITS:
        rank ^= rank >> np.uint64(shift)
        shift *= 2
    return rank


class GrayIndex:
    """Fingerprint index with one tree per tile side. All trees are built and traversed together, level by level."""

    def __init__(self, fingerprints: np.ndarray, tile: np.ndarray, side: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), side, tile))
        self.leaves = fingerprints[order]
        self._tile = tile[order]
        self._side = side[order]
        leaf_indices = np.arange(len(order))
        self.levels = [
            Level(
                np.full(len(order), ~np.uint64(0)),
                self.leaves,
                leaf_indices,
                leaf_indices,
            )
        ]
        tree_starts = run_starts(self._tile, self._side)
        while len((top := self.levels[-1]).mask) > len(tree_starts):
            self.levels.append(
                _build_parent_level(top, np.searchsorted(top.first_leaf, tree_starts))
            )

    def spanning_links(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint pairs forming a forest with the same components as all pairs within `max_bits`.

        A `WHOLE` tile is self-joined; in any other tile, the two sides are joined with each other. Node pairs whose
        leaves are already in one component are skipped, which avoids most comparisons in near-duplicate clusters.
        """
        roots = np.arange(len(self.leaves))
        root_cache: dict[int, np.ndarray] = {}
        stack = [(len(self.levels) - 1, *self._tree_pairs())]
        while stack:
            depth, a, b = stack.pop()
            level = self.levels[depth]
            if depth not in root_cache:
                root_cache[depth] = _shared_root(roots, level.first_leaf)
            distances = np.bitwise_count(
                (level.pattern[a] ^ level.pattern[b]) & level.mask[a] & level.mask[b]
            )
            active = (distances <= max_bits) & (
                (root_cache[depth][a] != root_cache[depth][b])
                | (root_cache[depth][a] < 0)
            )
            a, b = a[active], b[active]
            if depth:
                a, b = _child_pairs(level.children, a, b)
                stack += [
                    (depth - 1, a[i:][:MAX_PAIRS], b[i:][:MAX_PAIRS])
                    for i in range(0, len(a), MAX_PAIRS)
                ]
            elif len(a):
                roots = local_components(len(roots), roots[a], roots[b])[roots]
                root_cache = {}
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return self.leaves[non_roots], self.leaves[roots[non_roots]]

    def _tree_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        first_leaves = self.levels[-1].first_leaf
        self_join_trees = np.flatnonzero(self._side[first_leaves] == WHOLE)
        left_trees = np.flatnonzero(np.diff(self._tile[first_leaves]) == 0)
        return np.concatenate([self_join_trees, left_trees]), np.concatenate(
            [self_join_trees, left_trees + 1]
        )


def _build_parent_level(level: Level, tree_starts: np.ndarray) -> Level:
    """Group up to `FAN_OUT` consecutive nodes of each tree under a parent that stores their common bits."""
    n_nodes = len(level.mask)
    index_in_tree = np.arange(n_nodes) - np.repeat(
        tree_starts, np.diff(tree_starts, append=n_nodes)
    )
    starts = np.flatnonzero(index_in_tree % FAN_OUT == 0)
    common_ones = np.bitwise_and.reduceat(level.pattern, starts)
    common_zeros = np.bitwise_and.reduceat(~level.pattern & level.mask, starts)
    return Level(
        common_ones | common_zeros,
        common_ones,
        level.first_leaf[starts],
        np.append(starts, n_nodes),
    )


def _child_pairs(
    children: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each node pair from `a` and `b` into all pairs of their children with `child_a <= child_b`."""
    offset_a, offset_b = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
    child_a = children[a, None] + offset_a
    child_b = children[b, None] + offset_b
    is_valid = (
        (child_a < children[a + 1, None])
        & (child_b < children[b + 1, None])
        & (child_a <= child_b)
    )
    return child_a[is_valid], child_b[is_valid]


def _shared_root(roots: np.ndarray, first_leaves: np.ndarray) -> np.ndarray:
    """Return the component root shared by each node's leaves, or -1 if they span several components."""
    min_root = np.minimum.reduceat(roots, first_leaves)
    max_root = np.maximum.reduceat(roots, first_leaves)
    return np.where(min_root == max_root, min_root, -1)
