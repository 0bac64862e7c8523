"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., SoCG 2004) and exact cosine checks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import local_components, iter_run_bounds
from quayside.llm.components import connected_components
from quayside.llm.corpus import enrich_from_lookup, hash_128
from quayside.llm.tiles import RIGHT, WHOLE, tile_batches, assign_tiles
from quayside.operators.lookup import Lookup
from quayside.workspace import staged

# Rounding to this step makes each projection an exact sum, so equal vectors get the same buckets on every machine.
QUANTIZATION_STEP = 2.0**-16
MAX_PROJECTED_VALUES = 2_000_000
MIN_RADIUS = 0.01
# Slot width as a multiple of the distance between two unit vectors at the similarity threshold.
SLOT_WIDTH_IN_RADII = 4.0
# Projections are added until a vector collides with about this many unrelated vectors per bucket.
FALSE_POSITIVES_PER_BUCKET = 32
MIN_PROJECTIONS = 6


@dataclass(frozen=True)
class PStableLSH:
    """LSH tables whose buckets combine `n_projections` random projections, each divided into equal-width slots.

    The number of tables is chosen so that two unit vectors at distance `radius` share a bucket with probability
    `recall`. Closer pairs collide with higher probability.
    """

    radius: float
    recall: float
    n_vectors: int
    seed: int

    @property
    def n_projections(self) -> int:
        target_buckets = max(self.n_vectors, 1) / FALSE_POSITIVES_PER_BUCKET
        return max(
            math.ceil(-math.log(target_buckets, self._same_slot(math.sqrt(2)))),
            MIN_PROJECTIONS,
        )

    @property
    def n_tables(self) -> int:
        return math.ceil(
            math.log(
                1 - self.recall, 1 - self._same_slot(self.radius) ** self.n_projections
            )
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of bucket ids with one row per vector and one column per hash table."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.n_tables, self.n_projections)
        directions = np.round(
            rng.standard_normal((vectors.shape[1], math.prod(shape)))
            / QUANTIZATION_STEP
        )
        offsets = rng.random(shape)
        multipliers = rng.integers(1, 2**63, shape)
        projected = (
            np.round(_l2_normalise(vectors) / QUANTIZATION_STEP)
            @ directions
            * QUANTIZATION_STEP**2
        )
        slots = np.floor(
            projected.reshape(-1, *shape) / (SLOT_WIDTH_IN_RADII * self.radius)
            + offsets
        )
        return ((slots.astype(np.int64) * multipliers).sum(axis=2) >> 32).astype(
            np.int32
        )

    def _same_slot(self, distance: float) -> float:
        """Return the single-projection collision probability for two vectors at the given distance."""
        width = SLOT_WIDTH_IN_RADII * self.radius / distance
        return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (
            1 - math.exp(-(width**2) / 2)
        )


def group_similar_embeddings(
    vectors_df: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.99,
    seed: int = 0,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Adds `n_links` (the number of directly linked rows), `component_id` (the minimum id in the component) and
    `kept` (whether the row has that id).

    Two rows are linked if they share a bucket and their double-precision cosine similarity is at least `min_cosine`.
    If `within` is set, they must also have the same non-null value in that column. A pair exactly at the threshold
    is found with probability `recall`, regardless of input size.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, and neither are
    vectors of different dimensions. Equal vectors always link, including those of duplicate rows, which all get
    the same result. Null ids are ignored when taking the minimum: a row with a null id gets a null `component_id`
    and a true `kept` only if no row in its component has an id.
    """
    if not (-1 <= min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "The cosine must be from -1 to 1, and the recall between 0 and 1."
        )
    vector = F.col(embedding)
    scope = F.col(within) if within else F.lit(0)
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull(scope) & is_finite & F.exists(vector, lambda value: value != 0)
    )
    node = F.when(is_valid, hash_128(scope, vector))
    keyed_df = vectors_df.select(
        node.alias("node"),
        F.xxhash64(scope).alias("scope"),
        vector.alias("vector"),
        F.col(vec_id).alias("id"),
    )
    distinct_df = staged(
        keyed_df.filter("node IS NOT NULL")
        .groupBy("node", "scope")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
    )
    [[n_vectors]] = (
        distinct_df.groupBy("scope")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .collect()
    )
    lsh = PStableLSH(
        max(math.sqrt(2 - 2 * min_cosine), MIN_RADIUS), recall, n_vectors, seed
    )
    hashed_df = staged(
        distinct_df.drop("first_id").withColumn("buckets", _lsh_buckets("vector", lsh))
    )

    def build_output_columns(summary: Column) -> dict[str, Column]:
        component_id = F.coalesce(summary["component_id"], vec_id)
        n_links = F.coalesce(summary["n_links"], F.lit(0))
        return {
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col(vec_id)),
        }

    summary_df = _summarise_links(
        distinct_df, staged(_compare_within_tiles(hashed_df, min_cosine))
    )
    return enrich_from_lookup(
        vectors_df, node, summary_df, build_output_columns, spread_by=F.col(vec_id)
    )


def _lsh_buckets(vector_col: str, lsh: PStableLSH) -> Column:
    @F.arrow_udf("array<int>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        bucket_ids = np.zeros((len(vectors), lsh.n_tables), np.int32)
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            n_values = len(row_indices) * (
                int(length) + lsh.n_tables * lsh.n_projections
            )
            for chunk in np.array_split(
                row_indices, min(len(row_indices), n_values // MAX_PROJECTED_VALUES + 1)
            ):
                bucket_ids[chunk] = lsh.buckets(_to_matrix(vectors.take(chunk)))
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * lsh.n_tables, bucket_ids.ravel()
        )

    return compute_buckets(vector_col)


def _compare_within_tiles(hashed_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return one row per tile and linked `node`, with its link count `n_links` and tile-local component `root`."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile in tile_batches(batches):
            n_links, roots = _find_links_in_tiles(batch, tile, min_cosine)
            result = pa.record_batch(
                {
                    "node": batch["node"],
                    "root": batch["node"].take(roots),
                    "n_links": n_links,
                }
            )
            yield result.filter(n_links > 0)

    bucketed_df = hashed_df.selectExpr(
        "*", "posexplode(buckets) AS (table_no, cell)"
    ).selectExpr(
        "xxhash64(scope, size(vector), table_no, cell) AS bucket",
        "slice(buckets, 1, table_no) AS earlier",
        "node",
        "scope",
        "vector",
        "copies",
    )
    schema = hashed_df.selectExpr("node", "node AS root", "copies AS n_links").schema
    return assign_tiles(bucketed_df, "node").mapInArrow(compare_batches, schema)


def _find_links_in_tiles(
    batch: pa.RecordBatch, tile: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's link count, weighted by `copies`, and the first row index of its tile-local component.

    A pair is counted only in the first hash table where it collides, so counts can be summed across tiles.
    """
    copies, side, scope = (
        batch[name].to_numpy() for name in ("copies", "side", "scope")
    )
    n_links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for start, stop in iter_run_bounds(tile):
        unit_vectors = _l2_normalise(_to_matrix(batch["vector"][start:stop]))
        right_start = (
            0 if side[start] == WHOLE else np.searchsorted(side[start:stop], RIGHT)
        )
        left = slice(None if side[start] == WHOLE else right_start)
        right = slice(right_start, None)
        is_linked = np.triu(
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine, 1 - right_start
        )
        if not is_linked.any():
            continue
        for buckets in _to_matrix(batch["earlier"][start:stop]).T.copy():
            is_linked &= buckets[left, None] != buckets[right]
        a, b = np.nonzero(is_linked)
        b += right_start
        same_scope = scope[start + a] == scope[start + b]
        a, b = a[same_scope], b[same_scope]
        np.add.at(n_links, start + a, copies[start + b])
        np.add.at(n_links, start + b, copies[start + a])
        roots[start:stop] = start + local_components(stop - start, a, b)
    return n_links, roots


def _summarise_links(distinct_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return `key`, `n_links` and `component_id` for each distinct vector that has a link or an exact duplicate."""
    linked_df = staged(
        distinct_df.select("node", "copies", "first_id")
        .join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .filter("n_links > 0 OR copies > 1")
        .join(
            connected_components(links_df.select("node", "root").distinct()),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = Lookup.measured(
        linked_df.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    return min_ids.join(linked_df, "inner", spread_by="node").selectExpr(
        "node AS key", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length. Exact prescaling by a power of two avoids overflow and underflow when squaring."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
