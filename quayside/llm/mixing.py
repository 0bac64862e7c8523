"""Upsample and downsample documents so that each source contributes a target share of the tokens."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import literal_array
from quayside.llm.corpus import enrich_from_lookup, word_count
from quayside.operators.ordering import row_ordinal
from quayside.workspace import checkpointed

Weights = Mapping[str | None, float] | Sequence[float]

RANDOM_BITS = 53


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add each document's `size` and `n_copies` in the mix, and its source's `source_size`, `target` and `rate`.

    `size` defaults to the word count. `weights` is either a mapping from source to weight (unlisted sources get 0)
    or a sequence assigned round-robin to the sources in ascending order, nulls last. The budget, `total_share` of
    the total size, is split across sources by weight. Each target is capped at `max_repeats` times its source's
    size, and the excess is redistributed to the other sources. A document gets floor(rate) copies, plus one if a
    hash of `seed`, id and text falls below the fractional part of the rate, so sampling is deterministic.

    A null source is treated as a regular source. Null or empty text has size 0, and a source of size 0 has rate 0.
    Every row is counted regardless of its id; rows with the same id and text get the same random value.
    """
    size = F.coalesce(
        word_count(text) if size is None else size.cast("bigint"), F.lit(0)
    )
    rand = _draw(seed, doc_id, text)

    def build_columns(stats: Column) -> dict[str, Column]:
        source_cols = {name: stats[name] for name in ("source_size", "target", "rate")}
        return {
            "size": size,
            **source_cols,
            "n_copies": F.floor(stats["rate"]) + (rand < stats["rate"] % 1).cast("int"),
        }

    key = F.struct(F.col(source).alias("source"))
    sizes = (
        docs.select(key.alias("key"), size.alias("size"))
        .groupBy("key")
        .agg(F.sum("size").alias("source_size"))
    )
    targets = _allocate_target_sizes(
        _assign_weights(checkpointed(sizes), weights), total_share, max_repeats
    )
    return enrich_from_lookup(docs, key, targets, build_columns, spread_by=rand)


def emit_mix(plan: DataFrame) -> DataFrame:
    """Repeat each `plan_mix` row `n_copies` times, with a 1-based `copy_no`. Rows with zero copies are dropped."""
    copy_numbers = F.when(F.col("n_copies") > 0, F.sequence(F.lit(1), "n_copies"))
    return plan.withColumn("copy_no", F.explode(copy_numbers))


def _draw(seed: int, doc_id: str, text: str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) from a hash of the seed, id and text."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id, text), 64 - RANDOM_BITS
    ) / float(1 << RANDOM_BITS)


def _assign_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < float("inf") for weight in values):
        raise ValueError(
            "Give at least one weight, and none that is negative or not finite."
        )
    source = F.col("key.source")
    if isinstance(weights, Mapping):
        matches = F.transform(
            literal_array(list(weights), "string"), lambda name: source.eqNullSafe(name)
        )
        indexed = sizes.withColumn("place", F.array_position(matches, True) - 1)
    else:
        indexed = row_ordinal(sizes, [F.isnull(source), source], "place")
        indexed = indexed.withColumn("place", F.col("place") % len(values))
    weight = F.coalesce(
        F.get(literal_array(values, "double"), F.col("place").cast("int")), F.lit(0.0)
    )
    return checkpointed(indexed.select("key", "source_size", weight.alias("weight")))


def _allocate_target_sizes(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until uncapped sources use up the budget."""
    if total_share < 0 or max_repeats < 0:
        raise ValueError(
            "Neither the total share nor the number of repeats may be negative."
        )
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    size_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining_expr = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        [[n_uncapped, uncapped_weight, remaining_budget]] = sources.select(
            F.count_if(~is_capped), F.sum(F.when(~is_capped, weight)), remaining_expr
        ).collect()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            break
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_n_uncapped = n_uncapped
    target = F.least(weight * size_per_weight, cap)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )
