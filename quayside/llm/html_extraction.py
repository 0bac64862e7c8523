"""Extract the main text of web pages by removing runs of blocks that repeat across a host's pages.

Each page is tokenised into one token per text block, including its tag. A host's token streams are concatenated and
indexed in a suffix array, where suffixes with a long common prefix are adjacent. Large hosts are split into shards
with one suffix array each. Counts are summed across shards, so sharding does not affect the result. Only block
hashes are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.llm.batches import iter_texts, iter_run_bounds, rebatch_by_group
from quayside.llm.corpus import enrich_from_lookup
from quayside.llm.html_blocks import ARTICLE, PLAIN, Block, extract_blocks
from quayside.llm.suffix_array import common_prefix_lengths, suffix_array
from quayside.operators.lookup import Lookup
from quayside.settings import Setting
from quayside.workspace import staged

# Approximate number of tokens per host shard, and thus per suffix array.
SHARD_TOKENS = Setting("spark.quayside.llm.suffixArrayTokens", 50_000)

_HOST = r"^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#]*)|^([^/?#]*)"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying a repeated run of blocks as boilerplate.

    A run must have at least `min_chars` characters, including tags, and appear on at least `min_pages` pages.
    Articles are quoted and reposted within a site, so a run inside an article element must appear on at least
    `min_pages_in_article` pages and on `min_share_in_article` of the host's pages. If `heeds_markup` is false,
    only repetition is considered.
    """

    min_chars: int = 25
    min_pages: int = 2
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.8
    heeds_markup: bool = True

    def main_text(
        self, blocks: list[Block], page_counts: dict[int, int], n_host_pages: int
    ) -> str:
        """Join the content blocks. `page_counts` maps each block index in a long repeated run to its page count."""
        if not self.heeds_markup:
            blocks = [block._replace(zone=PLAIN, is_links=False) for block in blocks]
        candidates = [
            (block, page_counts.get(index, 1))
            for index, block in enumerate(blocks)
            if block.zone == ARTICLE or (block.zone == PLAIN and not block.is_links)
        ]
        min_count = min((n_pages for _, n_pages in candidates), default=1)
        content = [
            block
            for block, n_pages in candidates
            if self._stays(block, n_pages, min_count, n_host_pages)
        ]
        return "\n\n".join(
            block.text
            for block in [block for block in content if block.zone == ARTICLE]
            or content
        )

    def _stays(
        self, block: Block, n_pages: int, min_count: int, n_host_pages: int
    ) -> bool:
        """Return whether to keep a block.

        A fully duplicated page keeps its least repeated blocks, unless they are just the site template.
        """
        if block.zone == ARTICLE:
            threshold = max(
                self.min_pages_in_article, self.min_share_in_article * n_host_pages
            )
            return n_pages < threshold or n_pages == min_count
        return n_pages < self.min_pages or n_pages == min_count <= n_host_pages / 2


def extract_main_text(
    pages_df: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a `text` column with all of each page's blocks except its host's boilerplate, joined by blank lines.

    Elements marked up as menus, adverts, forms, comments and the like are also removed, since a host may vary them
    or have only one page. If any remaining blocks are marked as the article, only those are kept.

    Null or empty pages produce empty text. Pages without a host are grouped as one host. Pages of a host with
    identical blocks count once, so duplicate pages and rows keep their text. No id column is required.
    """

    @F.arrow_udf("string")
    def remove_boilerplate(htmls: pa.Array, page_stats: pa.Array) -> pa.Array:
        texts = []
        for page, stats in zip(iter_texts(htmls), page_stats.to_pylist()):
            page_counts, n_host_pages = (
                (dict(stats["repeats"]), stats["n_host_pages"]) if stats else ({}, 1)
            )
            texts.append(
                thresholds.main_text(extract_blocks(page), page_counts, n_host_pages)
            )
        return pa.array(texts, pa.string())

    join_key = F.struct(
        F.xxhash64(extract_host(url)).alias("host"), F.xxhash64(html).alias("digest")
    )
    streams_df = staged(
        pages_df.select(
            join_key.alias("key"), _token_stream(html).alias("stream")
        ).selectExpr(
            "key", "key.host", "xxhash64(key.host, stream.tokens) AS page", "stream.*"
        )
    )
    repeats_lookup = Lookup.measured(
        _find_repeated_runs(streams_df, thresholds.min_chars), "page"
    )
    stats_df = repeats_lookup.join(
        streams_df.select("key", "page").distinct(), "inner", spread_by="key"
    ).drop("page")
    return enrich_from_lookup(
        pages_df,
        join_key,
        stats_df,
        lambda stats: {"text": remove_boilerplate(html, stats)},
    )


def extract_host(url: str) -> Column:
    """Extract the lowercase host and port, tolerating missing schemes and invalid characters. Null gives ""."""
    return F.lower(
        F.concat_ws(
            "",
            F.regexp_extract(F.trim(url), _HOST, 1),
            F.regexp_extract(F.trim(url), _HOST, 2),
        )
    )


def _token_stream(html: str) -> Column:
    def tokenise_page(page: str) -> tuple[list[int], list[int]]:
        tokens = [f"<{block.tag}>{block.text}" for block in extract_blocks(page)]
        return [xxh3_64_intdigest(token.encode()) >> 1 for token in tokens], list(
            map(len, tokens)
        )

    @F.arrow_udf("struct<tokens: array<bigint>, lengths: array<int>>")
    def tokenise_pages(htmls: pa.Array) -> pa.Array:
        fields = {"tokens": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32())}
        return pa.array(list(map(tokenise_page, iter_texts(htmls))), pa.struct(fields))

    return tokenise_pages(html)


def _find_repeated_runs(streams_df: DataFrame, min_chars: int) -> DataFrame:
    """For each distinct `page` with repeated runs, map each covered block to the maximum page count of its runs."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, rebatch_by_group(batches, "host", "shard")):
            shards = [
                batch[start:stop]
                for start, stop in iter_run_bounds(
                    batch["host"].to_numpy(), batch["shard"].to_numpy()
                )
            ]
            yield pa.concat_batches(
                [
                    find_long_runs(shard, min_chars, step)
                    for shard in shards
                    for step in (1, -1)
                ]
            )

    distinct_df = streams_df.drop("key").dropDuplicates(["host", "page"])
    n_shards = (
        F.floor(F.sum("n_tokens") / SHARD_TOKENS.get(streams_df.sparkSession)) + 1
    )
    host_lookup = Lookup.measured(
        streams_df.selectExpr("host", "page", "size(tokens) AS n_tokens")
        .filter("n_tokens > 0")
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("n_host_pages"), n_shards.alias("n_shards")),
        "host",
    )
    occurrences_df = staged(
        host_lookup.join(distinct_df, "inner", spread_by="page")
        .withColumn("shard", F.pmod("page", "n_shards"))
        .repartition("host", "shard")
        .sortWithinPartitions("host", "shard")
        .mapInArrow(
            search_shards,
            "page bigint, n_host_pages bigint, start bigint, stop bigint, run bigint, n_pages bigint",
        )
    )
    run_counts_df = (
        occurrences_df.filter("n_pages > 0")
        .groupBy("run")
        .agg(F.sum("n_pages").alias("n_pages"))
    )
    return (
        Lookup.measured(run_counts_df.filter("n_pages > 1"), "run")
        .join(occurrences_df.drop("n_pages"), "inner", spread_by="page")
        .withColumn("block", F.explode(F.sequence("start", F.col("stop") - 1)))
        .groupBy("page", "n_host_pages", "block")
        .agg(F.max("n_pages").alias("n_pages"))
        .groupBy("page", "n_host_pages")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block", "n_pages"))).alias(
                "repeats"
            )
        )
    )


def find_long_runs(shard: pa.RecordBatch, min_chars: int, step: int) -> pa.RecordBatch:
    """Find the shortest run of at least `min_chars` characters starting at each block in a shard.

    Scans forwards, or backwards if `step` is -1. Together, the runs from both directions cover every longer run.
    Each occurrence has a `start`, a `stop` and a `run` hash. One occurrence per run carries `n_pages`, the number
    of pages in the shard that contain it. Runs found on only one page are omitted unless the host has other shards,
    and single-block runs are only emitted by the forward scan.
    """
    page_sizes = pc.list_value_length(shard["tokens"]).to_numpy()
    # Delimit pages with unique negative sentinels so that no common prefix crosses a page boundary.
    offsets = np.append(0, np.cumsum(page_sizes))
    tokens = np.insert(
        shard["tokens"].flatten().to_numpy(), offsets, -1 - np.arange(len(offsets))
    )[::step].copy()
    lengths = np.insert(shard["lengths"].flatten().to_numpy(), offsets, 0)[::step]
    cum_chars = np.cumsum(lengths)
    cum_sentinels = np.cumsum(tokens < 0)
    last_pos = np.searchsorted(cum_chars, cum_chars - lengths + max(min_chars, 1)).clip(
        max=len(tokens) - 1
    )

    order = suffix_array(tokens)
    is_long = ((tokens >= 0) & (cum_sentinels[last_pos] == cum_sentinels))[order]
    is_new_run = (common_prefix_lengths(tokens, order) <= last_pos[order] - order)[
        is_long
    ]
    first_pos = order[is_long]
    last_pos = last_pos[order[is_long]]
    run_ids = np.cumsum(is_new_run) - 1
    page_idx = np.arange(len(shard))[::step][cum_sentinels[first_pos] - 1]
    n_pages = np.bincount(np.unique(run_ids * len(shard) + page_idx) // len(shard))

    seed = (shard["host"][0].as_py() + step) % 2**64
    spans = zip(first_pos[is_new_run].tolist(), last_pos[is_new_run].tolist())
    hashes = np.array(
        [
            xxh3_64_intdigest(tokens[first : last + 1], seed) >> 1
            for first, last in spans
        ],
        np.int64,
    )
    endpoints = np.arange(len(tokens))[::step][np.array([first_pos, last_pos])] - (
        offsets[page_idx] + page_idx + 1
    )
    occurrences = {
        "page": shard["page"].take(page_idx),
        "n_host_pages": shard["n_host_pages"].take(page_idx),
        "start": endpoints.min(axis=0),
        "stop": endpoints.max(axis=0) + 1,
        "run": hashes[run_ids],
        "n_pages": np.where(is_new_run, n_pages[run_ids], 0),
    }
    may_repeat = (n_pages[run_ids] > 1) | (shard["n_shards"][0].as_py() > 1)
    selected_idx = np.flatnonzero(may_repeat & ((step > 0) | (first_pos < last_pos)))
    return pa.record_batch(occurrences).take(
        selected_idx[np.argsort(first_pos[selected_idx])]
    )
