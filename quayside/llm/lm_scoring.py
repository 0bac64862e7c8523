"""Text scoring with a word n-gram language model whose size scales with the training corpus.

The model is unpruned and sharded across a folder of Elias-Fano tries. Scoring shuffles n-grams to their trie and
shuffles per-document partial sums back. With counts c and weights m2 and m3,

    P(w | u v) = (P(w) + c(v w) / m2 + c(u v w) / m3) / (1 + c(v) / m2 + c(u v) / m3),

which sums to 1 over all words, the end token and one unknown word. Trie paths are stored in reverse, w v u, so one
traversal visits the counts for both this numerator and the next word's denominator. Each node stores a single value,
the quantised logarithm of their ratio (as in Heafield et al., EMNLP 2012). A text's score is the sum over its tokens
of the deepest matching node's value.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.llm.batches import (
    EncodedWords,
    blocks,
    run_starts,
    iter_run_bounds,
    split_words,
    sum_count_vectors,
)
from quayside.llm.ngram_trie import (
    HASHED,
    SMALL_WORDS,
    NgramTrie,
    encode_trie,
    node_starts,
    sort_paths,
)
from quayside.llm.parcels import pack_records, unpack_records
from quayside.settings import Setting, configured
from quayside.sources.storage import arrow_path, make_file_writer
from quayside.workspace import checkpointed, get_shared_folder

# Approximate number of training tokens per trie.
TRIE_TOKENS = Setting("spark.quayside.llm.trieTokens", 1_500_000)
# Maximum number of common words. They get short ids, and n-grams ending in them are distributed across all tries.
COMMON_WORDS = Setting("spark.quayside.llm.commonWords", SMALL_WORDS - 1)
# Hub pairs are bigrams of this many most frequent words. Their counts are broadcast and their trigrams distributed too.
HUB_WORDS = 512

# Training shuffles more data than its input, and Spark would otherwise keep those shuffle files during scoring.
EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

END = 0
# Quantisation steps per log10 unit, for stored trie values and for accumulated unigram scores respectively.
VALUE_STEPS = 64
UNIGRAM_STEPS = 2**32
# An odd number near 2^64 / the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramModel:
    """The `folder` containing the tries, plus the bounded-size part of the model that is broadcast to every task.

    A common word's id is its 1-based frequency rank; any other word's id is its hash.
    """

    folder: str
    n_tries: int
    context_weights: tuple[float, ...]
    pseudo_count: float
    n_tokens: int
    n_distinct: int
    common_hashes: np.ndarray
    common_ids: np.ndarray
    common_counts: np.ndarray
    hub_pair_counts: np.ndarray

    @property
    def order(self) -> int:
        return len(self.context_weights) + 1

    def paths(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each token's id and preceding context ids, padded with the end token, and the token count per text."""
        words = _tokenize(texts)
        ids = _hashes(words)
        if len(self.common_hashes):
            order = np.argsort(ids)
            positions = np.searchsorted(self.common_hashes, ids[order]).clip(
                max=len(self.common_hashes) - 1
            )
            is_common = self.common_hashes[positions] == ids[order]
            ids[order[is_common]] = self.common_ids[positions[is_common]]
        paths = [np.insert(ids[words.codes], np.cumsum(words.lengths), END)]
        paths.append(np.roll(paths[0], 1))
        if self.order > 2:
            paths.append(np.where(paths[1] == END, END, np.roll(paths[1], 1)))
        return paths, words.lengths.astype(np.int64) + 1

    def trie_of(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Return the trie id for each path.

        Paths are partitioned by first word so that one trie can count it. Hot keys also hash later words to avoid skew.
        """
        hashes = paths[0].view(np.uint64) * HASH_MULTIPLIER
        for words, is_hot in zip(paths[1:], (paths[0] < HASHED, _is_hub_pair(paths))):
            hashes = (
                (hashes ^ hashes >> 32) + np.where(is_hot, words, 0).view(np.uint64)
            ) * HASH_MULTIPLIER
        return ((hashes >> 32) % self.n_tries).astype(np.min_scalar_type(self.n_tries))

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + self.pseudo_count) / (
            self.n_tokens + self.pseudo_count * (self.n_distinct + 1)
        )

    def values(self, counts: Sequence[np.ndarray], is_end: np.ndarray) -> np.ndarray:
        """Compute quantised node values from path `counts`. End tokens use the start-of-text denominator."""
        numerator = self.unigram_probability(counts[0]) + sum(
            map(np.divide, counts[1:], self.context_weights)
        )
        denominator = 1 + sum(map(np.divide, counts, self.context_weights))
        start_denom = 1 + sum(
            self.common_counts[END] / weight for weight in self.context_weights
        )
        return np.rint(
            np.log10(numerator / np.where(is_end, start_denom, denominator))
            * VALUE_STEPS
        ).astype(np.int64)


def train_ngram_model(
    docs: DataFrame,
    context_weights: Sequence[float] = (3_000.0, 500.0),
    pseudo_count: float = 0.1,
    folder: str | None = None,
    text: str = "text",
) -> NgramModel:
    """Count all n-grams and write the tries to a new subfolder of `folder`, which defaults to the shared folder.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Null texts are treated as
    empty, and duplicate rows are counted each time. `context_weights` is m2 for a bigram model, or m2 and m3 for a
    trigram model. P(w) uses additive smoothing with `pseudo_count`. If the corpus is empty, every token is unknown
    and has probability 1.
    """
    if len(context_weights) not in (1, 2) or min(*context_weights, pseudo_count) <= 0:
        raise ValueError(
            "Give one or two context weights. They and the pseudo-count must be positive."
        )
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"))
    with configured(spark, EAGER_SHUFFLE_CLEANUP_CONF):
        vocabulary = _build_vocabulary(texts)
    model = NgramModel(
        folder=f"{folder or get_shared_folder(spark)}/ngrams-{uuid.uuid4().hex}",
        n_tries=max(math.ceil(vocabulary["n_tokens"] / TRIE_TOKENS.get(spark)), 1),
        context_weights=tuple(context_weights),
        pseudo_count=pseudo_count,
        hub_pair_counts=np.zeros(0, np.int64),
        **vocabulary,
    )
    model = replace(model, hub_pair_counts=_count_hub_pairs(texts, model))
    with configured(spark, EAGER_SHUFFLE_CLEANUP_CONF):
        _write_tries(texts, model)
    return model


def score_texts(
    docs: DataFrame, model: NgramModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score each row, returning only its id, `n_tokens`, `n_known`, `unigram_score` and `score`.

    `score` is the log10 probability of the whole text, and `unigram_score` is the same under P(w) alone. A token is
    known if it was seen in training. A null or empty text is a single end token. Ids may be null or duplicated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    filesystem, root = arrow_path(docs.sparkSession, model.folder)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, block in enumerate(blocks(batches, "text")):
            yield _build_lookup_requests(
                NgramModel(**broadcast_model.value),
                block,
                TaskContext.get().partitionId() << 32 | index,
            )

    def run_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_trie_id, trie = None, None
        for batch in blocks(batches, "parcel"):
            for start, stop in iter_run_bounds(batch["trie"].to_numpy()):
                if (trie_id := batch["trie"][start].as_py()) < 0:
                    yield batch[start:stop]
                    continue
                if trie_id != open_trie_id:
                    open_trie_id = trie_id
                    trie = _open_trie(
                        filesystem, posixpath.join(root, _trie_file_name(trie_id))
                    )
                if trie:
                    yield _query_trie(
                        NgramModel(**broadcast_model.value), trie, batch[start:stop]
                    )

    # Sort deterministically so that a recomputed partition is split into the same blocks.
    input_df = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    lookup_schema = "block bigint, trie bigint, parcel binary"
    score_schema = f"{input_df.select('id').schema.toDDL()}, n_tokens bigint, n_known bigint, unigram_score double, score double"
    return (
        input_df.sortWithinPartitions("id", F.xxhash64("text"))
        .mapInArrow(build_requests, lookup_schema)
        .hint("rebalance", "trie")
        .sortWithinPartitions("trie")
        .mapInArrow(run_lookups, lookup_schema)
        .groupBy("block")
        .applyInArrow(_merge_partial_scores, score_schema)
        .withColumnRenamed("id", doc_id)
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    return split_words(pc.ascii_lower(texts))


def _hashes(words: EncodedWords) -> np.ndarray:
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)) >> 2
    ).view(np.int64) | HASHED


def _build_vocabulary(texts: DataFrame) -> dict[str, int | np.ndarray]:
    """Compute corpus totals and select the common words. Each log2 frequency bin is included in full or not at all."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = _tokenize(block["text"])
            counts = np.append(np.bincount(words.codes), len(block))
            yield pa.record_batch({"word": np.append(_hashes(words), END), "n": counts})

    counts = checkpointed(
        texts.mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    frequency_bin = F.length(F.bin("n"))
    histogram = sorted(
        counts.groupBy(frequency_bin).agg(F.count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    max_common = min(COMMON_WORDS.get(texts.sparkSession), SMALL_WORDS - 1)
    cumulative_words = np.cumsum([n_words for _, n_words, _ in histogram])
    common_bins = [
        bin_id
        for (bin_id, _, _), n_words in zip(histogram, cumulative_words)
        if n_words <= max_common
    ]
    common = counts.filter(
        frequency_bin.isin(common_bins) | (F.col("word") == END)
    ).toArrow()
    hashes = common["word"].to_numpy()
    frequencies = common["n"].to_numpy()
    by_rank = np.lexsort((hashes, -frequencies, hashes != END))
    by_hash = np.argsort(hashes[by_rank])
    return {
        "n_tokens": sum(n_tokens for _, _, n_tokens in histogram),
        "n_distinct": sum(n_words for _, n_words, _ in histogram),
        "common_hashes": hashes[by_rank][by_hash],
        "common_ids": by_hash.astype(np.int32),
        "common_counts": frequencies[by_rank] if histogram else np.zeros(1, np.int64),
    }


def _is_hub_pair(paths: Sequence[np.ndarray]) -> np.ndarray:
    return np.maximum(paths[0], paths[1]) < HUB_WORDS


def _hub_pairs(paths: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of paths that start with a hub pair, and each pair's index in `hub_pair_counts`."""
    hub_indices = np.flatnonzero(_is_hub_pair(paths))
    return hub_indices, paths[0][hub_indices] * HUB_WORDS + paths[1][hub_indices]


def _count_hub_pairs(texts: DataFrame, model: NgramModel) -> np.ndarray:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(vars(model))

    def count_pairs(block: pa.Array) -> np.ndarray:
        paths, _ = NgramModel(**broadcast_model.value).paths(block)
        return np.bincount(_hub_pairs(paths)[1], minlength=HUB_WORDS**2)

    return sum_count_vectors(texts, count_pairs, HUB_WORDS**2)


def _write_tries(texts: DataFrame, model: NgramModel) -> None:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(vars(model))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = NgramModel(**broadcast_model.value)
        for block in blocks(batches, "text"):
            paths, _ = local_model.paths(block["text"])
            order, sorted_paths, _ = sort_paths(paths)
            ngram_starts = run_starts(*sorted_paths)
            records = [
                *(words[order[ngram_starts]] for words in paths),
                np.diff(ngram_starts, append=len(order)),
            ]
            trie_ids = local_model.trie_of(records[:-1])
            order = np.argsort(trie_ids, kind="stable")
            starts = run_starts(trie_ids[order])
            parcels = pack_records([column[order] for column in records], starts)
            yield pa.record_batch(
                {"trie": trie_ids[order[starts]].astype(np.int64), "parcel": parcels}
            )

    def write_trie(parcels: pa.Table) -> pa.Table:
        payloads = parcels["parcel"].drop_null()
        trie_bytes = (
            _build_trie(NgramModel(**broadcast_model.value), payloads)
            if len(payloads)
            else b""
        )
        write_file(_trie_file_name(parcels["trie"][0].as_py()), trie_bytes)
        return parcels.select(["trie"])[:1]

    write_file = make_file_writer(texts.sparkSession, model.folder)
    trie_placeholders = texts.sparkSession.range(model.n_tries).selectExpr("id", "NULL")
    parcels = texts.mapInArrow(count_ngrams, "trie bigint, parcel binary").union(
        trie_placeholders
    )
    parcels.groupBy("trie").applyInArrow(write_trie, "trie bigint").count()


def _build_trie(model: NgramModel, parcels: pa.ChunkedArray) -> bytes:
    """Build and encode one trie. Nodes sum their paths' counts, or use the broadcast count if split across tries."""
    *paths, frequencies = unpack_records(parcels, model.order + 1)[0]
    order, paths, hashes = sort_paths(paths)
    frequencies = frequencies[order]
    starts = node_starts(paths)
    counts = [np.add.reduceat(frequencies, level) for level in starts]
    words = paths[0][starts[0]]
    counts[0][words < SMALL_WORDS] = model.common_counts[words[words < SMALL_WORDS]]
    hub_indices, pair_ids = _hub_pairs([words[starts[1]] for words in paths[:2]])
    counts[1][hub_indices] = model.hub_pair_counts[pair_ids]
    counts_by_path = [
        np.repeat(count, np.diff(level, append=len(order)))
        for count, level in zip(counts, starts)
    ]
    values = [
        model.values(
            [count[level] for count in counts_by_path[: depth + 1]],
            paths[0][level] == END,
        )
        for depth, level in enumerate(starts)
    ]
    return encode_trie(paths, hashes, counts[0], values)


def _trie_file_name(trie_id: int) -> str:
    return f"trie-{trie_id:08d}.arrow"


def _open_trie(filesystem: fs.FileSystem, path: str) -> NgramTrie | None:
    """Memory-map a trie on a local filesystem, or read it from an object store. Return None if the file is empty."""
    file = (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    return NgramTrie(file) if file.size() else None


def _build_lookup_requests(
    model: NgramModel, block: pa.RecordBatch, block_id: int
) -> pa.RecordBatch:
    """Pack a block's paths into one lookup request per trie.

    An extra row with a negative trie id holds the block's baseline scores, computed from the broadcast counts.
    """
    paths, n_tokens = model.paths(block["text"])
    counts = np.append(model.common_counts, 0)[
        np.minimum(paths[0], len(model.common_counts))
    ]
    pair_counts, (hub_indices, pair_ids) = np.zeros_like(counts), _hub_pairs(paths)
    pair_counts[hub_indices] = model.hub_pair_counts[pair_ids]
    doc_starts = np.cumsum(n_tokens) - n_tokens
    baseline_scores = pa.table(
        {
            "id": block["id"],
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(
                np.log10(model.unigram_probability(counts)), doc_starts
            ),
            "score": np.add.reduceat(
                model.values([counts, pair_counts], paths[0] == END), doc_starts
            )
            / VALUE_STEPS,
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, baseline_scores.schema) as writer:
        writer.write_table(baseline_scores)

    trie_ids = model.trie_of(paths)
    order = np.argsort(trie_ids, kind="stable")
    starts = run_starts(trie_ids[order])
    row_ids = np.repeat(np.arange(len(block)), n_tokens)[order]
    row_deltas = np.diff(row_ids, prepend=0)
    row_deltas[starts] = row_ids[starts] + 1
    parcels = pack_records([row_deltas, *(words[order] for words in paths)], starts)
    return pa.record_batch(
        {
            "block": np.full(len(starts) + 1, block_id),
            "trie": np.append(trie_ids[order[starts]].astype(np.int64), -1 - block_id),
            "parcel": pa.concat_arrays(
                [parcels, pa.array([sink.getvalue().to_pybytes()])]
            ),
        }
    )


def _query_trie(
    model: NgramModel, trie: NgramTrie, requests: pa.RecordBatch
) -> pa.RecordBatch:
    """Return this trie's adjustments to the known-token count and both scores, for each row of each request."""
    (row_deltas, *paths), starts = unpack_records(requests["parcel"], model.order + 1)
    counts, values = trie.follow(paths)
    is_rare = (paths[0] >= HASHED) & (counts > 0)
    baseline = np.where(_is_hub_pair(paths), values[1], values[0])
    baseline[is_rare] = model.values([np.zeros(1)], np.zeros(1, bool))
    unigram_deltas = np.zeros(len(counts), np.int64)
    unigram_deltas[is_rare] = np.rint(
        np.log10(1 + counts[is_rare] / model.pseudo_count) * UNIGRAM_STEPS
    )

    doc_starts = np.flatnonzero(row_deltas)
    n_known, unigram_delta, score_delta = (
        np.add.reduceat(column, doc_starts, dtype=np.int64)
        for column in (is_rare, unigram_deltas, values[-1] - baseline)
    )
    parcels = pack_records(
        [row_deltas[doc_starts], n_known, unigram_delta, score_delta],
        np.searchsorted(doc_starts, starts),
    )
    return pa.record_batch(
        {"block": requests["block"], "trie": requests["trie"], "parcel": parcels}
    )


def _merge_partial_scores(parcels: pa.Table) -> pa.Table:
    """Add the adjustments from all tries to a block's baseline scores."""
    is_baseline = pc.less(parcels["trie"], 0)
    scores = pa.ipc.open_stream(
        parcels.filter(is_baseline)["parcel"][0].as_buffer()
    ).read_all()
    (row_deltas, n_known, unigram_delta, score_delta), starts = unpack_records(
        parcels.filter(pc.invert(is_baseline))["parcel"], 4
    )
    prefix_sums = np.cumsum(row_deltas)
    row_ids = (
        prefix_sums
        - np.repeat(
            (prefix_sums - row_deltas)[starts], np.diff(starts, append=len(prefix_sums))
        )
        - 1
    )
    for name, deltas, scale in (
        ("n_known", n_known, 1),
        ("unigram_score", unigram_delta, UNIGRAM_STEPS),
        ("score", score_delta, VALUE_STEPS),
    ):
        total = (
            scores[name].to_numpy() + np.bincount(row_ids, deltas, len(scores)) / scale
        )
        scores = scores.set_column(
            scores.schema.get_field_index(name),
            name,
            pa.array(total).cast(scores[name].type),
        )
    return scores
