"""Helpers for tasks that work on Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 * 1024 * 1024
SLICE_CHARS = 1024 * 1024
CACHE_MAX_ENTRIES = 1_000_000
CACHE_MAX_KEY_CHARS = 64


class BoundedCache(dict):
    """Memoization cache for short string keys. It is cleared when full, as frequent keys are quickly cached again."""

    def __init__(self, function: Callable[[str], object]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> object:
        value = self.function(key)
        if len(self) >= CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= CACHE_MAX_KEY_CHARS:
            self[key] = value
        return value


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `lengths` is the word count per text; `codes` index into `distinct` in word order."""

    lengths: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return EncodedWords(
        pc.list_value_length(words).fill_null(0).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `max_bytes` of data in `column`."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        for start, stop in iter_run_bounds(end_offsets // max_bytes):
            yield batch.slice(start, stop - start)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal `keys`."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def iter_run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = run_starts(*keys).tolist()
    return zip(starts, [*starts[1:], len(keys[0])])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric `keys` so that no group spans two batches. Each group must fit in memory."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if (
            last_group_start
            or buffered
            and any(buffered[0][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily convert the texts to Python strings, replacing null with an empty string."""
    return (text.as_py() or "" for text in texts)


def iter_text_slices(text: str, n_chars: int = SLICE_CHARS) -> Iterator[str]:
    """Yield the full text in slices of about `n_chars`, splitting between a word and the following space."""
    start, stop = 0, n_chars
    while (stop := text.find(" ", stop + 1)) > 0:
        if not text[stop - 1].isspace():
            yield text[start:stop]
            start, stop = stop, stop + n_chars
    yield text[start:]


def sum_count_vectors(
    texts: DataFrame, count_fn: Callable[[pa.Array], np.ndarray], n_slots: int
) -> np.ndarray:
    """Apply `count_fn` to each block of a single-column text DataFrame and sum the vectors of `n_slots` counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for block in blocks(batches, "text"):
            counts += count_fn(block["text"])
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    partial_counts = texts.toDF("text").mapInArrow(
        count_partition, "slot bigint, n bigint"
    )
    sums = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_slots, np.int64)
    totals[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return totals


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges from `src` to `dst`."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
