"""An Elias-Fano encoded n-gram trie (based on Pibiri and Venturini, SIGIR 2017) with zero-copy reads from a file.

Level d holds the paths of d words. Its pointers give the offset of each parent node's first child. A child's word
is stored relative to the last key of the previous context, so the keys of a level form a single increasing
sequence. Every node has an integer value, and first-level nodes also have a count.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.llm.batches import run_starts
from quayside.llm.elias_fano import EliasFano, PackedInts

# Words below SMALL_WORDS are used directly as ids. All others are hashes >= HASHED, which each trie maps to dense ids.
SMALL_WORDS = 1 << 20
HASHED = 1 << 62


class Level(NamedTuple):
    pointers: EliasFano
    keys: EliasFano
    values: PackedInts


def sort_paths(
    paths: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sort paths (one array per word position). Return the sort order, sorted word ids and distinct word hashes."""
    hashes = np.unique(
        np.concatenate([words[words >= HASHED] for words in paths]), return_counts=True
    )[0]
    encoded_paths = []
    for words in paths:
        word_ids, is_hashed = words.copy(), words >= HASHED
        word_ids[is_hashed] = SMALL_WORDS + np.searchsorted(hashes, words[is_hashed])
        encoded_paths.append(word_ids.astype(np.int32))
    vocab_size = SMALL_WORDS + len(hashes)
    if vocab_size ** len(paths) < 2**63:
        order = np.argsort(
            np.ravel_multi_index(encoded_paths, [vocab_size] * len(paths))
        )
    else:
        order = np.lexsort(encoded_paths[::-1])
    return order, [word_ids[order] for word_ids in encoded_paths], hashes


def node_starts(paths: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return, for each level, the index of the first sorted path through each node."""
    return [run_starts(*paths[: depth + 1]) for depth in range(len(paths))]


def encode_trie(
    paths: Sequence[np.ndarray],
    hashes: np.ndarray,
    counts: np.ndarray,
    values: Sequence[np.ndarray],
) -> bytes:
    """Serialize the output of `sort_paths` as a trie file, with per-level `values` and first-level `counts`."""
    parts = [
        EliasFano.encode(hashes - HASHED),
        EliasFano.encode(np.append(0, np.cumsum(counts))),
    ]
    parent_starts = np.zeros(1, int)
    for words, starts, level_values in zip(paths, node_starts(paths), values):
        pointers = np.append(np.searchsorted(starts, parent_starts), len(starts))
        deltas = words[starts].astype(np.int64) + 1
        last_deltas = deltas[pointers[1:] - 1]
        keys = (
            np.repeat(np.cumsum(last_deltas) - last_deltas, np.diff(pointers)) + deltas
        )
        parts += [
            EliasFano.encode(pointers),
            EliasFano.encode(np.append(0, keys)),
            PackedInts.encode(level_values),
        ]
        parent_starts = starts
    table = pa.table({"part": pa.array(parts, pa.large_binary())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class NgramTrie:
    """Reader for an encoded trie. Levels are accessed without copying when the file is memory-mapped."""

    def __init__(self, file: pa.NativeFile):
        parts = [
            np.frombuffer(part.as_buffer(), np.uint8)
            for part in pa.ipc.open_file(file).read_all()["part"]
        ]
        self._hashes, self._running_counts = map(EliasFano, parts[:2])
        self._levels = [
            Level(EliasFano(pointers), EliasFano(keys), PackedInts(values))
            for pointers, keys, values in zip(parts[2::3], parts[3::3], parts[4::3])
        ]

    def follow(self, paths: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's first-level count and, per level, its longest matching prefix's value (0 if no match)."""
        counts = np.zeros(len(paths[0]), np.int64)
        values = np.zeros((len(paths), len(paths[0])), np.int32)
        active = np.arange(len(paths[0]))
        nodes = np.zeros(1, int)
        for depth, (level, words) in enumerate(zip(self._levels, paths)):
            start = level.pointers.take(nodes)
            stop = level.pointers.take(nodes + 1)
            targets = level.keys.take(start) + self._numbers(words[active]) + 1
            nodes = level.keys.find(targets, start + 1, stop + 1) - 1
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            values[depth] = values[depth - 1]
            values[depth][active] = level.values.take(nodes)
            if depth == 0:
                counts[active] = self._running_counts.take(
                    nodes + 1
                ) - self._running_counts.take(nodes)
        return counts, values

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        """Replace hashes in place with this trie's word ids. Unknown hashes become -1, which matches no key."""
        is_hashed = words >= HASHED
        indices = self._hashes.find(words[is_hashed] - HASHED, 0, len(self._hashes))
        words[is_hashed] = np.where(indices < 0, -1, SMALL_WORDS + indices)
        return words
