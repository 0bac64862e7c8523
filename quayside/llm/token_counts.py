"""Count byte-level BPE tokens without materializing the token sequence."""

import json
import os
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import BoundedCache, iter_texts, iter_text_slices

# The pre-tokenization regex used by byte-level tokenizers. Merges never cross piece boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to code points from 256 up.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

MergeRanks = Mapping[tuple[str, str], int]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add `n_tokens`, the token count of each full text under the byte-level BPE in a `tokenizers` JSON file.

    The file is read on the driver. No BOS or EOS token is counted, and each occurrence of an added token counts
    as one. Null and empty texts have 0 tokens. Rows are processed independently, without a shuffle, so ids and
    duplicates have no effect.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*tokenizer.value)
        for texts in batches:
            yield pa.array(
                [counter.count(doc_text) for doc_text in iter_texts(texts)], pa.int64()
            )

    return docs.withColumn("n_tokens", count_tokens_udf(text))


def read_tokenizer(path: str) -> tuple[MergeRanks, list[str]]:
    """Load the merge ranks, with symbols encoded as one character per byte, and the added token strings."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every executor.")
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    byte_map = dict(
        enumerate(
            (byte for byte in range(256) if byte not in PRINTABLE_BYTES), start=256
        )
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        (left.translate(byte_map), right.translate(byte_map)): rank
        for rank, (left, right) in enumerate(pairs)
    }
    return ranks, [token["content"] for token in added_tokens]


class TokenCounter:
    def __init__(self, ranks: MergeRanks, added_tokens: list[str]):
        self._pieces = regex.compile(PRETOKENIZE_PATTERN).findall
        self._added = regex.compile(
            "|".join(map(regex.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._counts = BoundedCache(
            lambda piece: count_bpe_tokens(piece.encode().decode("latin-1"), ranks)
        )

    def count(self, text: str) -> int:
        segments = self._added.split(text)
        chunks = (chunk for segment in segments for chunk in iter_text_slices(segment))
        return (
            len(segments)
            - 1
            + sum(
                sum(map(self._counts.__getitem__, self._pieces(chunk)))
                for chunk in chunks
            )
        )


def count_bpe_tokens(piece: str, ranks: MergeRanks) -> int:
    """Return the number of tokens in `piece` after applying BPE merges, in O(n log n).

    The symbols form a doubly linked list, and a min-heap orders adjacent pairs by rank, leftmost first. An entry
    becomes stale when one of its symbols is merged into another pair, which is detected by a rank mismatch.
    """
    length = len(piece)
    # The trailing None is a sentinel that never merges. It marks both the end and, at index -1, the start.
    symbols = [*piece, None]
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    get_rank = ranks.get
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, zip(piece, piece[1:])))
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, pos = heappop(heap)
        right = next_pos[pos]
        if get_rank((symbols[pos], symbols[right])) != rank:
            continue
        merged = symbols[pos] = symbols[pos] + symbols[right]
        symbols[right] = None
        length -= 1
        right = next_pos[pos] = next_pos[right]
        prev_pos[right] = pos
        if (rank := get_rank((symbols[prev_pos[pos]], merged))) is not None:
            heappush(heap, (rank, prev_pos[pos]))
        if (rank := get_rank((merged, symbols[right]))) is not None:
            heappush(heap, (rank, pos))
    return length
