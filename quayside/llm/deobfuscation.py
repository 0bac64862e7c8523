"""Deobfuscate leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

The channel model gives the candidate substitutions for each observed character and their costs. A character
language model scores each candidate text. Viterbi decoding finds the candidate with the lowest total cost. Costs
are negative log probabilities (natural logarithm).
"""

import math
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.batches import (
    BoundedCache,
    split_words,
    sum_count_vectors,
    iter_text_slices,
)

# Maps digits and symbols to the letters they commonly replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
LOOKALIKE_COST = 1.0
REPEAT_COST = 1.0
FILLER_COST = 0.5
STRAY_SYMBOL_COST = 5.0
# A doubled letter is suspicious if the single-letter form is at least this many times as frequent. Short words are
# exempt because they are usually intentional, even when comparatively rare: "too", "off", "butt".
ODD_DOUBLE_RATIO, ODD_DOUBLE_MIN_LETTERS = 20, 5

ORDER = 6
SLOT_BITS = 22
# Smoothing strength: the count at which a context has the same weight as its lower-order context.
PRIOR_WEIGHT = 5.0
ALPHABET_SIZE = 100
# An odd number near 2^64 / the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_SYMBOL = r"(?:[^\W_]|[!$+@|])"
_FILLERS = " ._*-"
# Matches three or more single symbols separated by fillers, or a run of symbols with optional inner punctuation.
_SPAN = re.compile(
    rf"{_SYMBOL}(?:[{_FILLERS}]{{1,3}}{_SYMBOL}(?![^\W_])){{2,}}|[\w!$+@|]+(?:[.*-]+[\w!$+@|]+)*"
)
_REPEATED = re.compile(r"(.)\1+")
_LETTER = re.compile(r"[^\W\d_]")
_INVISIBLE = re.compile(
    r"[\xad\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}\N{BYTE ORDER MARK}]"
)


def count_character_ngrams(texts: DataFrame) -> np.ndarray:
    """Count hashed character n-grams of the alphabetic words in a single-column DataFrame, for a `Deobfuscator`."""
    return sum_count_vectors(texts, _count_block_ngrams, 1 << SLOT_BITS)


class Deobfuscator:
    """Decodes a text into its most likely original words, lowercased and joined by single spaces."""

    def __init__(self, ngram_counts: np.ndarray):
        self._counts = ngram_counts
        self._n_characters = max(int(ngram_counts.sum()) // ORDER, 1)
        self._probabilities = BoundedCache(self._probability)
        self._costs = BoundedCache(lambda ngram: -math.log(self._probabilities[ngram]))
        self._readings = BoundedCache(self._reading)

    def restore(self, text: str) -> str:
        parts = (
            _INVISIBLE.sub("", unicodedata.normalize("NFKC", part)).lower()
            for part in iter_text_slices(text)
        )
        restored = (
            " ".join(filter(None, map(self._readings.__getitem__, _SPAN.findall(part))))
            for part in parts
        )
        return " ".join(filter(None, restored))

    def _reading(self, span: str) -> str:
        """Decode a span, leaving unobfuscated words unchanged and dropping spans that contain no letters."""
        span = span.rstrip("!")
        if span.isalpha() and not any(
            map(self._is_odd, _REPEATED.finditer(f" {span} "))
        ):
            return span
        return self.decode(span) if _LETTER.search(span) else ""

    def _is_odd(self, repeat: re.Match) -> bool:
        """Check whether a repeated letter may be obfuscation. The match must come from a single space-padded word."""
        word, (start, stop) = repeat.string, repeat.span()
        if stop - start > 2:
            return True
        if len(word.strip()) < ODD_DOUBLE_MIN_LETTERS:
            return False
        before = word[max(start - 2, 0) : start]
        after = word[stop : stop + 2]
        n_doubles, n_singles = (
            self._count(before + letters + after) for letters in repeat.group(0, 1)
        )
        return n_singles >= ODD_DOUBLE_RATIO * max(n_doubles, 1)

    def decode(self, span: str) -> str:
        """Run Viterbi decoding. Each state is the context for the next character and keeps its lowest-cost path."""
        paths: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
        for candidates in self.lattice(span):
            next_paths: dict[str, tuple[float, tuple | None]] = {}
            for state, (cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    for next_state, step_cost, emitted in self.steps(state, candidate):
                        total_cost = cost + channel_cost + step_cost
                        if (
                            next_state not in next_paths
                            or total_cost < next_paths[next_state][0]
                        ):
                            next_paths[next_state] = (total_cost, (emitted, path))
            paths = next_paths
        reversed_chars, path = [], paths[" "][1]
        while path:
            emitted, path = path
            reversed_chars.append(emitted)
        return "".join(reversed(reversed_chars)).strip()

    @staticmethod
    def lattice(span: str) -> list[list[tuple[str, float]]]:
        """Return the candidate substitutions and costs for each character, followed by an end-of-word marker."""
        return [*map(_candidate_substitutions, span), [(" ", 0.0)]]

    def steps(self, state: str, char: str) -> list[tuple[str, float, str]]:
        """Return the transitions from `state` on `char` as (next state, cost, emitted text) tuples."""
        if not char or char == state == " ":
            return [(state, 0.0, "")]
        transition = (
            " " if char == " " else (state + char)[1 - ORDER :],
            self._costs[state + char],
            char,
        )
        return (
            [transition, (state, REPEAT_COST, "")]
            if char == state[-1]
            else [transition]
        )

    def _probability(self, ngram: str) -> float:
        """Return P(last character | preceding characters), using the lower-order estimate as a Dirichlet prior."""
        if len(ngram) == 1:
            return min(
                (self._count(ngram) + 1) / (self._n_characters + ALPHABET_SIZE), 1.0
            )
        context_count = self._count(ngram[:-1])
        prior = PRIOR_WEIGHT * self._probabilities[ngram[1:]]
        return (min(self._count(ngram), context_count) + prior) / (
            context_count + PRIOR_WEIGHT
        )

    def _count(self, ngram: str) -> int:
        ngram_hash = 0
        for char in ngram:
            ngram_hash = (ngram_hash + ord(char)) * HASH_MULTIPLIER % 2**64
        return int(self._counts[ngram_hash >> 64 - SLOT_BITS])


def _candidate_substitutions(written: str) -> list[tuple[str, float]]:
    """Return one lattice column: a character's candidate substitutions (letter, word break or deletion) and costs."""
    lookalikes = [(letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(written, "")]
    if written in _FILLERS:
        return [("", FILLER_COST), (" ", 0.0), *lookalikes]
    return (
        [(written, 0.0)]
        if written.isalpha()
        else [*lookalikes, (" ", STRAY_SYMBOL_COST)]
    )


def _count_block_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character n-grams, processing each distinct space-padded word once and weighting by its frequency."""
    words = split_words(texts)
    vocabulary = pc.utf8_lower(pc.ascii_trim(words.distinct, "!\"'(),.:;?"))
    is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
    vocabulary = vocabulary.filter(is_alpha)
    chars = np.frombuffer(
        " ".join(["", *vocabulary.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    word_counts = np.bincount(words.codes, minlength=len(is_alpha))[is_alpha]
    weights = np.repeat(word_counts, pc.utf8_length(vocabulary).to_numpy() + 1)

    counts = np.zeros(1 << SLOT_BITS, np.int64)
    hashes = np.zeros(len(weights), np.uint64)
    starts = np.arange(len(weights))
    for offset in range(ORDER):
        last_chars = chars[starts + offset]
        hashes = (hashes + last_chars) * np.uint64(HASH_MULTIPLIER)
        np.add.at(
            counts,
            (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64),
            weights[starts],
        )
        if offset:
            within_word = last_chars != ord(" ")
            starts = starts[within_word]
            hashes = hashes[within_word]
    return counts
