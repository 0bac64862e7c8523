"""Toxicity scoring for possibly obfuscated text: deobfuscate it, then apply logistic regression to lexical cues.

A cue is a whole word, written " word ", or a word prefix, written " pre". The model selects cues from labelled
examples. Each feature measures how far a cue's count in a text exceeds the count expected in clean text.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import BoundedCache, blocks, iter_texts, iter_text_slices
from quayside.llm.corpus import (
    lowercase_words,
    shingle_hashes,
    with_struct_fields,
    word_count,
)
from quayside.llm.deobfuscation import Deobfuscator, count_character_ngrams
from quayside.workspace import staged

STEM_LENGTHS = range(4, 9)
MIN_TOXIC_USES = 2
# Log-likelihood gain needed to select a cue: TELLING_GAIN on its own, or MIN_GAIN given the cues already selected.
TELLING_GAIN, MIN_GAIN = 14.0, 5.0
WEIGHT_DECAY = 0.01
NEWTON_STEPS = 20
MAX_STEP = 2.0
BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class ToxicityModel:
    """Character `ngram_counts`, and a logistic model with each cue's weight and per-word rate in clean text."""

    ngram_counts: np.ndarray
    cues: list[str]
    clean_rates: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    row: np.ndarray
    column: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def with_columns(self, columns: np.ndarray) -> "SparseMatrix":
        index_map = np.full(self.n_columns, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        mask = index_map[self.column] >= 0
        return SparseMatrix(
            self.row[mask],
            index_map[self.column[mask]],
            self.values[mask],
            self.n_rows,
            len(columns),
        )

    def distinct_columns(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct column."""
        ends = np.bincount(self.column, minlength=self.n_columns).cumsum()
        first_indices = {}
        for index, entries in enumerate(
            np.split(np.argsort(self.column, kind="stable"), ends)[:-1]
        ):
            first_indices.setdefault(
                (self.row[entries].tobytes(), self.values[entries].tobytes()), index
            )
        return np.array(list(first_indices.values()), int)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * weights[self.column], self.n_rows)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.column, self.values * row_weights[self.row], self.n_columns
        )

    def gram(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix, densifying only one block of rows at a time."""
        products = np.zeros((self.n_columns, self.n_columns))
        for start in range(0, self.n_rows, BLOCK_ROWS):
            entries = slice(*np.searchsorted(self.row, [start, start + BLOCK_ROWS]))
            row = self.row[entries]
            block = np.zeros((BLOCK_ROWS, self.n_columns))
            block[row - start, self.column[entries]] = self.values[entries] * np.sqrt(
                row_weights[row]
            )
            products += block.T @ block
        return products


def train_toxicity_model(
    corpus: DataFrame,
    examples: DataFrame,
    sample_size: int = 20_000,
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Count character n-grams over all of `corpus`, and fit the cue weights on `examples` labelled 1 or 0.

    Training uses a hash-based sample of up to about `sample_size` examples, with near-duplicates removed.
    Every cue that is significantly more frequent in toxic examples is a candidate, with no cap on their number.
    Examples with any other label, or null, are ignored. Without toxic examples, every text scores below 0.5.
    """
    ngram_counts = count_character_ngrams(corpus.select(text))
    labelled_df = examples.select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    )
    sample_df = staged(
        _sample_and_deobfuscate(
            labelled_df.filter("label IN (0, 1)"), ngram_counts, sample_size
        )
    )
    cues = _candidate_cues(sample_df)
    labels, n_words, counts = _count_cue_occurrences(sample_df, cues)

    clean_rates = counts.column_sums(labels == 0) / max(n_words[labels == 0].sum(), 1)
    features = replace(
        counts,
        values=_excess_log_counts(
            counts.values, n_words[counts.row] * clean_rates[counts.column]
        ),
    )
    selected, weights, bias = _select_and_fit(features, labels)
    return ToxicityModel(
        ngram_counts,
        [cues[index] for index in selected],
        clean_rates[selected],
        weights,
        bias,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    with_restored: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add `score` (the probability that the whole text is toxic), the matched `cues`, and optionally `restored_text`.

    A null or empty text has no cues and gets the model's base rate. Each row is scored independently from its
    text, without a shuffle, so ids and duplicates don't affect the result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    fields = {
        "score": pa.float64(),
        "cues": pa.list_(pa.string()),
        "restored_text": pa.string(),
    }

    @F.arrow_udf("struct<score: double, cues: array<string>, restored_text: string>")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(**broadcast_model.value)
        deobfuscator = Deobfuscator(local_model.ngram_counts)
        counter = CueCounter(local_model.cues)

        def score_text(raw_text: str) -> tuple[float, list[str], str | None]:
            restored = deobfuscator.restore(raw_text)
            counts = counter.uses(restored)
            logit = (
                local_model.bias
                + _excess_log_counts(
                    counts, _count_words(restored) * local_model.clean_rates
                )
                @ local_model.weights
            )
            matched_cues = [
                local_model.cues[index].strip() for index in np.flatnonzero(counts)
            ]
            return (
                float(_sigmoid(logit)),
                matched_cues,
                restored if with_restored else None,
            )

        for texts in batches:
            yield pa.array(list(map(score_text, iter_texts(texts))), pa.struct(fields))

    return with_struct_fields(docs, score_udf(text), [*fields][: 2 + with_restored])


class CueCounter:
    def __init__(self, cues: Sequence[str]):
        self._n_cues = len(cues)
        self._automaton = ahocorasick.Automaton()
        for index, cue in enumerate(cues):
            self._automaton.add_word(cue, index)
        self._automaton.make_automaton()

    def uses(self, restored: str) -> np.ndarray:
        matches = (
            [index for _, index in self._automaton.iter(f" {restored} ")]
            if self._n_cues
            else []
        )
        return np.bincount(np.array(matches, int), minlength=self._n_cues).astype(
            np.int32
        )


def _sample_and_deobfuscate(
    labelled_df: DataFrame, ngram_counts: np.ndarray, sample_size: int
) -> DataFrame:
    broadcast_counts = labelled_df.sparkSession.sparkContext.broadcast(ngram_counts)

    @F.arrow_udf("string")
    def deobfuscate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(broadcast_counts.value)
        for texts in batches:
            yield pa.array(
                list(map(deobfuscator.restore, iter_texts(texts))), pa.string()
            )

    stride = max(math.ceil(labelled_df.count() / sample_size), 1)
    # Deduplicate by MinHash, which near-duplicates usually share. Otherwise, every word of a repeated toxic
    # text would become a cue.
    min_hash = F.array_min(shingle_hashes("words", 5))
    return (
        labelled_df.filter(F.xxhash64("text") % stride == 0)
        .withColumn("words", lowercase_words("text"))
        .groupBy("label", min_hash)
        .agg(F.min("text").alias("text"))
        .select("label", deobfuscate_udf("text").alias("text"))
    )


def _candidate_cues(sample_df: DataFrame) -> list[str]:
    """Return the cues overrepresented in toxic examples, given those examples' share of all words, longest first.

    Uses a likelihood-ratio test on occurrence counts. `MIN_GAIN` sets the significance level to about 0.001.
    """

    def extract_cues(word: str) -> list[str]:
        return [
            f" {word} ",
            *(f" {word[:length]}" for length in STEM_LENGTHS if length <= len(word)),
        ]

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            cache, n_all, n_toxic, n_examples = (
                BoundedCache(extract_cues),
                Counter(),
                Counter(),
                Counter(),
            )
            for restored, label in zip(
                iter_texts(block["text"]), block["label"].to_pylist()
            ):
                counts = Counter(
                    cue
                    for part in iter_text_slices(restored)
                    for word in part.split()
                    for cue in cache[word]
                )
                n_all.update(counts)
                if label:
                    n_toxic.update(counts)
                    n_examples.update(counts.keys())
            arrays = [
                pa.array([counter[cue] for cue in n_all], pa.int64())
                for counter in (n_all, n_toxic, n_examples)
            ]
            yield pa.record_batch(
                [pa.array(list(n_all), pa.string()), *arrays],
                ["cue", "n", "n_toxic", "n_examples"],
            )

    def log_likelihood_term(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.log(count / (F.col("n") * share))).otherwise(
            0
        )

    def is_overrepresented(share: float) -> Column:
        n, n_toxic = F.col("n"), F.col("n_toxic")
        return (n_toxic > n * share) & (
            log_likelihood_term(n_toxic, share)
            + log_likelihood_term(n - n_toxic, 1 - share)
            >= MIN_GAIN
        )

    word_counts_df = sample_df.select("label", word_count("text").alias("n_words"))
    share_exprs = (
        f"(nvl(sum(label * {size}), 0) + 0.5D) / (nvl(sum({size}), 0) + 1)"
        for size in ("n_words", "1")
    )
    [[word_share, example_share]] = word_counts_df.selectExpr(*share_exprs).collect()
    # Long toxic texts can dominate the word count, which would mask a rare cue that occurs in no clean example.
    is_only_toxic = (F.col("n_toxic") == F.col("n")) & (
        -math.log(example_share) * F.col("n_examples") >= MIN_GAIN
    )
    significant_df = (
        sample_df.mapInArrow(
            count_candidates, "cue string, n bigint, n_toxic bigint, n_examples bigint"
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("n", "n_toxic", "n_examples")))
        .filter(
            (F.col("n_examples") >= MIN_TOXIC_USES)
            & (is_overrepresented(word_share) | is_only_toxic)
        )
    )
    return sorted(
        (row.cue for row in significant_df.select("cue").collect()),
        key=lambda cue: (-len(cue), cue),
    )


def _count_cue_occurrences(
    sample_df: DataFrame, cues: list[str]
) -> tuple[np.ndarray, np.ndarray, SparseMatrix]:
    """Return the sample's labels, word counts and cue count matrix, with one row per example."""
    fields = {
        "n_words": pa.int64(),
        "used": pa.list_(pa.int32()),
        "uses": pa.list_(pa.int32()),
    }

    @F.arrow_udf("struct<n_words: bigint, used: array<int>, uses: array<int>>")
    def count_cues_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = CueCounter(cues)

        def count_cues(restored: str) -> tuple[int, np.ndarray, np.ndarray]:
            counts = counter.uses(restored)
            indices = np.flatnonzero(counts).astype(np.int32)
            return _count_words(restored), indices, counts[indices]

        for texts in batches:
            yield pa.array(list(map(count_cues, iter_texts(texts))), pa.struct(fields))

    counts_df = with_struct_fields(sample_df, count_cues_udf("text")).select(
        "label", *fields, F.xxhash64("text").alias("draw")
    )
    table = counts_df.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    row = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.list_value_length(table["used"]).to_numpy(),
    )
    column, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("used", "uses")
    )
    count_matrix = SparseMatrix(row, column, values, len(table), len(cues))
    return table["label"].to_numpy(), table["n_words"].to_numpy(), count_matrix


def _select_and_fit(
    features: SparseMatrix, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit by forward selection: add individually strong features together, then weaker ones one at a time.

    Only the first of any duplicate columns is considered, and no weight is negative. Each weight is regularized
    towards its value at selection, so an insult that only co-occurs with others in training still suffices alone.
    """
    selected = np.zeros(0, int)
    weights = np.zeros(1)
    priors = np.zeros(features.n_columns)
    candidates = features.distinct_columns()
    while True:
        design = features.with_columns(selected)
        weights = _fit_logistic(design, labels, weights, np.append(0, priors[selected]))
        if not (is_positive := weights[1:] > 0).all():
            selected = selected[is_positive]
            weights = weights[np.append(True, is_positive)]
            continue
        gains, best_weights = _log_likelihood_gains(
            features.with_columns(candidates),
            labels,
            weights[0] + design.times(weights[1:]),
        )
        if gains.max(initial=0) < MIN_GAIN:
            return selected, weights[1:], float(weights[0])
        added = np.union1d(np.flatnonzero(gains >= TELLING_GAIN), gains.argmax())
        selected = np.append(selected, candidates[added])
        weights = np.append(weights, np.zeros(len(added)))
        priors[candidates[added]] = best_weights[added]
        candidates = np.delete(candidates, added)


def _log_likelihood_gains(
    features: SparseMatrix, labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's log-likelihood gain when added alone to `logits`, and the weight that achieves it."""
    row, column, values = (
        array[features.values > 0]
        for array in (features.row, features.column, features.values)
    )
    labels = labels[row]
    logits = logits[row]
    weights = np.zeros(features.n_columns)
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(logits + weights[column] * values)
        gradient = (
            np.bincount(column, (labels - probs) * values, len(weights))
            - WEIGHT_DECAY * weights
        )
        hessian_diag = (
            np.bincount(column, probs * (1 - probs) * values**2, len(weights))
            + WEIGHT_DECAY
        )
        weights = np.maximum(
            weights + np.clip(gradient / hessian_diag, -MAX_STEP, MAX_STEP), 0
        )
    loss_reduction = _log_loss(logits, labels) - _log_loss(
        logits + weights[column] * values, labels
    )
    return (
        np.bincount(column, loss_reduction, len(weights))
        - WEIGHT_DECAY * weights**2 / 2,
        weights,
    )


def _fit_logistic(
    design: SparseMatrix, labels: np.ndarray, weights: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps. The first weight is the bias.

    An extra clean example with no cues keeps the bias negative when the data has no such example.
    """
    design = replace(design, n_rows=design.n_rows + 1)
    labels = np.append(labels, 0)
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(weights[0] + design.times(weights[1:]))
        residuals = labels - probs
        variances = probs * (1 - probs)
        gradient = np.append(
            residuals.sum(), design.column_sums(residuals)
        ) - WEIGHT_DECAY * (weights - priors)
        cross_terms = design.column_sums(variances)[None]
        hessian = np.block(
            [[variances.sum(), cross_terms], [cross_terms.T, design.gram(variances)]]
        )
        step = np.linalg.solve(hessian + WEIGHT_DECAY * np.eye(len(weights)), gradient)
        weights = weights + step * MAX_STEP / max(np.abs(step).max(), MAX_STEP)
        if np.allclose(step, 0):
            break
    return weights


def _excess_log_counts(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.log1p(counts, dtype=np.float32) - np.log1p(expected, dtype=np.float32), 0
    )


def _count_words(restored: str) -> int:
    return restored.count(" ") + bool(restored)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - labels * logits
