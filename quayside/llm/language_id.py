"""Language identification with a nearest-centroid classifier that has several centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import iter_texts, sum_count_vectors, iter_text_slices
from quayside.llm.corpus import with_struct_fields
from quayside.operators.ordering import first_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
LONGEST_NGRAM = 3
CLUSTER_PASSES = 10
# Quantile of each language's length-normalised training scores. The rejection tolerance is half the lowest of these.
KMEANS_ITERATIONS = 0.01
# Clamp the tolerance: noisy examples lower that quantile, and small samples inflate it by overfitting their centroids.
MIN_TOLERANCE, MAX_TOLERANCE = 0.15, 1 / 3
# An odd number near 2^32 / the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalised `centroids` of TF-IDF vectors and their language labels.

    For a text with n letters in a centroid's language, the expected cosine similarity is 1 / sqrt(1 + `spread` / n).
    Texts in a known language rarely score below `tolerance` times that value.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    spreads: np.ndarray
    tolerance: float


def train_language_model(
    examples: DataFrame,
    n_centroids: int = 4,
    sample_size: int = 1_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on rows with a non-null `lang` and at least one letter. If there are none, the model has no languages.

    Document frequencies are computed over all those rows. Each language's centroids are fitted on a hash-based sample
    of at most `sample_size` distinct texts. The model is broadcast, so more than 256 languages raise a ValueError.
    """
    labelled = examples.select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    ).dropna()
    lang_counts = (
        labelled.groupBy("lang")
        .agg(F.count("*"), F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages.")
    counter = NgramCounter()
    doc_freqs = sum_count_vectors(
        labelled.select("text"), counter.document_frequencies, N_FEATURES
    )
    idf = (
        np.log((1 + sum(n_rows for _, n_rows, _ in lang_counts)) / (1 + doc_freqs)) + 1
    ).astype(np.float32)

    @F.arrow_udf(
        "struct<features: array<int>, weights: array<float>, n_letters: bigint>"
    )
    def vectorize(texts: pa.Array) -> pa.Array:
        fields = {
            "features": pa.list_(pa.int32()),
            "weights": pa.list_(pa.float32()),
            "n_letters": pa.int64(),
        }
        return pa.array(
            [counter.tf_idf(doc_text, idf) for doc_text in iter_texts(texts)],
            pa.struct(fields),
        )

    schema = "lang string, centroid array<float>, spread double, low_ratio double"
    fitted = (
        _sample_vectors(
            labelled,
            {label: n_texts for label, _, n_texts in lang_counts},
            sample_size,
            vectorize("text"),
        )
        .groupBy("lang")
        .applyInArrow(lambda sample: _fit_centroids(sample, n_centroids), schema)
        .toArrow()
        .sort_by("lang")
    )
    centroids = pc.list_flatten(fitted["centroid"]).to_numpy().reshape(-1, N_FEATURES)
    tolerance = float(
        np.clip(
            fitted["low_ratio"].to_numpy().min(initial=1) / 2,
            MIN_TOLERANCE,
            MAX_TOLERANCE,
        )
    )
    return LanguageModel(
        idf,
        centroids,
        fitted["lang"].to_pylist(),
        fitted["spread"].to_numpy(),
        tolerance,
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float | None = None,
    text: str = "text",
) -> DataFrame:
    """Add the fields returned by `predict_language` as the columns `lang_pred`, `score` and `rejected`."""
    return with_struct_fields(docs, predict_language(docs, model, tolerance, text))


def predict_language(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float | None = None,
    text: str = "text",
) -> Column:
    """Return a struct of the nearest centroid's language `lang_pred`, the cosine similarity `score`, and `rejected`.

    The whole text is scored. It is rejected as an unknown language if its score is below `tolerance` times the
    expected score for its length; `tolerance` defaults to the model's learned value. Ties go to the language that
    sorts first. A text that is null or has no letters is labelled "und", scores 0 and is rejected. A model with no
    languages labels every text "und" but rejects only those that are null or have no letters.
    Rows are classified independently, so ids and duplicates do not affect the result.
    """
    tolerance = model.tolerance if tolerance is None else tolerance
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    counter = NgramCounter()

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        centroids_by_feature = np.ascontiguousarray(local_model.centroids.T)

        def predict(doc_text: str) -> tuple[str, float, bool]:
            features, weights, n_letters = counter.tf_idf(doc_text, local_model.idf)
            if not n_letters or not local_model.languages:
                return UNDETERMINED, 0.0, not n_letters
            similarities = weights @ centroids_by_feature[features]
            nearest = similarities.argmax()
            expected_score = (1 + local_model.spreads[nearest] / n_letters) ** -0.5
            score = min(float(similarities[nearest]), 1.0)
            return (
                local_model.languages[nearest],
                score,
                bool(score < tolerance * expected_score),
            )

        for texts in batches:
            yield pa.array(list(map(predict, iter_texts(texts))), PREDICTION_TYPE)

    return predict_batches(text)


class NgramCounter:
    """Counts hashed character n-grams in the words of a text. A word is a lowercased run of letters."""

    def __init__(self) -> None:
        self._letters = np.zeros(0, np.uint32)

    def counts(self, text: str) -> tuple[np.ndarray, int]:
        """Return the feature count vector and the number of letters."""
        counts = np.zeros(N_FEATURES, np.int64)
        n_letters = 0
        for chunk in iter_text_slices(text):
            letters = self._letters_or_zero(f" {chunk} ")
            is_letter = letters != 0
            n_letters += np.count_nonzero(is_letter)
            hashes = letters * HASH_MULTIPLIER
            ngram_hashes = [hashes[is_letter]]
            in_word = is_letter[:-1] | is_letter[1:]
            for n in range(2, LONGEST_NGRAM + 1):
                hashes = (
                    (hashes ^ hashes >> 15)[:-1] + n + letters[n - 1 :]
                ) * HASH_MULTIPLIER
                ngram_hashes.append(hashes[in_word])
                in_word = in_word[:-1] & is_letter[n - 1 : -1]
            counts += np.bincount(
                np.concatenate(ngram_hashes) >> 32 - FEATURE_BITS, minlength=N_FEATURES
            )
        return counts, n_letters

    def document_frequencies(self, texts: pa.Array) -> np.ndarray:
        doc_freqs = np.zeros(N_FEATURES, np.int64)
        for text in iter_texts(texts):
            doc_freqs += self.counts(text)[0] > 0
        return doc_freqs

    def tf_idf(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the non-zero feature indices, their L2-normalised TF-IDF weights, and the number of letters."""
        counts, n_letters = self.counts(text)
        features = np.flatnonzero(counts > 0).astype(np.int32)
        weights = (1 + np.log(counts[features], dtype=np.float32)) * idf[features]
        return features, weights / (np.linalg.norm(weights) or 1), n_letters

    def _letters_or_zero(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if (max_code_point := int(code_points.max())) >= len(self._letters):
            new_chars = map(chr, range(len(self._letters), max_code_point + 1))
            lowercased = [
                ord(char.lower()[0]) if char.isalpha() else 0 for char in new_chars
            ]
            self._letters = np.append(self._letters, np.array(lowercased, np.uint32))
        return self._letters[code_points]


def _sample_vectors(
    labelled: DataFrame, n_texts: dict[str, int], sample_size: int, vector: Column
) -> DataFrame:
    """Return vectors for each language's lowest-hash texts. Only about twice the sample is vectorized and shuffled."""
    fractions = F.create_map(
        *(
            F.lit(item)
            for label, n in n_texts.items()
            for item in (label, 2 * sample_size / n)
        )
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    candidates = labelled.filter(
        text_hash / float(2**63) < fractions.cast("map<string, double>")[F.col("lang")]
    )
    vectors = candidates.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", text_hash.alias("draw"), vector.alias("vector")
    )
    sample = first_rows(
        vectors.dropDuplicates(["lang", "draw"]),
        ["draw"],
        sample_size,
        "place",
        by=["lang"],
    )
    return sample.select("lang", "place", "vector.*")


def _fit_centroids(sample: pa.Table, n_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, starting from a round-robin cluster assignment."""
    sample = sample.sort_by("place")
    row_ids = pc.list_parent_indices(sample["features"].combine_chunks()).to_numpy()
    features, weights = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "weights")
    )
    cluster_ids = np.arange(len(sample)) % n_centroids
    for _ in range(CLUSTER_PASSES):
        sums = np.bincount(
            cluster_ids[row_ids] * N_FEATURES + features,
            weights,
            n_centroids * N_FEATURES,
        )
        sums = sums.reshape(n_centroids, N_FEATURES)[np.unique(cluster_ids)]
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-30
        )
        scores = np.array(
            [
                np.bincount(row_ids, weights * centroid[features], len(sample))
                for centroid in centroids
            ]
        )
        cluster_ids = scores.argmax(axis=0)
    best_scores = scores.max(axis=0).clip(1e-3, 1)
    n_letters = sample["n_letters"].to_numpy()
    spread = np.median(n_letters * (best_scores**-2 - 1))
    low_ratio = np.quantile(
        best_scores * np.sqrt(1 + spread / n_letters.clip(1)), KMEANS_ITERATIONS
    )
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "centroid": list(centroids.astype(np.float32)),
            "spread": np.full(len(centroids), spread),
            "low_ratio": np.full(len(centroids), low_ratio),
        }
    )
