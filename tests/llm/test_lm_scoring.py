import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.elias_fano import EliasFano
from quayside.llm.lm_scoring import VALUE_STEPS, score_texts, train_ngram_model
from quayside.llm.parcels import pack_records, unpack_records
from quayside.llm.queries import ngram_scores
from tests.llm.support import (
    random_words,
    create_texts_df,
    with_conflicting_columns,
    tokenize_words,
)

END = None
any_magnitude_ints = st.integers(0, 62).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)


class ReferenceModel:
    """Reference n-gram model backed by count dictionaries, without tries, sharding or quantisation."""

    def __init__(self, texts, weights):
        self.weights = weights
        ngrams = [
            ngram[offset:]
            for text in texts
            for ngram in self.trigrams(text)
            for offset in range(3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def trigrams(text):
        tokens = [END, END, *tokenize_words(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, word):
        return (self.counts[word,] + 0.1) / (
            self.contexts[()] + 0.1 * (len(self.words) + 1)
        )

    def probability(self, trigram):
        higher_orders = list(zip((trigram[1:], trigram), self.weights))
        numerator = self.unigram(trigram[2]) + sum(
            self.counts[ngram] / weight for ngram, weight in higher_orders
        )
        return numerator / (
            1
            + sum(self.contexts[ngram[:-1]] / weight for ngram, weight in higher_orders)
        )

    def assert_scores(self, text, n_tokens, n_known, unigram_score, score):
        trigrams = self.trigrams(text)
        assert (n_tokens, n_known) == (
            len(trigrams),
            sum(self.counts[ngram[2:]] > 0 for ngram in trigrams),
        )
        assert unigram_score == pytest.approx(
            sum(math.log10(self.unigram(word)) for *_, word in trigrams), rel=1e-9
        )
        exact_score = sum(math.log10(self.probability(trigram)) for trigram in trigrams)
        assert score == pytest.approx(exact_score, abs=n_tokens / (2 * VALUE_STEPS))


def random_texts(seed, n_texts):
    rng = random.Random(seed)
    words = random_words(random.Random(0), 900, "abcÉD")
    weights = [1 / rank for rank in range(1, 901)]
    return [
        rng.choice(" \n\t").join(rng.choices(words, weights, k=rng.randint(0, 30)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("weights", [(5.0,), (20.0, 3.0)])
def test_scores_match_reference_model(spark, any_scale, weights):
    train_texts = [*random_texts(1, 400), None, " "]
    texts = train_texts[:50] + random_texts(2, 50) + ["never seen words"]
    model = train_ngram_model(
        create_texts_df(spark, list(enumerate(train_texts))), weights
    )
    scores = score_texts(create_texts_df(spark, list(enumerate(texts))), model)
    reference = ReferenceModel(train_texts, weights)
    for text, (_, *metrics) in zip(texts, sorted(scores.collect()), strict=True):
        reference.assert_scores(text, *metrics)


def test_reference_probabilities_sum_to_one_in_any_context():
    texts = random_texts(1, 100)
    reference = ReferenceModel(texts, (20.0, 3.0))
    for *context, _ in [*reference.trigrams(texts[1]), ("new", "words", END)]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_ngram_scores_beat_unigram_baseline_on_held_out_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{tables_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], (3_000, 500)
    )
    rows = ngram_scores(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.contexts[()],
        )
        reference.assert_scores(
            texts[row.doc_id], row.n_tokens, row.n_known, row.base_score, row.score
        )
    assert sum(row.score > row.base_score for row in rows if row.held_out) >= 0.9 * len(
        held_out
    )


def test_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "b a"),
        (3, "b a"),
        (4, "a b c " * 100_000),
    ]
    docs = with_conflicting_columns(create_texts_df(spark, rows))
    reference = ReferenceModel([text for _, text in rows], (3_000, 500))
    scores = score_texts(docs, train_ngram_model(docs)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, *metrics in scores:
        reference.assert_scores(dict(rows)[doc_id], *metrics)


def test_empty_input(spark):
    model = train_ngram_model(create_texts_df(spark, []))
    assert score_texts(create_texts_df(spark, []), model).collect() == []
    assert score_texts(create_texts_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


@settings(deadline=None, database=None)
@given(st.sets(any_magnitude_ints), st.lists(any_magnitude_ints))
def test_elias_fano_round_trip_and_lookup(values, probes):
    values = sorted(values)
    sequence = EliasFano(
        np.frombuffer(EliasFano.encode(np.array(values, np.int64)), np.uint8)
    )
    assert sequence.take(np.arange(len(values))).tolist() == values
    indices = sequence.find(np.array(values + probes, np.int64), 0, len(values))
    assert indices.tolist() == [
        values.index(value) if value in values else -1 for value in values + probes
    ]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(1, 512, 10_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 8 + 2.1


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(any_magnitude_ints, any_magnitude_ints), min_size=1))
def test_pack_and_unpack_records_round_trip(records):
    columns = list(np.array(records, np.int64).T)
    starts = np.arange(0, len(records), 3)
    unpacked, unpacked_starts = unpack_records(pack_records(columns, starts), 2)
    assert np.array_equal(unpacked, columns) and np.array_equal(unpacked_starts, starts)
