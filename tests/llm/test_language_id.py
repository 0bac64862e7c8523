import random

import pytest

from quayside.llm.language_id import identify_language, train_language_model
from quayside.llm.queries import document_languages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_words,
    create_texts_df,
    with_conflicting_columns,
)

# Two synthetic languages. The first uses either of two alphabets, so a single centroid cannot represent it.
ALPHABETS = [("one", "aeklmn"), ("one", "αβγδεζ"), ("two", "oustrz")]


def text(seed, letters, n_words=40):
    return " ".join(random_words(random.Random(seed), n_words, letters))


def create_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (text(seed, letters), lang) for lang, letters in ALPHABETS for seed in range(60)
    ]
    rows += [
        (None, "one"),
        ("", "two"),
        ("123", "digits"),
        (text(0, "xyz"), None),
        rows[0],
    ]
    return train_language_model(create_examples_df(spark, rows), sample_size=25)


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    result = document_languages(spark, tables_dir).join(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id"
    )
    rows = result.filter("held_out").collect()
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in rows
    ) >= 0.99 * len(rows)


def test_identifies_each_trained_alphabet_and_rejects_unknown_alphabets(spark, model):
    texts = [text(99, letters) for _, letters in ALPHABETS] + [
        "KALEM",
        text(99, "абвгде"),
        text(99, "bcdfgh", 3_000),
    ]
    rows = identify_language(
        create_texts_df(spark, list(enumerate(texts))), model
    ).collect()
    assert set(model.languages) == {"one", "two"}
    assert [row.lang_pred for row in rows[:4]] == ["one", "one", "two", "one"]
    assert all(row.score > 0.8 for row in rows[:3])
    assert [row.rejected for row in rows] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("unknown", ["de", "es", "fr"])
def test_rejects_language_excluded_from_training(spark, data_dir, unknown):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    rows = identify_language(
        docs, train_language_model(docs.filter(docs.lang != unknown))
    ).collect()
    unknown_rejected = [row.rejected for row in rows if row.lang == unknown]
    assert sum(unknown_rejected) >= 0.9 * len(unknown_rejected) > 0
    assert not any(row.rejected for row in rows if row.lang != unknown)


def test_edge_case_rows(spark, model):
    long_text = f"{text(1, 'aeklmn', 1_000)} {text(2, 'oustrz', 250_000)}"
    rows = [
        (1, None),
        (None, ""),
        (2, "12 ... 3"),
        (3, "rust"),
        (3, "rust"),
        (4, long_text),
    ]
    result = identify_language(
        with_conflicting_columns(create_texts_df(spark, rows)), model
    ).collect()
    assert_conflicting_columns_preserved(result)
    assert [(row.lang_pred, row.rejected) for row in result] == [("und", True)] * 3 + [
        ("two", False)
    ] * 3
    assert [row.score for row in result[:3]] == [0, 0, 0]


def test_empty_input(spark, model):
    assert identify_language(create_texts_df(spark, []), model).collect() == []
    untrained_result = identify_language(
        create_texts_df(spark, [(1, "text"), (2, "7")]),
        train_language_model(create_examples_df(spark, [])),
    )
    assert [row[2:] for row in untrained_result.collect()] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
