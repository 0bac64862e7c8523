import itertools
import random

import pytest

from quayside.llm.deobfuscation import Deobfuscator
from quayside.llm.queries import toxicity_scores
from quayside.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_texts_df,
    with_conflicting_columns,
)

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "worthless"]
NEUTRAL_WORDS = "the a you are is this good book little ship will sail at noon with all its cargo to our port".split()
OBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "you are $tup!d!!": "you are stupid",
    "the l o s e r will sail": "the loser will sail",
    "w.o.r.t.h.l.e.s.s cargo": "worthless cargo",
    "a goooood LOOOOSER": "a good loser",
    "you idiiot, too little good carggo": "you idiot too little good cargo",
    "this is a 5 7 u p 1 d book": "this is a stupid book",
    "st*pid id-iot": "stupid idiot",
    "w0rth1e$$ 1itt1e ship": "worthless little ship",
    "ｉｄｉ\N{ZERO WIDTH SPACE}ｏｔ": "idiot",
}


def create_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [(None, 1), ("", 0), ("idiot", None), ("idiot", 7)]
    for idx in range(600):
        words = rng.choices(NEUTRAL_WORDS, k=rng.randint(5, 40)) + rng.choices(
            INSULTS, k=int(idx % 5 == 0)
        )
        rows.append((" ".join(rng.sample(words, len(words))), int(idx % 5 == 0)))
    examples = create_examples_df(spark, rows)
    return train_toxicity_model(examples, examples)


def test_restores_and_detects_obfuscated_insults(spark, model):
    scored = score_toxicity(
        create_texts_df(spark, list(enumerate(OBFUSCATION_CASES))),
        model,
        with_restored=True,
    ).collect()
    assert {row.text: row.restored_text for row in scored} == OBFUSCATION_CASES
    assert all(row.score > 0.5 and row.cues for row in scored)


def test_clean_text_with_digits_and_symbols_is_not_flagged(spark, model):
    texts = [
        "The ship will sail at 12.30!",
        "g00d b00k, $5",
        "a b c d",
        "all@port.example",
        "worth it " * 9,
    ]
    assert all(
        row.score < 0.1
        for row in score_toxicity(
            create_texts_df(spark, list(enumerate(texts))), model
        ).collect()
    )


@pytest.mark.parametrize("span", ["s41l", "g0oo*d", "a.t5", "x1|1"])
def test_viterbi_finds_minimum_cost_path(model, span):
    deobfuscator = Deobfuscator(model.ngram_counts)
    paths = [(0.0, " ", "")]
    for column in deobfuscator.lattice(span):
        paths = [
            (cost + channel_cost + step_cost, next_state, decoded + emitted)
            for (cost, state, decoded), (candidate, channel_cost) in itertools.product(
                paths, column
            )
            for next_state, step_cost, emitted in deobfuscator.steps(state, candidate)
        ]
    assert deobfuscator.decode(span) == min(paths)[2].strip()


def test_held_out_precision_and_recall_on_sample_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, tables_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    n_true_positives = sum(row.predicted & row.toxic for row in rows)
    assert n_true_positives >= 0.85 * sum(row.toxic for row in rows) > 0
    assert n_true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_learns_every_insult_in_large_vocabulary(spark):
    # The insults are synthetic strings of random letters.
    rng = random.Random(12)
    insults = ["".join(rng.sample("bcdfghjkmnpqrvwxz", 9)) for _ in range(600)]
    clean = [" ".join(rng.choices(NEUTRAL_WORDS, k=6)) for _ in range(20_000)]
    toxic = [
        f"{insult} {word}"
        for insult in insults
        for word in rng.sample(NEUTRAL_WORDS, 14)
    ]
    examples = create_examples_df(
        spark, [(text, 0) for text in clean] + [(text, 1) for text in toxic]
    )
    trained_model = train_toxicity_model(examples, examples, sample_size=30_000)
    texts = [f"the {word} will sail" for word in insults + NEUTRAL_WORDS]
    scored = score_toxicity(
        create_texts_df(spark, list(enumerate(texts))), trained_model
    ).collect()
    assert [row.text for row in scored if row.score > 0.5] == texts[: len(insults)]


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (None, ""),
        (2, "idiot"),
        (2, "idiot"),
        (3, "good ship " * 150_000 + "l0ser"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(create_texts_df(spark, rows)), model
    ).collect()
    assert_conflicting_columns_preserved(scored)
    assert [round(row.score) for row in scored] == [0, 0, 1, 1, 1]


def test_empty_input(spark, model):
    assert score_toxicity(create_texts_df(spark, []), model).collect() == []
    untrained_model = train_toxicity_model(
        create_examples_df(spark, []), create_examples_df(spark, [])
    )
    assert (
        0
        < score_toxicity(create_texts_df(spark, [(1, "1d10t")]), untrained_model)
        .first()
        .score
        < 0.5
    )
