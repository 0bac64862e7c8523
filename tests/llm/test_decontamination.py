import hashlib
import random
import re

from quayside.llm.decontamination import decontaminate, find_contamination
from quayside.llm.queries import benchmark_overlap
from quayside.settings import BROADCAST_MAX_BYTES, configured
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_texts_df,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, get_query_plan

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def create_items_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def build_ngram_index(items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text, WORD)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    return ngram_index


def brute_force_contamination(text, ngram_index):
    words = tokenize_words(text, WORD)
    hit_positions = set()
    item_ids = set()
    for ngram_size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                hit_positions.update(range(start, start + ngram_size))
                item_ids.update(matched_ids - {None})
    return len(words), sorted(hit_positions), sorted(item_ids)


def test_contamination_matches_brute_force(spark, any_scale):
    rng = random.Random(10)

    def random_text(n_words):
        return "".join(
            rng.choice("aAbcÉé7") + rng.choice([" ", "_", ",\n", "-"])
            for _ in range(n_words)
        )

    items = [
        (rng.randrange(12), random_text(n_words))
        for n_words in (0, 2, 3, 4, 4, 6, 9, 12)
    ] + [(None, random_text(3)), (1, None)]
    rows = [(doc_id, random_text(rng.randint(0, 40))) for doc_id in range(60)] + [
        (None, None),
        (3, random_text(30_000)),
    ]
    rows += rows[:5]
    actual = find_contamination(
        with_conflicting_columns(create_texts_df(spark, rows)),
        create_items_df(spark, items),
        4,
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, row.n_words, row.hit_words, row.item_ids) for row in actual],
        [
            (doc_id, *brute_force_contamination(text, build_ngram_index(items, 4)))
            for doc_id, text in rows
        ],
    )


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    ngram_index = build_ngram_index(
        spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect(), 10
    )
    expected = []
    for doc in spark.read.parquet(f"{tables_dir}/documents.parquet").collect():
        n_words, hit_positions, item_ids = brute_force_contamination(
            doc.text, ngram_index
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc.doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(benchmark_overlap(spark, tables_dir).collect(), expected)


def test_benchmark_overlap_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, data_dir
):
    with configured(
        spark, {BROADCAST_MAX_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput.*",
            get_query_plan(benchmark_overlap(spark, str(data_dir / "sf0.001"))),
        )
    assert shuffle_inputs and not any(
        re.search(r"\b(text|row)#", columns) for columns in shuffle_inputs
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs = create_texts_df(
        spark,
        [
            (1, " Q: What is two, plus TWO?\nNext."),
            (2, "two plus three"),
            (3, None),
            (4, ""),
        ],
    )
    benchmark = create_items_df(spark, [(1, "is two plus two")])
    assert sorted(decontaminate(docs, benchmark).collect()) == [
        (2, "two plus three"),
        (3, None),
        (4, ""),
    ]
    assert sorted(decontaminate(docs, benchmark, remove="spans").collect()) == [
        (1, " Q: What Next."),
        (2, "two plus three"),
        (3, None),
        (4, ""),
    ]


def test_handles_empty_inputs(spark):
    assert decontaminate(
        create_texts_df(spark, [(1, "a")]), create_items_df(spark, [])
    ).collect() == [(1, "a")]
    assert (
        find_contamination(
            create_texts_df(spark, []), create_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
