import random
from itertools import combinations

import regex

from quayside.llm import edit_similarity, line_dedup, pigeonhole
from quayside.llm.edit_similarity import similar_pairs
from quayside.llm.line_dedup import dedup_lines, normalised_text, normalised_words
from quayside.llm.minhash import assign_band_buckets
from quayside.llm.pigeonhole import assign_buckets, cluster_candidates
from quayside.llm.tiles import TILE_ROWS
from quayside.operators.lookup import Lookup
from quayside.settings import configured
from quayside.workspace import store_with_count, staged
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    brute_force_components,
    levenshtein,
    random_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, list_staging_dirs


def is_similar(a, b):
    return 5 * levenshtein(a, b) <= max(len(a), len(b))


def may_be_similar(a, b):
    """Prefilter on character 4-grams. An edit changes at most four of them, so every similar pair passes."""
    return 5 * sum(a[pos : pos + 4] not in b for pos in range(len(a) - 3)) <= 4 * max(
        len(a), len(b)
    )


def add_typos(rng, line, n_errors):
    """Return the line with random typos: characters deleted, inserted or replaced, and words joined or split."""
    for pos in rng.sample(range(len(line)), n_errors):
        line = (
            line[:pos]
            + rng.choice(["", " ", "é", "𐐨"])
            + line[pos + rng.randint(0, 1) :]
        )
    return " ".join(line.split())


def brute_force_dedup(texts):
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    words = [regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()) for _, line in lines]
    normalised = [" ".join(line_words) for line_words in words]

    def is_linked(a, b):
        return (
            normalised[a]
            and normalised[b]
            and may_be_similar(normalised[a], normalised[b])
            and is_similar(normalised[a], normalised[b])
        )

    component_ids = brute_force_components(len(lines), is_linked)
    deduplicated = [line for idx, line in enumerate(lines) if component_ids[idx] == idx]
    return [
        "\n".join(line for line_doc_id, line in deduplicated if line_doc_id == doc_id)
        for doc_id in range(len(texts))
    ]


def test_dedup_matches_brute_force(spark, any_scale):
    rng = random.Random(2)
    originals = [random_words(rng, rng.randint(3, 40)) for _ in range(8)] + [
        random_words(rng, 45)
    ] * 6
    variants = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randint(0, 2)))
        for _ in range(150)
    ]
    variants += [" ".join(rng.sample(originals[-1], 45)) for _ in range(3)]
    texts = ["\n".join(variants[start::40]) for start in range(40)]
    expected = brute_force_dedup(texts)
    assert len("\n".join(expected).split()) < 0.8 * len(" ".join(set(variants)).split())
    result = dedup_lines(create_texts_df(spark, list(enumerate(texts))))
    assert [row.text for row in result.orderBy("doc_id").collect()] == expected


def test_removes_near_duplicates_regardless_of_length_or_simhash_distance(spark):
    # The lines, word edits and typos are synthetic.
    rng, pairs = random.Random(6), []
    for n_words in (1, 2, 3, 5, 8, 14, 22, 40) * 20:
        words = random_words(rng, n_words)
        pairs.append(
            (
                " ".join(words),
                " ".join(apply_random_edits(rng, words, max(n_words // 4, 1))),
            )
        )
        line = mistyped = " ".join(random_words(rng, n_words))
        for pos in rng.sample(range(len(line)), len(line) // 25 + 1):
            mistyped = f"{mistyped[:pos]}é{mistyped[pos + 1 :]}"
        pairs.append((line, mistyped))
    pairs = [(a, b) for a, b in pairs if a != b and min(len(a), len(b)) > 3]
    similar_ids = {doc_id for doc_id, pair in enumerate(pairs) if is_similar(*pair)}
    result = dedup_lines(create_texts_df(spark, list(enumerate(map("\n".join, pairs)))))
    deduplicated = {
        row.doc_id: row.text for row in result.filter("n_removed > 0").collect()
    }
    assert deduplicated.items() <= {
        (doc_id, pairs[doc_id][0]) for doc_id in similar_ids
    }
    assert len(deduplicated) >= 0.98 * len(similar_ids) > 200


def test_removes_lines_with_different_numbers_only_within_edit_threshold(spark):
    text = "Copyright 2019 Harbour News\nCopyright 2021 Harbour News\nscore 1234\nscore 9876"
    [row] = dedup_lines(create_texts_df(spark, [(1, text)])).collect()
    assert row.text == text.replace("Copyright 2021 Harbour News\n", "")


def test_clusters_many_near_duplicates_with_few_checks_per_node(spark):
    rng = random.Random(5)
    n_nodes = 6_000
    n_checks = []
    noisy_bits = [1 << bit for bit in rng.sample(range(63), 12)]
    rows = [
        (node, sum(bit for bit in noisy_bits if rng.random() < 0.25), 1)
        for node in range(n_nodes)
    ]

    def accept_all(pairs):
        stored, n_pairs = store_with_count(pairs)
        n_checks.append(n_pairs)
        return stored

    members = assign_buckets(
        spark.createDataFrame(rows, "node bigint, fingerprint bigint, copies bigint"), 3
    )
    assert (
        cluster_candidates(members, 3, accept_all).filter("component = 0").count()
        == n_nodes - 1
    )
    assert sum(n_checks) <= 15 * n_nodes


def test_fingerprint_block_self_join_reuses_exchange(spark, monkeypatch):
    plans, original_measured = [], Lookup.measured

    def capture_plan(df, key):
        plans.append(get_query_plan(df))
        return original_measured(df, key)

    monkeypatch.setattr(Lookup, "measured", capture_plan)
    nodes = spark.createDataFrame(
        [(1, 0, 1), (2, 7, 1), (3, -1, 1)],
        "node bigint, fingerprint bigint, copies bigint",
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert {row.node for row in assign_buckets(nodes, 3).collect()} == {1, 2}
    assert "ReusedExchange" in plans[-1]


def test_rejected_pairs_are_not_rechecked(spark):
    checked_pairs = []

    def reject_all(pairs):
        checked_pairs.extend(sorted(pair) for pair in pairs.collect())
        return pairs.limit(0)

    members = spark.range(4).selectExpr(
        "id AS node", "0L AS fingerprint", "0L AS bucket", "1 AS copies", "1 AS weight"
    )
    assert cluster_candidates(members, 3, reject_all).collect() == []
    assert sorted(checked_pairs) == [[0, 1], [0, 2], [0, 3], [1, 2], [1, 3], [2, 3]]


def test_checks_each_pair_once_across_overlapping_buckets(spark, any_scale):
    rng, checked_pairs = random.Random(8), []
    buckets = [
        sorted(rng.sample(range(90), size)) for size in (2, 3, 5, 20, 30, 40, 80)
    ]

    def reject_all(pairs):
        checked_pairs.extend(tuple(sorted(pair)) for pair in pairs.collect())
        return pairs.limit(0)

    rows = [
        (node, 0, bucket, node % 7, node % 5)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    members = spark.createDataFrame(
        rows, "node bigint, fingerprint bigint, bucket bigint, copies int, weight int"
    )
    assert cluster_candidates(staged(members), 3, reject_all).collect() == []
    assert sorted(checked_pairs) == sorted(
        {pair for nodes in buckets for pair in combinations(nodes, 2)}
    )


def test_compares_lines_sharing_a_passage_without_staging_pairs(spark, monkeypatch):
    # The passage and the lines that contain it are synthetic.
    rng, staged_counts = random.Random(9), []
    passage = random_words(rng, 30)
    lines = [random_words(rng, 20) + passage for _ in range(300)]
    lines += [["also", *words] for words in lines[:10]]

    def stage_and_count(df):
        staged_df = staged(df)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(pigeonhole, "staged", stage_and_count)
    result = dedup_lines(create_texts_df(spark, list(enumerate(map(" ".join, lines)))))
    assert sorted(
        row.doc_id for row in result.filter("n_removed > 0").collect()
    ) == list(range(300, 310))
    assert max(staged_counts) <= 40 * len(lines)


def test_skewed_band_does_not_increase_lookup_join_rows(spark, monkeypatch):
    # The line and its numbered copies are synthetic.
    line = " ".join(random_words(random.Random(14), 30))
    original_join = Lookup.join
    n_joined = []
    texts = spark.createDataFrame(
        [(node, f"{line} {node}") for node in range(60)], "node bigint, text string"
    )

    def join_and_count(lookup, rows, how, spread_by):
        joined = original_join(lookup, rows, how, spread_by)
        n_joined[-1] += joined.count()
        return joined

    def collect_bucket_members(tile_rows):
        n_joined.append(0)
        with configured(spark, {TILE_ROWS.key: tile_rows}):
            return sorted(assign_band_buckets(texts.coalesce(1), 0.8).collect())

    monkeypatch.setattr(Lookup, "join", join_and_count)
    baseline = collect_bucket_members(1_024)
    skewed = collect_bucket_members(8)
    assert skewed == baseline and {row.node for row in skewed} == set(range(60))
    assert n_joined[1] == n_joined[0]


def test_unrelated_lines_in_same_language_rarely_become_candidates(spark, monkeypatch):
    # The language is synthetic: a few frequent words and a long tail of rare ones.
    rng, n_checks = random.Random(7), []
    frequent = ["the", "of", "and", "that", "with", "from", "which", "there"]
    lines = [
        [
            rng.choice(frequent) if rng.random() < 0.4 else rare
            for rare in random_words(rng, 60)
        ]
        for _ in range(6_000)
    ]
    lines += [apply_random_edits(rng, words, 5) for words in lines[:20]]

    def record_pair_count(pairs, min_similarity):
        n_checks.append(pairs.count())
        return similar_pairs(pairs, min_similarity)

    monkeypatch.setattr(line_dedup, "similar_pairs", record_pair_count)
    result = dedup_lines(create_texts_df(spark, list(enumerate(map(" ".join, lines)))))
    assert sorted(
        row.doc_id for row in result.filter("n_removed > 0").collect()
    ) == list(range(6_000, 6_020))
    assert sum(n_checks) <= 100


def test_cleans_up_band_tables_before_similarity_check_and_other_tables_after(
    spark, monkeypatch
):
    initial_dirs = list_staging_dirs(spark)
    staged_columns = set()

    def capture_staged_columns(pairs, min_similarity):
        for staging_dir in list_staging_dirs(spark) - initial_dirs:
            staged_columns.update(spark.read.parquet(staging_dir).columns)
        return similar_pairs(pairs, min_similarity)

    monkeypatch.setattr(line_dedup, "similar_pairs", capture_staged_columns)
    result = dedup_lines(
        create_texts_df(
            spark,
            [(1, "all rights reserved\nAll rights reserved.\nall right reserved")],
        )
    )
    assert "content" in staged_columns and not staged_columns & {"band0", "ring_id"}
    assert list_staging_dirs(spark) == initial_dirs
    assert [row.text for row in result.collect()] == ["all rights reserved"]


def test_edge_case_rows(spark):
    long_line = " ".join(random_words(random.Random(3), 60_000))
    rows = [
        (None, "Terms of use\nno id"),
        (1, "TERMS, of use!\r\n\n---\nfirst\nfirst"),
        (2, "terms of use"),
        (3, None),
        (4, ""),
        (5, "twice\n\n---\nFirst."),
        (5, "twice\n\n---\nFirst."),
        (6, long_line),
        (7, f"new {long_line[:200_000]}x{long_line[200_000:]} words\nend"),
    ]
    result = dedup_lines(
        with_conflicting_columns(create_texts_df(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(result)
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in result],
        [
            (None, "no id", 2, 1),
            (1, "TERMS, of use!\r\n\n---\nfirst", 5, 1),
            (2, "", 1, 1),
            (3, None, 0, 0),
            (4, "", 1, 0),
            (5, "twice\n\n---", 4, 1),
            (5, "twice\n\n---", 4, 1),
            (6, long_line, 1, 0),
            (7, "end", 2, 1),
        ],
    )


def test_empty_input(spark):
    assert dedup_lines(create_texts_df(spark, [])).collect() == []


def test_similar_pairs_fast_paths_do_not_change_results(spark):
    rng = random.Random(4)
    originals = [random_words(rng, rng.randint(6, 14), "abé") for _ in range(600)]
    pairs = [
        (idx, words, apply_random_edits(rng, words, rng.randint(0, 5)))
        for idx, words in enumerate(originals)
    ]
    pairs += [
        (600, ["abcde"], ["abcdx"]),
        (601, ["abcd"], ["abcx"]),
        (602, ["ab", "cd"], ["abcd"]),
    ]
    expected = [idx for idx, a, b in pairs if is_similar(" ".join(a), " ".join(b))]
    result = similar_pairs(
        spark.createDataFrame(pairs, "place int, a array<string>, b array<string>"), 0.8
    )
    assert 100 < len(expected) < 550
    assert sorted(idx for [idx] in result.collect()) == expected


def test_similar_pairs_is_exact_for_unrelated_words_around_shared_passage(spark):
    rng = random.Random(10)
    passage = random_words(rng, 12, "abcdeé𐐨")

    def generate_line():
        return (
            random_words(rng, rng.randint(0, 5), "abcdeé𐐨")
            + passage
            + random_words(rng, rng.randint(0, 1))
        )

    pairs = [(idx, generate_line(), generate_line()) for idx in range(500)]
    expected = [idx for idx, a, b in pairs if is_similar(" ".join(a), " ".join(b))]
    result = similar_pairs(
        spark.createDataFrame(pairs, "place int, a array<string>, b array<string>"), 0.8
    )
    assert 100 < len(expected) < 400
    assert sorted(idx for [idx] in result.collect()) == expected


def test_similar_pairs_is_exact_for_long_lines_that_differ_at_either_end(spark):
    rng, pairs = random.Random(11), []
    for idx in range(200):
        passage, n_before = random_words(rng, 22, "abcdeé𐐨"), rng.choice((0, 4, 8))
        a, b = (
            random_words(rng, n_before)
            + apply_random_edits(rng, passage, rng.randint(0, 1))
            + random_words(rng, n_after)
            for n_after in (rng.randint(2, 8) - n_before, rng.randint(2, 8) - n_before)
        )
        pairs.append((idx, a, b))
    expected = [idx for idx, a, b in pairs if is_similar(" ".join(a), " ".join(b))]
    result = similar_pairs(
        spark.createDataFrame(pairs, "place int, a array<string>, b array<string>"), 0.8
    )
    assert 30 < len(expected) < 170
    assert sorted(idx for [idx] in result.collect()) == expected


def test_rejects_pairs_sharing_a_passage_at_either_end_without_full_edit_matrix(
    spark, monkeypatch
):
    # The passage and the lines that contain it are synthetic.
    rng = random.Random(12)
    passage = random_words(rng, 50)
    lines = [random_words(rng, 1) + passage + random_words(rng, 50) for _ in range(12)]
    pairs = [
        (a[::step], b[::step]) for a, b in combinations(lines, 2) for step in (1, -1)
    ]
    monkeypatch.setattr(
        edit_similarity, "_BY_WHOLE_TABLE", "raise_error('The whole table was needed.')"
    )
    assert (
        similar_pairs(
            spark.createDataFrame(pairs, "a array<string>, b array<string>"), 0.8
        ).count()
        == 0
    )


def test_matches_long_lines_with_scattered_typos_without_full_edit_matrix(
    spark, monkeypatch
):
    rng = random.Random(15)
    lines = [" ".join(random_words(rng, n_words)) for n_words in (150, 400, 1_500) * 4]
    pairs = [
        (line.split(), add_typos(rng, line, len(line) // 14).split()) for line in lines
    ]
    monkeypatch.setattr(
        edit_similarity, "_BY_WHOLE_TABLE", "raise_error('The whole table was needed.')"
    )
    assert similar_pairs(
        spark.createDataFrame(pairs, "a array<string>, b array<string>"), 0.8
    ).count() == len(pairs)


def test_similar_pairs_is_exact_for_typos_near_threshold(spark):
    rng = random.Random(16)
    lines = [
        " ".join(random_words(rng, rng.randint(18, 30), letters))
        for letters in ("ab", "abcdeé𐐨") * 100
    ]
    pairs = [
        (line, add_typos(rng, line, int(len(line) * rng.uniform(0.1, 0.4))))
        for line in lines
    ]
    expected = [idx for idx, pair in enumerate(pairs) if is_similar(*pair)]
    rows = [(idx, a.split(), b.split()) for idx, (a, b) in enumerate(pairs)]
    result = similar_pairs(
        spark.createDataFrame(rows, "place int, a array<string>, b array<string>"), 0.8
    )
    assert 30 < len(expected) < 170
    assert sorted(idx for [idx] in result.collect()) == expected


def test_similarity_filter_is_pushed_into_join_condition(spark):
    left, right = (
        spark.createDataFrame([(1, ["word"])], f"bucket int, {side} array<string>")
        for side in "ab"
    )
    assert regex.search(
        "Join condition: .*levenshtein",
        get_query_plan(similar_pairs(left.join(right, "bucket"), 0.8)),
    )


def test_normalised_text_equals_normalised_words_joined_by_spaces(spark):
    rng = random.Random(13)
    rows = [
        ["".join(rng.choices("aZ7 \t\r-_$\u00a0\u0301İΣ𐐀😀語", k=rng.randint(0, 12)))]
        for _ in range(500)
    ]
    lines = spark.createDataFrame(rows, "line string")
    for text, words in lines.select(
        normalised_text(lines.line), normalised_words(lines.line)
    ).collect():
        assert text == " ".join(words)
