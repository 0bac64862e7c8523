import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quayside.llm.batches import local_components
from quayside.llm.gray_index import GrayIndex, gray_rank
from quayside.llm.queries import near_duplicate_documents
from quayside.llm.simhash import block_masks
from quayside.llm.simhash_dedup import drop_near_duplicates, group_by_simhash
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    brute_force_components,
    random_words,
    majority_bits,
    create_texts_df,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows


def fingerprint(text):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    return majority_bits(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def brute_force_dedup(rows):
    ids, fingerprints = zip(
        *((doc_id, fingerprint(text)) for doc_id, text in sorted(rows))
    )
    roots = brute_force_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return [
        (doc_id, simhash, ids[root])
        for doc_id, simhash, root in zip(ids, fingerprints, roots)
    ]


def test_groups_match_brute_force(spark, any_scale):
    rng = random.Random(5)
    originals = [random_words(rng, rng.randint(3, 300)) for _ in range(10)] + [
        random_words(rng, 400)
    ] * 10
    rows = [
        (
            doc_id,
            " ".join(apply_random_edits(rng, rng.choice(originals), rng.randint(0, 2))),
        )
        for doc_id in range(150)
    ]
    grouped = group_by_simhash(create_texts_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped
    ]
    assert sorted(actual) == brute_force_dedup(rows)
    assert len({root for *_, root in actual}) < 0.7 * len(
        {simhash for _, simhash, _ in actual}
    )


def test_query_matches_brute_force_on_sample_documents(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    expected = brute_force_dedup(
        spark.read.parquet(f"{tables_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(near_duplicate_documents(spark, tables_dir).collect()) == [
        (doc_id, f"{simhash:016x}", root) for doc_id, simhash, root in expected
    ]


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(6), 100_000))
    rows = [
        (None, "A b"),
        (1, None),
        (2, " \t"),
        (3, "a\nB"),
        (3, "a\nB"),
        (3, "É"),
        (None, "é"),
        (7, long_text),
    ]
    docs = with_conflicting_columns(
        create_texts_df(spark, [*rows, (8, f"{long_text} more")])
    )
    grouped = group_by_simhash(docs).collect()
    deduplicated = drop_near_duplicates(docs).collect()
    assert_conflicting_columns_preserved(grouped + deduplicated)
    assert_same_rows(
        [(row.doc_id, row.component_id) for row in grouped],
        [
            (None, 3),
            (1, 1),
            (2, 1),
            (3, 3),
            (3, 3),
            (3, 3),
            (None, None),
            (7, 7),
            (8, 7),
        ],
    )
    assert all(row.fingerprint % 2**64 == fingerprint(row.text) for row in grouped)
    assert_same_rows(
        [row[:2] for row in deduplicated],
        [(1, None), (3, "a\nB"), (3, "É"), (None, "é"), (7, long_text)],
    )


def test_empty_input(spark):
    assert group_by_simhash(create_texts_df(spark, [])).collect() == []


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize("n_fingerprints", [1, 2, 5, 700])
def test_gray_index_components_match_brute_force(n_fingerprints):
    rng = random.Random(n_fingerprints)
    codes = sorted(
        {
            sum(1 << bit for bit in rng.sample(range(0, 64, 2), 6))
            for _ in range(n_fingerprints)
        }
    )
    leaves = np.array(codes, np.uint64)
    zeros = np.zeros(len(codes), int)
    src, dst = (
        np.searchsorted(leaves, endpoints)
        for endpoints in GrayIndex(leaves, zeros, zeros).spanning_links(4)
    )
    expected = brute_force_components(
        len(codes), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4
    )
    assert local_components(len(codes), src, dst).tolist() == expected


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**12])
def test_similar_fingerprints_match_on_a_block_mask_at_any_scale(n_fingerprints):
    rng = random.Random(7)
    masks = block_masks(4, n_fingerprints)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2_000)
    ]
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
