"""Synthetic corpora and pure-Python reference implementations of logic shared by several operators."""

import random
import re
import string

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "fact",
    "fields",
    "words",
    "hash",
    "node",
    "marker",
    "spread",
    "count",
    "a.b",
)


def create_texts_df(spark, rows, n_partitions=3):
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        n_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def random_words(rng: random.Random, n_words, letters=string.ascii_lowercase):
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def brute_force_components(n_nodes, has_edge):
    """Return the minimum node id in each node's connected component by checking all pairs. Node ids start at 0."""
    component_ids = list(range(n_nodes))
    for a in range(n_nodes):
        for b in range(a):
            if component_ids[a] != component_ids[b] and has_edge(a, b):
                low, high = sorted((component_ids[a], component_ids[b]))
                component_ids = [
                    low if root == high else root for root in component_ids
                ]
    return component_ids


def majority_bits(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
