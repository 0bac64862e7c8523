"""Near-duplicate document detection using SimHash over word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import (
    enrich_from_lookup,
    document_key,
    lowercase_words,
    shingle_hashes,
    unique_column_name,
)
from quayside.llm.gray_index import group_by_hamming_distance
from quayside.llm.simhash import simhash
from quayside.operators.lookup import Lookup
from quayside.workspace import staged


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the minimum id in its connected component.

    Text is split on ASCII whitespace, and A-Z is lowercased. Every `shingle_words` consecutive words form a shingle;
    a shorter text is a single shingle. Fingerprints within Hamming distance `max_bits` are linked.

    Null and blank texts have fingerprint 0, which is matched like any other. A row with a null or duplicate id is
    grouped by its own text; `component_id` is null only if no document in the group has an id.
    """
    return enrich_from_lookup(
        docs,
        document_key(doc_id, text),
        _group_documents(docs, shingle_words, max_bits, doc_id, text),
        lambda row: {
            "fingerprint": row["fingerprint"],
            "component_id": row["first"]["id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group: the one with the minimum id, nulls last.

    Ties between texts, and then between rows with the same id and text, are broken by hash.
    """
    key = document_key(doc_id, text)
    drop_flag = unique_column_name(docs, "marker")
    drop_keys = (
        _group_documents(docs, shingle_words, max_bits, doc_id, text)
        .filter("key != first")
        .select("key")
    )
    key_flags = docs.select(key.alias("key"), F.lit(False).alias("lost")).union(
        drop_keys.withColumn("lost", F.lit(True))
    )
    duplicate_keys = (
        key_flags.groupBy("key")
        .agg(F.bool_or("lost").alias("lost"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicate_keys = staged(duplicate_keys.drop("n"))
    flagged = enrich_from_lookup(
        docs, key, duplicate_keys, lambda row: {drop_flag: row["lost"]}
    )
    unique_docs = flagged.filter(F.isnull(drop_flag)).drop(drop_flag)
    if duplicate_keys.filter("NOT lost").isEmpty():
        return unique_docs
    tied_rows = (
        flagged.filter(~F.col(drop_flag))
        .drop(drop_flag)
        .select(key.alias("key"), F.struct("*").alias("row"))
    )
    deduplicated = tied_rows.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _group_documents(
    docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str, text: str
) -> DataFrame:
    """Map each document `key` to its `fingerprint` and its group's `first` key. Each fingerprint is indexed once."""
    fingerprints = staged(_compute_fingerprints(docs, shingle_words, doc_id, text))
    nodes = staged(fingerprints.groupBy("fingerprint").agg(F.min("key").alias("node")))
    canonical_keys = nodes.join(
        group_by_hamming_distance(nodes, max_bits), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("first"))
    return Lookup.measured(canonical_keys, "fingerprint").join(
        fingerprints, "inner", spread_by="key"
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, got {shingle_words}.")
    tokenized = docs.select(
        document_key(doc_id, text).alias("key"), lowercase_words(text).alias("words")
    )
    shingles = tokenized.select(
        "key.*", shingle_hashes("words", shingle_words).alias("features")
    )
    fingerprints = simhash(
        shingles, hash_of=lambda shingle_hash: shingle_hash
    ).distinct()
    return fingerprints.selectExpr("struct(unnamed, id, digest) AS key", "fingerprint")
