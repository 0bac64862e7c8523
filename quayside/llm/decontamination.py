"""Detect and remove benchmark contamination in a training corpus, using only DataFrame functions.

Each word n-gram in the corpus is hashed and checked against a broadcast set of benchmark hashes. Only candidate
matches are converted to strings and verified by a join on their text, so even with a large benchmark the shuffle
consists mostly of matches.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import extract_all_matches
from quayside.functions.values import let, literal_array, quoted
from quayside.llm.corpus import (
    enrich_from_lookup,
    document_key,
    lowercase_words,
    unique_column_name,
    word_count,
)
from quayside.llm.hash_set import bloom_prefilter
from quayside.operators.lookup import Lookup
from quayside.workspace import staged

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `hit_words` (sorted zero-based positions of words matching the benchmark) and `item_ids`.

    `benchmark` has columns `item_id` and `text`. Words are compared after lowercasing A-Z. Each item is split into
    overlapping n-grams of `ngram_size` words; a shorter item forms a single n-gram. A word is a hit if it is part of
    a matching n-gram, and `item_ids` lists the distinct items with a match.

    Texts are scanned in full regardless of length. Null or empty texts and items have no words and produce no
    matches, nor does an empty benchmark. An item with a null id produces hits but is omitted from `item_ids`. Ids
    may be null or duplicated on both sides: each row of `docs` is matched on its own text.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "hit_words": F.coalesce(
                F.sort_array(_matched_word_positions(match["spans"])), F.array()
            ),
            "item_ids": F.coalesce(F.sort_array(match["item_ids"]), F.array()),
        }

    # Count words before the join so that the text need not pass through it.
    counted = docs.withColumn("n_words", word_count(text, WORD_PATTERN))
    return enrich_from_lookup(
        counted,
        document_key(doc_id, text),
        _find_benchmark_matches(docs, benchmark, ngram_size, doc_id, text),
        build_columns,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    ngram_size: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove either the documents flagged by `find_contamination` or just their matched words.

    Each word is removed along with its trailing separators. Uncontaminated, empty and null texts are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Remove either 'documents' or 'spans', not {remove!r}.")
    hits_col = unique_column_name(docs, "hits")
    key = document_key(doc_id, text)
    hits = _find_benchmark_matches(docs, benchmark, ngram_size, doc_id, text)
    is_clean = F.isnull(hits_col)
    if remove == "documents":
        return (
            enrich_from_lookup(
                docs, key, hits.select("key"), lambda match: {hits_col: match}
            )
            .filter(is_clean)
            .drop(hits_col)
        )
    flagged = enrich_from_lookup(
        docs,
        key,
        hits.drop("item_ids"),
        lambda match: {hits_col: _matched_word_positions(match["spans"])},
    )
    cleaned_text = F.when(is_clean, F.col(text)).otherwise(
        _remove_words(text, F.col(hits_col))
    )
    return flagged.withColumn(text, cleaned_text).select(*map(quoted, docs.columns))


def _windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per benchmark n-gram, with its `hash`, `length` in words, text (`wording`) and `item_id`."""
    if ngram_size < 1:
        raise ValueError(f"A window needs at least one word, got {ngram_size}.")
    ngrams_sql = f"transform(sequence(1, greatest(size(words) - {ngram_size - 1}, 1)), at -> slice(words, at, {ngram_size}))"
    return (
        benchmark.select(
            "item_id", lowercase_words("text", WORD_PATTERN).alias("words")
        )
        .selectExpr(
            "item_id", f"explode(if(size(words) > 0, {ngrams_sql}, NULL)) AS words"
        )
        .selectExpr(
            "xxhash64(words) AS hash",
            "size(words) AS length",
            "concat_ws(' ', words) AS wording",
            "item_id",
        )
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, doc_id: str, text: str
) -> DataFrame:
    """Return the matched word `spans` and benchmark `item_ids` for each document `key` with a matching n-gram."""
    item_ids = F.collect_set("item_id").alias("item_ids")
    ngram_lookup = Lookup.measured(
        _windows(benchmark, ngram_size)
        .groupBy("wording", "hash", "length")
        .agg(item_ids),
        "wording",
    )
    lengths = [
        length for [length] in ngram_lookup.table.select("length").distinct().collect()
    ]

    # Everything up to the prefilter runs in one codegen loop, where a document's n-grams share its word array.
    ngram = F.expr("slice(words, start + 1, length)")
    probes = (
        docs.select(
            document_key(doc_id, text).alias("key"),
            lowercase_words(text, WORD_PATTERN).alias("words"),
        )
        .withColumn("length", F.explode(literal_array(lengths, "int")))
        .withColumn(
            "start",
            F.expr(
                "explode(if(size(words) >= length, sequence(0, size(words) - length), NULL))"
            ),
        )
        .withColumn("hash", F.xxhash64(ngram))
    )
    candidates = bloom_prefilter(
        probes, F.col("hash"), ngram_lookup.table.select("hash")
    ).select("key", "start", F.concat_ws(" ", ngram).alias("wording"))
    verified = ngram_lookup.join(
        candidates if ngram_lookup.is_small else staged(candidates),
        "inner",
        spread_by="key",
    )
    return verified.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
    )


def _matched_word_positions(spans: Column) -> Column:
    positions = F.transform(
        spans,
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    return F.array_distinct(F.flatten(positions))


def _remove_words(text: str, positions: Column) -> Column:
    def join_remaining(tokens: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: tokens[position]), ""
        )

    tokens = extract_all_matches(text, f"{WORD_PATTERN}[{_SEPARATORS}]*", 0)
    return F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), let(tokens, join_remaining)
    )
