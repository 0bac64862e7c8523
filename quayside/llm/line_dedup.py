"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import extract_all_matches
from quayside.functions.values import let
from quayside.llm.corpus import enrich_from_lookup, document_key
from quayside.llm.edit_similarity import similar_pairs
from quayside.llm.hash_set import bloom_prefilter
from quayside.llm.minhash import assign_band_buckets, may_be_similar
from quayside.llm.pigeonhole import assign_buckets, cluster_candidates
from quayside.llm.simhash import simhash
from quayside.operators.lookup import Lookup
from quayside.operators.relational import filter_computed
from quayside.settings import configured
from quayside.workspace import staged, store_with_cleanup

LINE_WORD = r"[\p{L}\p{N}\p{M}]+"
BETWEEN_WORDS = r"[^\p{L}\p{N}\p{M}]+"
DIGIT = "[0-9]"
# Every search step materialises its result, so its shuffle files can be deleted without waiting for garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def dedup_lines(
    docs: DataFrame,
    max_bits: int = 3,
    min_similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one line from each cluster of near-duplicates. Rewrite `text` and add `n_lines` and `n_removed`.

    Lines are split on line feeds and normalised to lowercase alphanumeric tokens joined by spaces. Two lines match
    if their edit similarity is at least `min_similarity`. In each connected component, the first line of the
    document with the lowest id is kept unchanged. Duplicates within a document are also removed.

    Lines are compared if they share a MinHash band of their character n-grams and their signatures agree more than
    those of unrelated lines do. They are also compared if the SimHashes of their distinct words are within Hamming
    distance `max_bits`; for SimHash, numbers are masked when they make up a small part of the line.
    The search can miss matches, mainly between long lines with single-letter edits in most of their words.

    Lines with no letters or digits are always kept. A null text stays null and has no lines; a text that loses all
    its lines becomes empty. Texts and lines are never truncated for comparison. Null ids sort last, and ties on id
    are broken by text hash. Rows with the same id and text count as one document and get the same result.
    """
    key = document_key(doc_id, text)
    split_docs = docs.select(key.alias("key"), F.split(text, "\n").alias("lines"))
    with configured(docs.sparkSession, FREE_SHUFFLES):
        return store_with_cleanup(
            lambda: _group_by_document(
                _find_duplicate_lines(split_docs, max_bits, min_similarity)
            ),
            store=lambda removals: enrich_from_lookup(
                docs, key, removals, lambda row: _remove_lines(text, row["line_nos"])
            ),
        )


def _find_duplicate_lines(
    split_docs: DataFrame, max_bits: int, min_similarity: float
) -> DataFrame:
    """Return the position (`place`) of every line that is not the first in its cluster."""
    occurrences = staged(_line_occurrences(split_docs, min_similarity))
    lines = staged(
        occurrences.groupBy("line").agg(
            F.min("place").alias("node"), F.count("*").alias("copies")
        )
    )

    repeated = Lookup.measured(
        lines.filter("copies > 1").select("line", "node"), "line"
    )
    exact_duplicates = (
        repeated.join(occurrences, "inner", spread_by="place")
        .filter("place != node")
        .select("place")
    )

    texts = _first_occurrences(split_docs, exact_duplicates)
    candidates = store_with_cleanup(
        lambda: _find_candidates(lines, texts, max_bits, min_similarity)
    )
    near_duplicates = cluster_candidates(
        candidates,
        max_bits,
        confirm=lambda pairs: staged(
            similar_pairs(_tokenize_pairs(pairs), min_similarity)
        ),
        screen=lambda left, right: may_be_similar(left, right, min_similarity),
        contents=_candidate_contents(split_docs, candidates),
    )
    return exact_duplicates.union(near_duplicates.select("node"))


def _find_candidates(
    lines: DataFrame, texts: DataFrame, max_bits: int, min_similarity: float
) -> DataFrame:
    """Return the union of the SimHash bucket assignments of `lines` and the MinHash bucket assignments of `texts`."""
    duplicate_counts = Lookup.measured(
        lines.filter("copies > 1").select("node", "copies"), "node"
    )
    # Use a constant fingerprint so that MinHash candidates always pass the Hamming distance check.
    minhash_candidates = (
        duplicate_counts.join(
            assign_band_buckets(texts, min_similarity), "left", spread_by="node"
        )
        .fillna({"copies": 1})
        .selectExpr("*", "0L AS fingerprint", "copies AS weight")
    )
    simhash_candidates = assign_buckets(
        lines.select("node", "line.fingerprint", "copies"), max_bits
    )
    return simhash_candidates.unionByName(minhash_candidates, allowMissingColumns=True)


def normalised_words(line: Column) -> Column:
    return extract_all_matches(F.lower(line), LINE_WORD, 0)


def normalised_text(line: Column) -> Column:
    """Return the equivalent of `normalised_words` joined by spaces, without building the word array."""
    return F.trim(F.regexp_replace(F.lower(line), BETWEEN_WORDS, " "))


def _extract_features(line: Column, words: Column, min_similarity: float) -> Column:
    """Return the distinct words with numbers masked as 0, since boilerplate often differs only in a date or count.

    Lines with more digits than the edit budget are not masked; otherwise all numeric rows would share a fingerprint.
    """
    max_edits = (1 - min_similarity) * F.length(F.array_join(words, " "))
    has_few_digits = line.rlike(DIGIT) & (
        F.regexp_count(line, F.lit(DIGIT)) <= max_edits
    )
    masked_words = normalised_words(F.regexp_replace(line, f"{DIGIT}+", "0"))
    return F.array_distinct(F.when(has_few_digits, masked_words).otherwise(words))


def _line_occurrences(split_docs: DataFrame, min_similarity: float) -> DataFrame:
    """For each line with words, return its position (`place`) and two hashes that identify the normalised `line`."""
    lines = split_docs.select(
        "key.*", F.posexplode_outer("lines").alias("line_no", "line")
    )
    line, words = F.col("line"), F.col("words")
    tokenized = filter_computed(
        lines.withColumn("words", normalised_words(line)), F.size(words) > 0
    )
    hashed = tokenized.withColumns(
        {
            "wording": F.xxhash64(words),
            "features": _extract_features(line, words, min_similarity),
        }
    )
    return simhash(hashed.drop("line", "words")).selectExpr(
        "struct(struct(unnamed, id, digest) AS key, line_no) AS place",
        "struct(wording, fingerprint) AS line",
    )


def _group_by_document(positions: DataFrame) -> DataFrame:
    return positions.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_set("place.line_no").alias("line_nos")
    )


def _first_occurrences(split_docs: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Return the `node` and normalised `text` of every line with words, excluding `exact_duplicates`."""
    lines = (
        enrich_from_lookup(
            split_docs,
            F.col("key"),
            _group_by_document(exact_duplicates),
            lambda row: {"repeats": row["line_nos"]},
        )
        .selectExpr(
            "*",
            "explode_outer(array_except(sequence(0, size(lines) - 1), nvl(repeats, array()))) AS line_no",
        )
        .selectExpr("struct(key, line_no) AS node", "get(lines, line_no) AS line")
        .select("node", normalised_text(F.col("line")).alias("text"))
    )
    return filter_computed(lines, F.col("text") != "")


def _candidate_contents(split_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the normalised `content` of the candidate lines only."""
    line_nos = F.collect_set("node.line_no").alias("line_nos")
    candidate_lookup = Lookup.measured(
        candidates.groupBy(F.col("node.key").alias("key")).agg(line_nos), "key"
    )
    if not candidate_lookup.is_small:
        split_docs = bloom_prefilter(
            split_docs,
            F.xxhash64("key"),
            candidate_lookup.table.select(F.xxhash64("key")),
        )
    contents = (
        candidate_lookup.join(split_docs, "inner", spread_by="key")
        .selectExpr(
            "key",
            "inline(transform(line_nos, line_no -> struct(line_no, lines[line_no] AS line)))",
        )
        .select(F.struct("key", "line_no"), normalised_text(F.col("line")))
        .toDF("node", "content")
    )
    return staged(contents.distinct())


def _tokenize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({side: F.split(side, " ") for side in "ab"})


def _remove_lines(text: str, line_nos: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return {
        text: F.when(F.isnull(line_nos), F.col(text)).otherwise(
            let(F.split(text, "\n"), join_remaining_lines)
        ),
        "n_lines": F.coalesce(n_newlines + 1, F.lit(0)).cast("bigint"),
        "n_removed": F.coalesce(F.array_size(line_nos), F.lit(0)).cast("bigint"),
    }
