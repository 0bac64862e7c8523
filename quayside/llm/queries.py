"""Named queries that run each corpus operator with production parameters on a full table in a dataset directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import assign_fold, null_to_empty, read_table
from quayside.llm.decontamination import find_contamination
from quayside.llm.embedding_dedup import group_similar_embeddings
from quayside.llm.html_extraction import extract_main_text
from quayside.llm.language_id import identify_language, train_language_model
from quayside.llm.line_dedup import dedup_lines
from quayside.llm.lm_scoring import score_texts, train_ngram_model
from quayside.llm.mixing import plan_mix
from quayside.llm.simhash_dedup import group_by_simhash
from quayside.llm.token_counts import count_tokens
from quayside.llm.toxicity import score_toxicity, train_toxicity_model
from quayside.operators.lookup import Lookup

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = group_by_simhash(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the labels of the 20% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(5, 0)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = Lookup.measured(labels, "doc_id").join(
        docs.select("doc_id", "text"), "inner", spread_by="doc_id"
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, examples))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def ngram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained with a 10% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(10, 0)
    model = train_ngram_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's group and its number of same-label neighbours with cosine similarity >= 0.93."""
    groups = group_similar_embeddings(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.93, within="label"
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {TOKENIZER_FILE}, or name it in TOKENIZER_DIR."
        )
    token_counts = count_tokens(
        read_table(spark, sf_dir, "documents"),
        os.path.join(tokenizer_dir, TOKENIZER_FILE),
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights 5, 2, 1 assigned round-robin."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "n_copies",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _is_held_out(n_folds: int, test_fold: int) -> Column:
    """Flag documents in the test fold. A null id yields null, so the document is scored but not used for training."""
    return assign_fold("doc_id", n_folds) == test_fold
