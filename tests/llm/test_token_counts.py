import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.batches import iter_text_slices
from quayside.llm.queries import TOKENIZER_FILE, document_token_counts
from quayside.llm.token_counts import TokenCounter, count_tokens, read_tokenizer
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_texts_df,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0aeéß東😀1½.",
    "  ",
    "'s",
    "'LL",
    "the",
    "ing",
    "aaaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return TokenCounter(*read_tokenizer(tokenizer_file))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.text(st.characters(max_codepoint=0x52F), max_size=6)
    ).map("".join)
)
def test_counts_match_tokenizers_library_regardless_of_slicing(
    counter, library_count, text
):
    assert "".join(iter_text_slices(text, 3)) == text
    assert (
        counter.count(text)
        == sum(map(counter.count, iter_text_slices(text, 3)))
        == library_count(text)
    )


def test_query_matches_tokenizers_library_on_sample_documents(
    spark, data_dir, library_count
):
    tables_dir = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").collect()
    counts = [
        (doc.doc_id, len(doc.text.encode()), library_count(doc.text)) for doc in docs
    ]
    assert sorted(document_token_counts(spark, tables_dir).collect()) == sorted(
        (*row, row[-1] > 1_024) for row in counts
    )


def test_edge_case_rows(spark, tokenizer_file, library_count):
    rows = [
        (None, None),
        (1, ""),
        (1, "same"),
        (1, "same"),
        (2, "ab" * 50_000),
        (3, "a few  words " * 100_000),
    ]
    result = count_tokens(
        with_conflicting_columns(create_texts_df(spark, rows)), tokenizer_file
    ).collect()
    assert_conflicting_columns_preserved(result)
    assert [row.n_tokens for row in result] == [library_count(text) for _, text in rows]
    assert count_tokens(create_texts_df(spark, []), tokenizer_file).collect() == []


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text('{"model": {"type": "WordPiece"}}')
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(str(tmp_path / "other.json"))
