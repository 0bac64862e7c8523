import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.html_blocks import FURNITURE, extract_blocks
from quayside.llm.html_extraction import BoilerplateThresholds, extract_main_text
from quayside.llm.queries import page_texts
from quayside.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def extract_page_texts(spark, pages, **options):
    indexed_pages = [(index, *page) for index, page in enumerate(pages)]
    pages_df = spark.createDataFrame(indexed_pages, "id int, url string, html string")
    rows = (
        extract_main_text(
            with_conflicting_columns(pages_df), BoilerplateThresholds(**options)
        )
        .orderBy("id")
        .collect()
    )
    if rows:
        assert_conflicting_columns_preserved(rows)
    return [row.text for row in rows]


def wrap_in_divs(*texts):
    return "".join(f"<div>{text}</div>" for text in texts)


@pytest.mark.parametrize("min_pages", [2, 4])
def test_removes_blocks_covered_by_long_repeated_substrings(
    spark, any_scale, min_pages
):
    rng = random.Random(12)
    page_blocks = [
        [
            f"only on {page}",
            *rng.choices(["a", "bb", "ccc", "d" * 9, f"{rng.randrange(9)}" * 20], k=9),
        ]
        for page in range(30)
    ]
    occurrences = {}
    for page, texts in enumerate(page_blocks):
        for start, stop in (
            (start, stop) for stop in range(11) for start in range(stop)
        ):
            if sum(len(f"<div>{text}") for text in texts[start:stop]) >= 25:
                occurrences.setdefault((page % 2, *texts[start:stop]), []).append(
                    (page, range(start, stop))
                )
    repeated = [
        matches for matches in occurrences.values() if len(dict(matches)) >= min_pages
    ]
    boilerplate = {
        (page, block)
        for matches in repeated
        for page, blocks in matches
        for block in blocks
    }
    pages = [
        (f"https://host{page % 2}.example/{page}", wrap_in_divs(*texts))
        for page, texts in enumerate(page_blocks)
    ]
    assert 10 < len(boilerplate) < 250
    assert extract_page_texts(spark, pages, min_pages=min_pages) == [
        "\n\n".join(
            text for block, text in enumerate(texts) if (page, block) not in boilerplate
        )
        for page, texts in enumerate(page_blocks)
    ]


def test_preserves_article_quotes_and_removes_sitewide_boilerplate(spark):
    notice = "<p>Subscribe today to read more of this</p>"
    quote = "A saying that three articles quote"
    bodies = [[f"Story {page}", *[quote] * (page < 3)] for page in range(8)]
    pages = [
        (
            f"http://NEWS.example/{body[0]}",
            f"<article>{wrap_in_divs(*body)}{notice}</article>",
        )
        for body in bodies
    ]
    assert extract_page_texts(spark, pages) == ["\n\n".join(body) for body in bodies]
    assert extract_page_texts(spark, pages, heeds_markup=False) == [
        story for story, *_ in bodies
    ]


def test_page_texts_extracts_articles_from_sample_data(spark, data_dir):
    tables_dir, expected = str(data_dir / "sf0.1"), []
    for page in spark.read.parquet(f"{tables_dir}/pages.parquet").collect():
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        blocks = [
            " ".join(html.unescape(re.sub("<b>|<br>", "", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(page_texts(spark, tables_dir).collect()) == sorted(expected)


def test_handles_edge_case_rows(spark):
    story = "A story that stands under two addresses"
    long_page = [f"paragraph {index}" for index in range(20_000)]
    pages = [
        ("http://a.example/1", None),
        ("http://a.example/2", ""),
        *[("http://a.example/3", wrap_in_divs(story))] * 2,
        ("http://a.example/3?copy", f"<!-- other -->{wrap_in_divs(story)}"),
        (None, story),
        ("not a url", "1 < 2"),
        ("http://b.example", wrap_in_divs(*long_page)),
    ]
    assert extract_page_texts(spark, pages) == [
        "",
        "",
        story,
        story,
        story,
        story,
        "1 < 2",
        "\n\n".join(long_page),
    ]
    assert extract_page_texts(spark, []) == []


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<p>a &amp;\n\t b&#33;<br>c<p>un<b>closed<li>item",
            ["a & b! c", "unclosed", "item"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><!-- <p>no --><p title="a>b">yes</p></p></i>',
            ["yes"],
        ),
        (
            "<nav><p>x</nav><div class='top-ad'>x<div>x</div>x</div><form>x</form><p hidden>x</p>yes",
            ["yes"],
        ),
        (
            "<header>x</header><article><header><h1>yes</h1></header><footer>x</footer></article>",
            ["yes"],
        ),
        (
            "<div class='has-sidebar'>yes<section id=comments><article>x</article></section></div>",
            ["yes"],
        ),
        ("<p>yes<style>cut off", ["yes"]),
    ],
)
def test_extracts_content_blocks_from_edge_case_markup(markup, texts):
    assert [
        block.text for block in extract_blocks(markup) if block.zone != FURNITURE
    ] == texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-1, 2), max_size=40))
def test_suffix_and_lcp_arrays_match_brute_force(tokens):
    suffix_starts = suffix_array(np.array(tokens, int))
    suffixes = [tokens[start:] for start in suffix_starts]
    assert suffixes == sorted(tokens[start:] for start in range(len(tokens)))
    expected_lcp = [
        sum(a[:n] == b[:n] for n in range(1, len(a) + 1))
        for a, b in zip([[], *suffixes], suffixes)
    ]
    assert (
        common_prefix_lengths(np.array(tokens, int), suffix_starts).tolist()
        == expected_lcp
    )


def test_decodes_numeric_character_references_of_any_length():
    # The oversized character references are synthetic test data.
    [block] = extract_blocks(
        f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000}; &#000000066;&#x{'0' * 5_000}43;</p>"
    )
    assert block.text == "A \N{REPLACEMENT CHARACTER} BC"
