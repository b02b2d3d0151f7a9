"""Tests for the HTML outline parser and element selectors."""

import time
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.operators.elements import (
    ANY_TAG,
    CLASS,
    HREF,
    TEXT_NODES,
    TAG,
    TEXT,
    COMPACT_TEXT,
    Find,
    ElementExtractor,
    record,
    select_elements,
)
from formbook.operators.markup import Outline
from tests.brute_force.tree import parse

# Synthetic HTML fragments, randomly combined into deliberately malformed pages.
FRAGMENTS = [
    *(
        "<td>",
        "</td>",
        "<TD CLASS='a b'>",
        "<tr>",
        "</TR >",
        "<table class=a>",
        "</table>",
        "<p>",
        "</p>",
    ),
    *(
        "<br>",
        "<br/>",
        "</br>",
        "<b/>",
        "<a href=/x/1/>",
        '<a href="a>b&amp;c" href="d">',
        "<a href>",
        "</a>",
    ),
    *(
        "<a href='<td><!--'>",
        "<td class=x/>",
        "<p>a</p>",
        "<td></td>",
        "<styled>",
        "<?pi?>",
    ),
    *(
        "<!-- <td> -->",
        "<!DOCTYPE html>",
        "<script>'</td>'</script>",
        "<STYLE>p>b{}</style>",
    ),
    *("x", " ", "\n", "　", "&nbsp;", "&#32;", "&lt;", "1 < 2", "a & b"),
]


@pytest.fixture
def read_pages(spark):
    def extract_pages(extractor: ElementExtractor, pages: list[str]) -> list:
        pages_df = spark.createDataFrame(
            pa.table({"page_id": range(len(pages)), "html": pages})
        )
        return (
            select_elements(pages_df, {"read": extractor})
            .toArrow()
            .sort_by("page_id")["read"]
            .to_pylist()
        )

    return extract_pages


@pytest.fixture
def read(read_pages):
    return lambda extractor, html: read_pages(extractor, [html])[0]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_outline_matches_reference_parser(pages):
    outline = Outline(pa.array(pages))
    starts = outline.elements()
    nodes = outline.text_positions
    columns = [
        outline.names(starts),
        outline.attribute(starts, "class"),
        outline.attribute(starts, "href"),
    ]
    texts = [
        outline.texts(
            nodes[(start <= nodes) & (nodes < outline.ends[start])]
        ).to_pylist()
        for start in starts
    ]
    elements = [element for html in pages for element in parse(html).all(None)]
    expected = [
        (element.tag, element.attributes.get("class"), element.href, element.nodes)
        for element in elements
    ]
    assert list(zip(*(column.to_pylist() for column in columns), texts)) == expected


def test_selectors_match_reference_parser(read_pages):
    rng = Random(0)
    pages = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)]
    nested_extractors = dict(
        cells=Find("td", children=True).every(TEXT_NODES),
        linking=Find(ANY_TAG, "a", holding=Find("a")).count(),
        body=Find("tr").first_or_self(TEXT),
        lines=Find("br").split(),
    )
    record_extractor = record(
        tag=TAG,
        classes=CLASS,
        href=HREF,
        text=TEXT,
        tight=COMPACT_TEXT,
        **nested_extractors,
    )

    def build_expected_record(element):
        return dict(
            tag=element.tag,
            classes=element.attributes.get("class"),
            href=element.href,
            text=element.text,
            tight=element.tight,
            cells=[cell.nodes for cell in element.children("td")],
            linking=sum(
                bool(descendant.first("a")) for descendant in element.all(None, "a")
            ),
            body=(element.first("tr") or element).text,
            lines=element.lines,
        )

    expected = [
        list(map(build_expected_record, parse(html).all(None))) for html in pages
    ]
    assert read_pages(Find(ANY_TAG).every(record_extractor), pages) == expected


@pytest.mark.parametrize(
    ("html", "cells"),
    [
        ("<td>a<td>b</td>", [["a", "b"], ["b"]]),
        ("<tr><td>a<b>b</tr>c", [["a", "b"]]),
        ("<td>a</p>b</td>", [["a", "b"]]),
        ("<td>a<!--x-->b</td>", [["a", "b"]]),
        ("<td> \t<br> \r\n </td>", [[" ", "\n"]]),
        ("<td>a<script>b</td>", [["a"]]),
        ("<td>a<td class=", [["a"]]),
    ],
)
def test_element_nesting_follows_source_markup(read, html, cells):
    assert read(Find("td").every(TEXT_NODES), html) == cells


def test_class_selector_matches_whole_case_sensitive_token(read):
    html = '<p class="ads">1</p><p class="AD">2</p><p class="x\tad">3</p>'
    assert read(Find("p", "ad").every(TEXT_NODES), html) == [["3"]]


def test_not_within_excludes_nested_tables(read):
    html = "<table><tbody><tr>a<table><tr>b</table></tr></tbody><tr>c</table>"
    assert read(
        Find("table").first(Find("tr", not_within="table").every(TEXT_NODES)), html
    ) == [["a", "b"], ["c"]]


def test_nth_returns_null_when_out_of_range(read):
    assert [
        read(Find("i").nth(position, TEXT_NODES), "<i>a</i><i>b</i>")
        for position in (2, 3)
    ] == [["b"], None]


@pytest.mark.parametrize(
    "fragment", ["<li>x", "<li></p>", "<a b='", "<a ", "<!--", "<script>", "<"]
)
def test_large_malformed_pages_parse_in_linear_time(fragment):
    start_time = time.process_time()
    Outline(pa.array([fragment * 100_000 + fragment.replace("<", "</") * 100_000]))
    assert time.process_time() - start_time < 20
