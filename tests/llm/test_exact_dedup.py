import re

import pytest

from formbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    index_by_doc_id,
    collect_all,
    create_documents_df,
    generate_text,
    texts_by_id,
)

COMMON_PREFIX = generate_text(1, 100)
ROWS = [
    *enumerate(
        [
            "a b",
            "a \t\nb",
            "a\nb",
            " a b",
            "a b ",
            "A b",
            "b a",
            "a\N{NO-BREAK SPACE}b",
            "\n",
        ]
    ),
    *enumerate(
        [
            f"{COMMON_PREFIX} one",
            f"{COMMON_PREFIX} two",
            f"{COMMON_PREFIX}\r\none",
            generate_text(9005, 40_000),
        ],
        start=20,
    ),
    *((doc_id, "a very common text") for doc_id in range(100, 400)),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.fixture(scope="module")
def results(spark):
    return collect_all(
        spark,
        groups=lambda: find_exact_duplicates(create_documents_df(spark, ROWS)),
        kept=lambda: drop_exact_duplicates(
            create_documents_df(spark, ROWS), prefix_bytes=2
        ),
        shared_id=lambda: drop_exact_duplicates(
            create_documents_df(spark, [(1, "a"), (2, "a"), (2, "b")])
        ),
        empty=lambda: find_exact_duplicates(create_documents_df(spark, [])),
    )


def test_groups_duplicates_by_normalized_text(results):
    groups = {}
    for doc_id, text in texts_by_id(ROWS).items():
        groups.setdefault(re.sub(rb"\s+", b" ", text), []).append(doc_id)
    expected = {
        doc_id: (ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    }
    assert {
        key: (row.keep_id, row.group_size, row.kept)
        for key, row in index_by_doc_id(results["groups"]).items()
    } == expected


def test_retained_rows_are_unchanged_regardless_of_prefix_length(results):
    expected = {
        row.doc_id: dict(ROWS)[row.doc_id] for row in results["groups"] if row.kept
    }
    assert sorted(results["kept"]) == sorted(
        (*row, *["clash"] * len(CLASHING_COLUMNS)) for row in expected.items()
    )


def test_different_texts_with_same_id_are_distinct_documents(results):
    assert sorted(row[:2] for row in results["shared_id"]) == [(1, "a"), (2, "b")]


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
