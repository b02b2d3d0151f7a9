import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm.kernels.suffix_automaton import SuffixAutomaton, build_automaton
from formbook.llm.substring_dedup import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    index_by_doc_id,
    collect_all,
    create_documents_df,
    generate_text,
    texts_by_id,
)

PASSAGE = generate_text(1, 200).split()


def make_doc_with_excerpt(doc_id: int, start: int, end: int) -> tuple[int, str]:
    return (
        doc_id,
        f"{generate_text(doc_id + 50, 20)} open{doc_id}\n{'  '.join(PASSAGE[start:end])}\tclose{doc_id} end",
    )


ROWS = [
    # The first excerpt is too short to contain a full window, and the second contains only some of the passage's windows.
    make_doc_with_excerpt(0, 10, 59),
    make_doc_with_excerpt(1, 0, 70),
    make_doc_with_excerpt(2, 0, 200),
    make_doc_with_excerpt(3, 100, 149),
    make_doc_with_excerpt(4, 100, 150),
    *(make_doc_with_excerpt(doc_id, doc_id, 90 + doc_id) for doc_id in range(10, 60)),
    (70, f"{generate_text(70, 60)} " * 3),
    (71, "la " * 300),
    (72, "la " * 50),
    (73, " ".join(PASSAGE).upper()),
    (9500, generate_text(9005, 40_000).replace("kaka", "edit")),
    *EDGE_CASE_DOCUMENTS,
]
SMALL_VOCAB_ROWS = [
    (doc_id, " ".join(np.random.default_rng(doc_id).choice(list("abc"), doc_id % 40)))
    for doc_id in range(80)
]


def brute_force_dedup(
    rows, window_size: int
) -> dict[int, tuple[int, int, list[bytes]]]:
    seen, expected = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        words = text.split()
        ngrams = [
            b" ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams):
            duplicate_mask[start : start + window_size] |= ngram in seen
        seen.update(ngrams)
        expected[doc_id] = (
            len(words),
            duplicate_mask.sum(),
            [
                word
                for word, is_duplicate in zip(words, duplicate_mask)
                if not is_duplicate
            ],
        )
    return expected


@pytest.fixture(scope="module")
def results(spark):
    sharded_options = {"min_words": 7, "shard_words": 50, "broadcast_bytes": 0}
    return collect_all(
        spark,
        broadcast=lambda: remove_repeated_spans(create_documents_df(spark, ROWS)),
        joined=lambda: remove_repeated_spans(
            create_documents_df(spark, SMALL_VOCAB_ROWS), **sharded_options
        ),
        empty=lambda: remove_repeated_spans(create_documents_df(spark, [])),
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=15))
def test_matching_statistics_return_longest_suffix_match_in_any_passage(passages, text):
    automaton = SuffixAutomaton(
        **build_automaton(" ".join(passage).encode() for passage in passages)
    )
    ends = range(1, len(text) + 1)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if text[start:end] in "|".join(passages)
        )
        for end in ends
    ]
    assert (
        automaton.matching_statistics([letter.encode() for letter in text]).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("run", "rows", "window"),
    [("broadcast", ROWS, 50), ("joined", SMALL_VOCAB_ROWS, 7)],
)
def test_remaining_words_match_brute_force(results, run, rows, window):
    actual = {
        doc_id: (row.n_words, row.n_removed, row.text.encode().split())
        for doc_id, row in index_by_doc_id(results[run]).items()
    }
    assert actual == brute_force_dedup(rows, window)


def test_removes_maximal_spans_and_preserves_other_whitespace(results):
    rows_by_id = index_by_doc_id(results["broadcast"])
    assert rows_by_id[30].removed == [(21, 111)] and rows_by_id[30].text.endswith(
        " open30\nclose30 end"
    )
    assert rows_by_id[3].removed == [] and rows_by_id[3].text == dict(ROWS)[3]


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
