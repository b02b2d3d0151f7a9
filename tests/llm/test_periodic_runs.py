from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formbook.llm.kernels.period_tiles import RunRule, split_into_tiles, z_function
from formbook.llm.periodic_runs import collapse_runs, find_periodic_runs
from formbook.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_all,
    create_documents_df,
    generate_text,
    texts_by_id,
)
from tests.support.runs import measure_shuffle_bytes


def brute_force_runs(
    words: list[bytes], rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Find runs by trying periods in ascending order, so each span is recorded with its smallest period."""
    vocab = {}
    word_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(rule.min_words, rule.min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )


def remove_repeated_words(
    words: list[bytes], runs: list[tuple[int, int, int]]
) -> list[bytes]:
    removed_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in removed_indices]


def generate_nested_repeats(rng: Random, depth: int) -> list[str]:
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    phrase = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (phrase * 9)[: rng.randint(len(phrase), 8 * len(phrase))]


def fibonacci_word(size: int) -> str:
    previous, current = "a", "ab"
    while len(current) < size:
        previous, current = current, current + previous
    return " ".join(current)


# Two synthetic texts per period: one a word below the minimum run length, and one exactly at it.
BOUNDARY_CASES = [
    f"{generate_text(period, period % 17)} | {' '.join(f'w{i % period}' for i in range(length))} | end"
    for period in [*range(1, 20), 31, 32, 33, 63, 64, 255, 256, 700]
    for length in (max(24, 3 * period) - 1, max(24, 3 * period))
]
CORPUS = [
    *enumerate(BOUNDARY_CASES),
    *(
        (100 + seed, " ".join(generate_nested_repeats(Random(seed), 1 + seed % 4)))
        for seed in range(120)
    ),
    (300, fibonacci_word(3000)),
    (301, "ha " * 30_000),
    (302, f" \tOnce\n{'to  be\n' * 20}done.\r\n"),
    *[(303, "no No " * 12)] * 2,
    (None, "lost " * 50),
    *EDGE_CASE_DOCUMENTS,
]
TWO_REPEATS_RULE = RunRule(min_words=2, min_repeats=2)
SHORT_DOCUMENTS = [(doc_id, text) for doc_id, text in CORPUS if len(text or "") < 800]


@pytest.fixture(scope="module")
def results(spark):
    return collect_all(
        spark,
        collapsed=lambda: collapse_runs(create_documents_df(spark, CORPUS)),
        squares=lambda: find_periodic_runs(
            create_documents_df(spark, SHORT_DOCUMENTS), TWO_REPEATS_RULE
        ),
        one_id=lambda: collapse_runs(
            create_documents_df(spark, [(1, "a " * 30), (1, "b c " * 30)])
        ),
        empty=lambda: collapse_runs(create_documents_df(spark, [])),
    )


def test_runs_and_remaining_words_match_brute_force(results):
    texts = texts_by_id(CORPUS)
    assert Counter(row.doc_id for row in results["collapsed"]) == Counter(
        doc_id for doc_id, _ in CORPUS if doc_id is not None
    )
    for row in results["collapsed"]:
        words = texts[row.doc_id].split()
        runs = brute_force_runs(words)
        assert row.runs == runs
        assert row.text.encode().split() == remove_repeated_words(words, runs)
        assert row.n_removed == len(words) - len(remove_repeated_words(words, runs))


def test_enforces_minimum_run_length(results):
    run_counts = {row.doc_id: len(row.runs) for row in results["collapsed"]}
    assert [run_counts[doc_id] for doc_id in range(len(BOUNDARY_CASES))] == [0, 1] * (
        len(BOUNDARY_CASES) // 2
    )


def test_custom_rule_finds_each_tandem_repeat_once(results):
    texts = texts_by_id(SHORT_DOCUMENTS)
    expected = [
        (doc_id, *run)
        for doc_id, text in texts.items()
        for run in brute_force_runs(text.split(), TWO_REPEATS_RULE)
    ]
    assert sorted((row.doc_id, *row[2:]) for row in results["squares"]) == expected


def test_preserves_whitespace_outside_removed_spans(results):
    rows_by_id = {row.doc_id: row for row in results["collapsed"]}
    texts = texts_by_id(CORPUS)
    assert rows_by_id[302].text == " \tOnce\nto  be\ndone.\r\n" and rows_by_id[
        302
    ].removed == [(3, 41)]
    assert all(
        row.text.encode() == texts[doc_id]
        for doc_id, row in rows_by_id.items()
        if not row.runs
    )


def test_duplicate_ids_are_not_merged_and_empty_input_returns_no_rows(results):
    assert sorted(row.text for row in results["one_id"]) == ["a ", "b c "]
    assert results["empty"] == []


def test_non_repetitive_text_produces_no_tiles():
    word_ids = np.unique(generate_text(1, 50_000).split(), return_inverse=True)[1]
    assert list(split_into_tiles(word_ids, np.array([len(word_ids)]), RunRule())) == []


def test_texts_without_runs_are_not_shuffled(spark):
    rows = [
        (0, "ha " * 50),
        *((doc_id, generate_text(doc_id, 2000)) for doc_id in range(1, 200)),
    ]
    docs_df = materialize(
        create_documents_df(spark, rows).repartition(
            4 * spark.sparkContext.defaultParallelism
        )
    )
    assert (
        measure_shuffle_bytes(collapse_runs(docs_df))
        < sum(len(text) for _, text in rows) / 50
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_z_function_returns_longest_common_prefix_lengths(words):
    def common_prefix_length(offset: int) -> int:
        return max(
            size
            for size in range(len(words) - offset + 1)
            if words[:size] == words[offset : offset + size]
        )

    assert z_function(words, len(words)) == list(
        map(common_prefix_length, range(len(words)))
    )


def test_run_rule_rejects_min_repeats_of_one():
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)
