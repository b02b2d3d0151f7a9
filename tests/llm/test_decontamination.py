"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm import decontamination
from formbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from formbook.llm.kernels.window_hashes import NormalizedTexts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_all,
    create_documents_df,
    generate_text,
)

QUESTION = (
    "Which of the following 4 planets is closest to the Sun, and why is it so hot?"
)
# A Thue-Morse word and its complement have the same polynomial hash modulo 2**64 for any odd multiplier.
HASH_COLLISION_WORDS = [
    "".join(letters[i.bit_count() % 2] for i in range(2048)) for letters in ("ab", "ba")
]
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, "ÄRGER im Paradies"),
    *[(10, f"Quiz: {QUESTION}")] * 2,
    (2, "two WORDS"),
    (3, generate_text(9005, 40_000)[5000:5400]),
    (4, None),
    (5, " ?! "),
    (6, "la " * 12),
    (7, HASH_COLLISION_WORDS[0]),
    (None, "no id at all"),
]
CORPUS = [
    (1, f'He asked: "{QUESTION.upper().replace(" ", "_\n")}" Nobody knew.'),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:])),
    (4, f"{generate_text(4, 30)} two words, two-words; two swords {QUESTION}"),
    (5, "ärger im Paradies, Ärger IM paradies"),
    (6, "la " * 500),
    (7, HASH_COLLISION_WORDS[0]),
    (8, HASH_COLLISION_WORDS[1]),
    *[(9, "There is no ID at all.")] * 2,
    *((doc_id, generate_text(doc_id, 200)) for doc_id in range(10, 60)),
    *EDGE_CASE_DOCUMENTS,
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_hits(ngram_words: int = 10) -> Iterator[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in BENCHMARK_ITEMS:
        if words := split_words(text):
            for start in range(max(len(words) - ngram_words, 0) + 1):
                item_ids_by_ngram[tuple(words[start : start + ngram_words])].add(
                    item_id
                )
    for doc_id, text in CORPUS:
        words, hit_positions, item_ids = split_words(text), set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        boundaries = sorted(
            hit_positions ^ {position + 1 for position in hit_positions}
        )
        if doc_id is not None:
            yield doc_id, len(words), list(
                zip(boundaries[::2], boundaries[1::2])
            ), sorted(item_ids - {None}), len(hit_positions)


def items(spark, rows=BENCHMARK_ITEMS):
    return create_documents_df(
        spark, rows, ngram=["clash"] * len(rows)
    ).withColumnRenamed("doc_id", "item_id")


def corpus(spark):
    return create_documents_df(
        spark, CORPUS, spans=["clash"] * len(CORPUS), n_hit=["clash"] * len(CORPUS)
    )


@pytest.fixture(scope="module")
def results(spark):
    return collect_all(
        spark,
        usual=lambda: find_contamination(corpus(spark), items(spark)).drop("text_key"),
        short=lambda: find_contamination(
            corpus(spark), items(spark), ngram_words=2
        ).drop("text_key"),
        cut=lambda: remove_contaminated_spans(corpus(spark), items(spark)),
        dropped=lambda: drop_contaminated(
            corpus(spark), items(spark), tolerated_words=3
        ),
        given=lambda: corpus(spark),
        no_items=lambda: find_contamination(corpus(spark), items(spark, [])),
        no_words=lambda: find_contamination(
            create_documents_df(spark, [(1, None), (2, "?")]), items(spark)
        ),
        no_documents=lambda: find_contamination(
            create_documents_df(spark, []), items(spark)
        ),
    )


def test_hits_match_brute_force(results):
    assert sorted(results["usual"]) == sorted(brute_force_hits())
    assert sorted(results["short"]) == sorted(brute_force_hits(2))


def test_benchmark_too_large_to_broadcast_gives_same_hits(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(decontamination, "VERIFYING_BYTES", 0)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(len(value[0]))
        or original_broadcast(value),
    )
    actual = (
        find_contamination(corpus(spark), items(spark), set_hashes=30)
        .drop("text_key")
        .collect()
    )
    assert sorted(actual) == sorted(brute_force_hits())
    assert len(broadcast_sizes) > 1 and max(broadcast_sizes) <= 30


def test_hash_collision_is_not_a_hit(results):
    assert (
        len(
            set(
                NormalizedTexts(pa.array(HASH_COLLISION_WORDS)).hashes(
                    np.array([0, 1]), np.array([1, 2])
                )
            )
        )
        == 1
    )
    assert [row.n_hit for row in sorted(results["usual"]) if row.doc_id in (7, 8)] == [
        1,
        0,
    ]


def test_removes_contaminated_spans_and_preserves_remaining_text(results):
    rows_by_id = {row.doc_id: row for row in results["cut"]}
    original_texts = dict(CORPUS)
    assert (
        rows_by_id[1].text == 'He asked: "Nobody knew.'
        and rows_by_id[5].text == "ärger im Paradies, "
    )
    for doc_id, row in rows_by_id.items():
        hit_positions = {
            position for start, end in row.spans for position in range(start, end)
        }
        assert split_words(row.text) == [
            word
            for position, word in enumerate(split_words(original_texts[doc_id]))
            if position not in hit_positions
        ]
        assert hit_positions or row.text == (original_texts[doc_id] or "")


def test_drops_documents_above_contamination_threshold(results):
    retained_ids = {doc_id for doc_id, *_, n_hit in brute_force_hits() if n_hit <= 3}
    assert {2, 3, 5, 8, 9001} < retained_ids
    assert sorted(results["dropped"]) == sorted(
        row for row in results["given"] if row.doc_id in retained_ids
    )


def test_empty_tables_and_texts(results):
    assert {(row.n_hit, *row.spans, *row.item_ids) for row in results["no_items"]} == {
        (0,)
    }
    assert [(row.n_words, row.n_hit) for row in results["no_words"]] == [(0, 0)] * 2
    assert results["no_documents"] == []
