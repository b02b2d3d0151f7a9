"""Validate the queries on the sample tables against reference SQL, pure-Python references or held-out labels."""

import math
from collections import Counter
from functools import partial
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from formbook.llm import queries
from tests.llm.plain_language_model import tokenize
from tests.llm.support import index_by_doc_id, collect_all
from tests.llm.test_piece_tokenizer import MODEL_PATH
from tests.llm.test_simhash_dedup import (
    brute_force_links,
    connected_components,
    reference_simhash,
)
from tests.llm.test_source_mixing import expected_targets
from tests.support.tables import get_sample_dir

SQL_FILES = {
    path.stem: path for path in sorted(Path(queries.__file__).parent.glob("*.sql"))
}
JOBS_WITHOUT_SQL = [
    "toxicity_scores",
    "chat_training_texts",
    "language_model_scores",
    "near_duplicate_groups",
    "source_mix",
    "piece_encodings",
]


@pytest.fixture(scope="module")
def database():
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "conversations", "benchmark"):
        connection.read_parquet(
            f"{get_sample_dir('sf0.01')}/{name}.parquet"
        ).create_view(name)
    return connection


@pytest.fixture(scope="module")
def results(spark):
    names = [*SQL_FILES, *JOBS_WITHOUT_SQL]
    return collect_all(
        spark,
        **{
            name: partial(getattr(queries, name), spark, get_sample_dir("sf0.01"))
            for name in names
        },
    )


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )


@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(results, database, name):
    expected = database.sql(SQL_FILES[name].read_text("utf-8"))
    assert list(results[name][0].asDict()) == expected.columns
    assert sorted(results[name]) == sorted(expected.fetchall())


def test_toxicity_precision_and_recall_on_held_out_documents(results, database):
    labels = dict(database.sql("SELECT doc_id, toxic FROM labels").fetchall())
    held_out = [
        (labels.get(row.doc_id), row.predicted)
        for row in results["toxicity_scores"]
        if row.held_out
    ]
    true_positives, false_negatives, false_positives = (
        held_out.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) >= 0.9
        and true_positives / (true_positives + false_negatives) >= 0.9
    )


def test_mask_spans_cover_each_non_system_message_once(results, database):
    expected = database.sql(
        "SELECT conv_id, role, text || '<|im_end|>' FROM conversations WHERE role <> 'system'"
    )
    training_rows = results["chat_training_texts"]
    actual = [
        (row.conv_id, row.speaker, row.text[start:end])
        for row in training_rows
        for start, end in row.mask_spans
    ]
    assert sorted(actual) == sorted(expected.fetchall())


def test_language_model_has_exact_counts_and_beats_baseline_on_held_out_documents(
    results, texts
):
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    rows_by_id = index_by_doc_id(results["language_model_scores"])
    total = counts.total()
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        token_counts = [counts[token] for token in tokenize(texts[doc_id])]
        assert row[1:5] == (
            doc_id in held_out_ids,
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((count + 1) / (total + len(counts) + 1))
                for count in token_counts
            )
        )
    assert (
        sum(
            rows_by_id[doc_id].score - rows_by_id[doc_id].base_score
            for doc_id in held_out_ids
        )
        > 0
    )


def test_near_duplicate_groups_match_brute_force(results, texts):
    ids = list(texts)
    fingerprints = np.array(
        [reference_simhash(text.encode()) for text in texts.values()], np.uint64
    )
    roots = connected_components(len(ids), brute_force_links(fingerprints, 3))
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, roots)
    ]
    assert sorted(results["near_duplicate_groups"]) == expected


def test_source_mix_is_within_one_document_of_each_target(results, texts):
    plan = index_by_doc_id(results["source_mix"])
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    for row in plan.values():
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    for source, target in expected_targets(source_sizes).items():
        source_rows = [row for row in plan.values() if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in source_rows
        )


def test_piece_encodings_match_sentencepiece(results, texts):
    expected = SentencePieceProcessor(str(MODEL_PATH)).encode(list(texts.values()))
    assert {row.doc_id: row.ids for row in results["piece_encodings"]} == dict(
        zip(texts, expected)
    )
