import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import (
    select_with_doc_keys,
    deduplicate_and_join_annotations,
    replicate_documents,
    text_or_empty,
)
from formbook.workspace import materialize
from tests.llm.support import CLASHING_COLUMNS, EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support.runs import measure_shuffle_bytes

TEXT_BYTES = 4000
RANDOM_DOCUMENTS = [
    (doc_id, np.random.default_rng(doc_id).bytes(TEXT_BYTES // 2 + doc_id % 3).hex())
    for doc_id in range(1000)
]


def take_documents_by_length(docs_df: DataFrame) -> DataFrame:
    lengths_df = select_with_doc_keys(
        docs_df, F.length(text_or_empty()).alias("length")
    ).distinct()
    return replicate_documents(docs_df, lengths_df, (F.col("length") + 1) % 3)


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 800, 8], ids=["roomy", "crowded", "too small"]
)
def test_replicated_rows_are_independent_of_filter_size(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr("formbook.operators.membership.MAX_FILTER_BYTES", filter_bytes)
    rows = [
        *RANDOM_DOCUMENTS,
        *EDGE_CASE_DOCUMENTS,
        (1, "a"),
        (1, "ab"),
        (2, "abc"),
        (2, "abc"),
    ]
    extra_values = ["clash"] * len(CLASHING_COLUMNS)
    expected = [
        (*row, *extra_values)
        for row in set(rows)
        if row[0] is not None
        for _ in range((len(row[1] or "") + 1) % 3)
    ]
    assert sorted(
        map(tuple, take_documents_by_length(create_documents_df(spark, rows)).collect())
    ) == sorted(expected)


def test_replication_shuffles_minimal_text(spark):
    docs_df = materialize(
        create_documents_df(spark, [*RANDOM_DOCUMENTS, RANDOM_DOCUMENTS[0]])
    )
    assert (
        TEXT_BYTES / 2
        < measure_shuffle_bytes(take_documents_by_length(docs_df))
        < len(RANDOM_DOCUMENTS) * TEXT_BYTES / 25
    )


def test_annotation_join_shuffles_only_annotated_or_duplicate_id_texts(spark):
    docs_df = materialize(
        create_documents_df(
            spark,
            [
                *RANDOM_DOCUMENTS,
                RANDOM_DOCUMENTS[0],
                RANDOM_DOCUMENTS[7],
                (1, "another text"),
            ],
        )
    )
    annotations_df = (
        select_with_doc_keys(docs_df, F.lit("found").alias("finding"))
        .where("doc_id IN (7, 8)")
        .distinct()
    )
    joined_df = deduplicate_and_join_annotations(
        select_with_doc_keys(docs_df, F.col("text")), annotations_df
    )
    assert measure_shuffle_bytes(joined_df) < len(RANDOM_DOCUMENTS) * TEXT_BYTES / 25
    expected = [
        (*row, "found" if row[0] in (7, 8) else None)
        for row in [*RANDOM_DOCUMENTS, (1, "another text")]
    ]
    assert sorted(
        (row.doc_id, row.text, row.finding) for row in joined_df.collect()
    ) == sorted(expected)
