from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from formbook.session import run_concurrently
from formbook.workspace import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

# Nonsense words serve as placeholders for toxic language.
TOXIC = [
    (doc_id, f"{generate_text(doc_id, 50)} grobblik snarfwit") for doc_id in range(40)
]
CLEAN = [
    (doc_id, generate_text(doc_id, 2000 if doc_id == 101 else 60))
    for doc_id in range(100, 300)
]
EXACT_COPY = (400, CLEAN[0][1].replace(" ", "\n"))
NEAR_COPY = (401, CLEAN[1][1].upper() + " more")
ROWS = [*TOXIC, *CLEAN, EXACT_COPY, NEAR_COPY, *EDGE_CASE_DOCUMENTS]
LABELS = [
    *((doc_id, 1) for doc_id in range(30)),
    *((doc_id, 0) for doc_id in range(100, 250)),
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    def write_tables(rows, labels) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        sources = [["web", None, "books"][(doc_id or 0) % 3] for doc_id, _ in rows]
        create_documents_df(spark, rows, source=sources).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return str(data_dir)

    def collect_stage_outputs(data_dir: str) -> dict[str, list]:
        docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
        rows_by_stage = {"input": docs_df.collect()}
        for name, stage in corpus_pipeline.STAGES:
            docs_df = materialize(stage(spark, docs_df, data_dir))
            rows_by_stage[name] = docs_df.collect()
        return rows_by_stage

    full_dir = write_tables(ROWS, LABELS)
    empty_dir = write_tables([], [])
    stage_outputs, empty_df = run_concurrently(
        spark,
        partial(collect_stage_outputs, full_dir),
        partial(corpus_pipeline.run, spark, empty_dir),
    )
    return stage_outputs | {"empty": empty_df.collect()}


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_each_filter_removes_only_expected_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == Counter(range(40))
    assert ids(outputs["toxicity"]) - ids(outputs["exact_dedup"]) == {
        400: 1,
        9002: 1,
        9007: 2,
        None: 1,
    }
    assert ids(outputs["exact_dedup"]) - ids(outputs["simhash_near_dedup"]) == {
        401: 1,
        9003: 1,
    }


def test_intermediate_stages_preserve_row_values_and_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert set(outputs[name]) <= set(outputs["input"])
        assert list(outputs[name][0].asDict()) == list(outputs["input"][0].asDict())


def test_source_mixing_upsamples_documents_and_every_copy_is_encoded(outputs):
    assert set(ids(outputs["source_mixing"]).values()) == {1, 2}
    assert set(ids(outputs["source_mixing"])) <= set(ids(outputs["simhash_near_dedup"]))
    assert ids(outputs["sentencepiece"]) == ids(outputs["source_mixing"])
    assert all(row.round_trip for row in outputs["sentencepiece"])


def test_empty_corpus_returns_no_rows(outputs):
    assert outputs["empty"] == []
