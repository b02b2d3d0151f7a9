import math
import re
from collections import Counter

import numpy as np
import pytest

from formbook.llm.kernels.inverted_index import Block, BlockMaxIndex, SparseRows
from formbook.llm.kernels.neighbour_votes import apply_calibration, fit_calibration
from formbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from formbook.session import run_concurrently
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    index_by_doc_id,
    collect_all,
    create_documents_df,
    generate_text,
)

# Synthetic placeholders for toxic terms.
INSULTS = ["Grobblik!", "snarfwit", "“blurgh”", "zonkhead,", "quagmuck"]


def generate_doc_text(doc_id: int) -> str:
    insults = np.random.default_rng(doc_id).choice(INSULTS, 3 * (doc_id % 5 == 0))
    return " ".join([generate_text(doc_id, 40 + doc_id % 50), *insults])


ROWS = [
    *((doc_id, generate_doc_text(doc_id)) for doc_id in range(400)),
    *EDGE_CASE_DOCUMENTS,
]
ROWS += [(500, f"{generate_text(1, 30_000)} {generate_doc_text(5)}")]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
LABELS += [
    (0, 0),
    (1, 0),
    (2, None),
    (3, 7),
    (None, 1),
    (777, 1),
    (9001, 0),
    (9002, 0),
    (9007, 0),
]


@pytest.fixture(scope="module")
def models(spark):
    def make_fit_task(rows, labels, **options):
        labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
        return lambda: fit_toxicity(
            create_documents_df(spark, rows), labels_df, **options
        )

    return run_concurrently(
        spark,
        make_fit_task(ROWS, LABELS, examples_per_label=150),
        make_fit_task([], []),
    )


@pytest.fixture(scope="module")
def results(spark, models):
    return collect_all(
        spark,
        scored=lambda: score_toxicity(create_documents_df(spark, ROWS), models[0]),
        kept=lambda: drop_toxic(create_documents_df(spark, ROWS), models[0], 0.3),
        unlabelled=lambda: score_toxicity(create_documents_df(spark, ROWS), models[1]),
        empty=lambda: score_toxicity(create_documents_df(spark, []), models[0]),
    )


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        (matrix > 0).sum(axis=1), np.nonzero(matrix)[1], matrix[matrix > 0]
    )


def build_index(matrix: np.ndarray) -> BlockMaxIndex:
    return BlockMaxIndex(
        [
            Block.of(to_sparse_rows(matrix[start : start + 64]))
            for start in range(0, len(matrix), 64)
        ],
        matrix.shape[1],
    )


def term_frequencies(text: str | None) -> dict[str, float]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    terms = Counter([*words, *(word[:4] for word in words if len(word) > 4)])
    return {term: 1 + math.log(count) for term, count in terms.items()}


def reference_vectors(
    texts: dict[int, str], labels: dict[int, int]
) -> dict[int, dict[str, float]]:
    """Compute each document's L2-normalised, label-weighted TF-IDF vector in plain Python."""
    tf_by_doc = {doc_id: term_frequencies(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for tf in tf_by_doc.values() for term in tf)
    label_counts = Counter(labels.values())
    tf_by_label = [Counter(), Counter()]
    for doc_id, label in labels.items():
        tf_by_label[label].update(tf_by_doc[doc_id])

    def term_weight(term: str) -> float:
        clean_tf, toxic_tf = observed = tf_by_label[0][term], tf_by_label[1][term]
        rate = (clean_tf + toxic_tf) / len(labels)
        g_statistic = 2 * sum(
            freq * math.log(freq / rate / label_counts[label])
            for label, freq in enumerate(observed)
            if freq
        )
        boost = min(g_statistic / 30, 1) ** 3 * (
            toxic_tf * label_counts[0] >= 5 * clean_tf * label_counts[1]
        )
        return (0.01 + boost) * (
            1 + math.log((1 + len(texts)) / (1 + (doc_freqs[term] if rate else 0)))
        )

    vectors = {
        key: {term: value * term_weight(term) for term, value in tf.items()}
        for key, tf in tf_by_doc.items()
    }
    norms = {key: math.hypot(*vector.values()) for key, vector in vectors.items()}
    return {
        key: {term: value / norms[key] for term, value in vector.items()}
        for key, vector in vectors.items()
    }


def test_neighbours_and_scores_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr("formbook.llm.toxicity.BLOCK_SIZE", 16)
    texts = {doc_id: generate_doc_text(doc_id) for doc_id in range(200)} | {
        200: "qqzx wwvk jjpf"
    }
    labels = dict(LABELS[:150])
    docs_df = create_documents_df(spark, list(texts.items()))
    model = fit_toxicity(
        docs_df, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    )
    vectors = reference_vectors(texts, labels)
    scored = index_by_doc_id(score_toxicity(docs_df, model).collect())
    assert scored[200].neighbours == []
    for doc_id, vector in vectors.items():
        cosines = {
            key: sum(
                value * vectors[key].get(term, 0) for term, value in vector.items()
            )
            for key in labels
        }
        nearest = sorted(filter(cosines.get, labels), key=cosines.get, reverse=True)[
            :10
        ]
        expected = [
            (key, pytest.approx(cosines[key], abs=1e-5), labels[key]) for key in nearest
        ]
        assert scored[doc_id].neighbours == expected
        weights = (
            {doc_id: 1}
            if doc_id in labels
            else {key: (1.02 - cosines[key]) ** -2 for key in nearest}
        )
        vote = sum(weight * labels[key] for key, weight in weights.items()) / (
            sum(weights.values()) or 1
        )
        probability = 1 / (1 + math.exp(-model.curve[0] - model.curve[1] * vote))
        assert scored[doc_id].score == pytest.approx(probability, abs=1e-4)


def test_sample_respects_byte_limit_without_truncating_documents(spark):
    labels_df = spark.createDataFrame([*LABELS, (500, 1)], "doc_id long, toxic int")
    doc_ids, example_labels, _ = fit_toxicity(
        create_documents_df(spark, ROWS), labels_df, bytes_per_label=9000
    ).examples.unpack()
    for label in (0, 1):
        assert (
            8000
            < sum(
                len((dict(ROWS)[key] or "").encode())
                for key in doc_ids[example_labels == label]
            )
            <= 9000
        )


def test_search_prunes_blocks_with_low_upper_bound(monkeypatch):
    vectors = np.kron(np.eye(10), np.ones((64, 3))) + 1 / 64
    query_counts = []
    original_products = Block.products
    monkeypatch.setattr(
        Block,
        "products",
        lambda *args: query_counts.append(len(args[1].lengths))
        or original_products(*args),
    )
    indices, _ = build_index(vectors).search(to_sparse_rows(vectors[::64]), 1)
    assert (
        indices.ravel().tolist() == list(range(0, 640, 64)) and sum(query_counts) == 10
    )


def test_block_max_search_matches_full_scan_including_ties():
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.integers(1, 4, (n, 30)) / 4 * (rng.uniform(size=(n, 30)) < 0.08)
        for n in (900, 200)
    )
    indices, products = build_index(vectors).search(to_sparse_rows(queries), 7)
    ranking = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :7]
    assert (products == np.take_along_axis(queries @ vectors.T, ranking, axis=1)).all()
    assert (indices == ranking)[products > 0].all() and (products == 0).any()


@pytest.mark.parametrize("postings_in_step", [1, 50, 1 << 18])
def test_block_products_match_dense_matmul_for_common_and_rare_terms(
    monkeypatch, postings_in_step
):
    monkeypatch.setattr(
        "formbook.llm.kernels.inverted_index.POSTINGS_IN_STEP", postings_in_step
    )
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 401)
    vectors, queries = (
        rng.integers(1, 9, (n, 400)) / 8 * (rng.uniform(size=(n, 400)) < term_probs)
        for n in (300, 90)
    )
    vectors[[0, -1]], queries[[0, 40, -1]] = 0, 0
    assert (
        Block.of(to_sparse_rows(vectors)).products(to_sparse_rows(queries), 400)
        == queries @ vectors.T
    ).all()


def test_merged_blocks_match_single_block_of_same_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 9, (150, 40)) / 8 * (rng.uniform(size=(150, 40)) < 0.05)
    vectors[64:128] = 0
    assert all(
        map(
            np.array_equal,
            Block.joined(build_index(vectors).blocks),
            Block.of(to_sparse_rows(vectors)),
        )
    )
    assert Block.joined(build_index(vectors[64:128]).blocks).size == 64


def test_near_ties_are_ranked_without_precision_loss():
    rng = np.random.default_rng(0)
    vectors = (rng.integers(1 << 19, 1 << 20, 200) + rng.integers(0, 2, (300, 200))) / (
        1 << 24
    )
    queries = rng.integers(1, 1 << 20, (300, 200)) / (1 << 24)
    indices, products = build_index(vectors).search(to_sparse_rows(queries), 5)
    assert (
        indices == np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert (products == np.take_along_axis(queries @ vectors.T, indices, axis=1)).all()


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    votes = rng.uniform(size=20_000)
    probabilities = 1 / (1 + np.exp(3 - 5 * votes))
    curve = fit_calibration(votes, rng.binomial(1, probabilities), np.ones(len(votes)))
    assert np.abs(apply_calibration(votes, curve) - probabilities).max() < 0.02


def test_classifies_unlabelled_documents_using_full_text(results):
    assert len(results["scored"]) == len(ROWS) and all(
        0 <= row.score <= 1 for row in results["scored"]
    )
    assert {row.doc_id for row in results["scored"] if row.score >= 0.3} == {
        *range(0, 400, 5),
        500,
    }


def test_evidence_lists_terms_and_nearest_labelled_examples(results):
    scored = {row.doc_id: row for row in results["scored"]}
    assert scored[395].terms and all(
        term in " ".join(INSULTS).lower() for term in scored[395].terms
    )
    cosines = [neighbour.cosine for neighbour in scored[395].neighbours]
    assert cosines == sorted(cosines, reverse=True) and scored[395].neighbours[
        0
    ].doc_id in range(0, 300, 5)
    assert (
        scored[9001].neighbours == []
        and scored[9001][1:] == scored[9002][1:] == scored[9003][1:]
    )
    assert scored[None][1:] == scored[9007][1:]


def test_examples_are_capped_but_idf_uses_all_rows(models):
    doc_ids, _, _ = models[0].examples.unpack()
    assert 200 < len(doc_ids) <= 150 + 60
    doc_freq = sum("snarfwit" in (text or "") for _, text in ROWS)
    idf = models[0].idf.unpack()[
        models[0].vocabulary.unpack().to_pylist().index("snarfwit")
    ]
    assert idf == pytest.approx(1 + math.log((1 + len(ROWS)) / (1 + doc_freq)))


def test_drop_toxic_keeps_clean_rows_unchanged(results):
    clean_rows = [
        (*row, *["clash"] * len(CLASHING_COLUMNS))
        for row in ROWS
        if row[0] not in {*range(0, 400, 5), 500}
    ]
    assert sorted(map(tuple, results["kept"]), key=repr) == sorted(clean_rows, key=repr)


def test_detects_toxicity_from_few_labels_without_false_positives(spark):
    # The second language and all toxic terms are synthetic.
    def generate_foreign_text(seed: int, toxic_terms: str = "") -> str:
        return " ".join(
            [*(f"ü{word}" for word in generate_text(seed, 60).split()), toxic_terms]
        )

    toxic_rows = [
        (600, generate_foreign_text(600, "wrakzul wrakzen")),
        (601, generate_foreign_text(601, "wrakzig wrakzul")),
    ]
    toxic_rows += [(602, f"{generate_text(602, 60)} flumpdork")]
    clean_rows = [(doc_id, generate_foreign_text(doc_id)) for doc_id in range(610, 650)]
    unlabelled_rows = [
        (603, generate_foreign_text(603, "wrakzul wrakzor")),
        (604, toxic_rows[2][1].upper()),
    ]
    labels = [
        *LABELS,
        *((doc_id, 1) for doc_id, _ in toxic_rows),
        *((doc_id, 0) for doc_id, _ in clean_rows[:20]),
    ]
    docs_df = create_documents_df(
        spark, ROWS + toxic_rows + clean_rows + unlabelled_rows
    )
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs_df, model).where("score >= 0.3").collect()
    }
    assert flagged_ids == {*range(0, 400, 5), 500, *range(600, 605)}


def test_no_labels_yield_zero_scores_and_empty_input_yields_no_rows(results):
    assert [row.score for row in results["unlabelled"]] == [0] * len(ROWS) and results[
        "empty"
    ] == []
