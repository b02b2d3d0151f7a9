import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formbook.llm.context_slices import SLICE_SYMBOLS
from formbook.llm.kernels import context_mixing
from formbook.llm.kernels.context_mixing import SymbolCode, compute_symbol_costs
from formbook.llm.language_model import CORPUS_WEIGHT, score_documents
from formbook.llm.parcels import FAN_OUT, joined, pack_for_shuffle, unpack
from tests.llm.plain_language_model import compute_text_bits, tokenize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_all,
    create_documents_df,
    generate_text,
)

WORDS = sorted(set(generate_text(0, 300).split()))


def generate_sentence(seed: int, size: int = 120) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    steps = np.random.default_rng(seed).choice([1, 17, 40], size)
    return " ".join(WORDS[index % len(WORDS)] for index in np.cumsum(steps))


TRAINING = [
    *((doc_id, generate_sentence(doc_id)) for doc_id in range(400)),
    *EDGE_CASE_DOCUMENTS,
]
HELD_OUT = [
    (500, generate_sentence(500)),
    (501, " ".join(generate_sentence(500).split()[::-1])),
    (502, generate_sentence(500).upper().replace(" ", "\n ")),
    (503, np.random.default_rng(0).bytes(300).hex(" ", 4)),
    (504, f"words zyxqw {WORDS[0]} zyxqw one words zyxqw"),
]
# The corpus is skewed towards one word, one bigram and one text, and its held-out split towards one word.
SKEWED_DOCUMENTS = [
    *(
        (doc_id, f"{generate_text(doc_id, 60).replace(' ', ' the ')} {'to be ' * 30}")
        for doc_id in range(20)
    ),
    *((doc_id, None) for doc_id in range(100, 300)),
    (505, "zz " * 700),
    *HELD_OUT,
]
MULTI_SLICE_DOCUMENTS = [
    *(
        (doc_id, generate_sentence(doc_id, SLICE_SYMBOLS // 95))
        for doc_id in range(200)
    ),
    *HELD_OUT,
]


def is_training_doc(doc_id: int | None) -> bool:
    return doc_id not in range(500, 600)


def score_rows(spark, rows, partitions=None, **options):
    docs_df = (
        create_documents_df(spark, rows).repartition(partitions)
        if partitions
        else create_documents_df(spark, rows)
    )
    return score_documents(
        docs_df, F.expr("doc_id IS NULL OR doc_id NOT BETWEEN 500 AND 599"), **options
    )


def assert_bits_match_reference(actual, rows, slice_symbols=SLICE_SYMBOLS) -> int:
    def compute_salt(doc_id: int | None) -> int:
        return (
            42
            if doc_id is None
            else xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        )

    bits, n_slices = compute_text_bits(
        [
            (text, is_training_doc(doc_id), compute_salt(doc_id))
            for doc_id, text in rows
        ],
        slice_symbols,
    )
    expected = {doc_id: doc_bits for (doc_id, _), doc_bits in zip(rows, bits)}
    assert {row.doc_id: row.bits for row in actual} == pytest.approx(
        expected, rel=1e-3, abs=1e-3
    )
    return n_slices


@pytest.fixture(scope="module")
def results(spark):
    return collect_all(
        spark,
        mixed=lambda: score_rows(spark, TRAINING + HELD_OUT),
        reordered=lambda: score_rows(
            spark, HELD_OUT[:3] + TRAINING[::-1], partitions=11
        ),
        sliced=lambda: score_rows(spark, MULTI_SLICE_DOCUMENTS),
        untrained=lambda: score_documents(
            create_documents_df(spark, [(1, None), (2, "abc")]),
            F.lit(None).cast("boolean"),
        ),
        empty=lambda: score_documents(create_documents_df(spark, [])),
    )


def test_unigram_scores_match_brute_force(results):
    counts = Counter(token for _, text in TRAINING for token in tokenize(text))
    texts = dict(TRAINING + HELD_OUT)
    denominator = counts.total() + len(counts) + 1
    assert Counter(row.doc_id for row in results["mixed"]) == Counter(
        doc_id for doc_id, _ in TRAINING + HELD_OUT
    )
    for row in results["mixed"]:
        token_counts = [counts[token] for token in tokenize(texts[row.doc_id])]
        assert row[1:5] == (
            is_training_doc(row.doc_id),
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            counts.total(),
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10((count + 1) / denominator) for count in token_counts)
        )


def test_bits_match_bitwise_mixing_reference(results):
    assert_bits_match_reference(results["mixed"], TRAINING + HELD_OUT)


def test_global_counts_are_shared_across_slices_with_default_settings(results):
    assert assert_bits_match_reference(results["sliced"], MULTI_SLICE_DOCUMENTS) == 3


def test_splitting_hot_contexts_and_forwarding_batches_preserves_counts(
    spark, monkeypatch
):
    monkeypatch.setattr("formbook.llm.parcels.FAN_OUT", 7)
    monkeypatch.setattr("formbook.llm.context_slices.PARCELS_PER_SUM", 0)
    assert (
        assert_bits_match_reference(
            score_rows(spark, SKEWED_DOCUMENTS, slice_symbols=400).collect(),
            SKEWED_DOCUMENTS,
            400,
        )
        > 15
    )


def test_shuffle_batch_count_and_size_are_bounded_for_any_key_cardinality():
    rng = np.random.default_rng(0)
    for n_keys in (3, FAN_OUT, 10**7):
        records = [
            rng.integers(n_keys, size=50_000),
            np.arange(50_000) + 2**40,
            rng.integers(300, size=50_000),
        ]
        batches = pack_for_shuffle(records, n_keys)
        keys, record_ids, values = joined(map(unpack, batches["packed"].to_pylist()))
        assert len(batches) <= FAN_OUT and batches.nbytes < 8 * 50_000
        assert (
            np.stack([keys, record_ids, values])[:, np.argsort(record_ids)]
            == np.stack(records)
        ).all()


def compute_costs_after_training() -> np.ndarray:
    """Train on a symbol sequence, then compute the cost of every symbol in a small code given a two-symbol context."""
    code = SymbolCode((0, 1, 2, 3) * 4)
    sequence = np.cumsum(np.random.default_rng(0).choice([1, 17], 3000)) % code.size
    symbols = np.append(sequence[2:], range(code.size))
    is_training = np.arange(len(sequence) - 2 + code.size) < len(sequence) - 2
    history = [
        np.append(sequence[2 - lag : -lag], [sequence[2 - lag]] * code.size)
        for lag in (1, 2)
    ]
    return compute_symbol_costs(
        code,
        symbols,
        history,
        is_training,
        [np.unique(sequence[2:], return_counts=True)],
    )


def test_symbol_probabilities_sum_to_one(monkeypatch):
    monkeypatch.setattr(context_mixing, "FIRST_UPDATE", 10**6)
    assert np.exp2(-compute_costs_after_training()[-60:]).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_online_learning_reduces_cost_of_later_bits():
    rng = np.random.default_rng(0)
    context_counts = np.float32([[1000], [2]]).repeat(50_000, axis=1)
    noisy_counts = np.float32([np.full(50_000, 500), rng.integers(3, size=50_000)])
    adaptive_costs, fixed_costs = (
        context_mixing.Mixer(2).price(
            context_counts, noisy_counts, np.full(50_000, rate)
        )
        for rate in (1.0, 0.0)
    )
    assert (adaptive_costs[:64] == fixed_costs[:64]).all() and adaptive_costs[
        -10_000:
    ].mean() < 1.02 < 1.15 < fixed_costs[-10_000:].mean()


def test_beats_unigram_baseline_on_held_out_text_and_penalises_reversed_or_random_text(
    results,
):
    rows_by_id = {row.doc_id: row for row in results["mixed"]}
    assert all(0 < row.bits < math.inf for row in rows_by_id.values())
    assert rows_by_id[500].log10_probability > rows_by_id[500].unigram_score / 2
    assert rows_by_id[501].bits > 2 * rows_by_id[500].bits == 2 * rows_by_id[502].bits
    assert (
        rows_by_id[503].bits_per_byte
        > 3.5
        > 1
        > rows_by_id[500].bits_per_byte
        == rows_by_id[500].bits / (len(generate_sentence(500)) + 1)
    )
    assert rows_by_id[9001].bits == rows_by_id[9002].bits == rows_by_id[9003].bits


def test_training_and_held_out_texts_have_similar_cost(results):
    bits_by_id = {row.doc_id: row.bits for row in results["mixed"]}
    assert np.mean([bits_by_id[doc_id] for doc_id in range(400)]) == pytest.approx(
        bits_by_id[500], rel=0.1
    )


def test_scores_are_independent_of_row_order_and_other_held_out_rows(results):
    assert set(results["reordered"]) == {
        row for row in results["mixed"] if row.doc_id not in (503, 504)
    }


def test_untrained_model_uses_uniform_bit_costs_and_empty_input_returns_no_rows(
    results,
):
    escape_bits = 5
    byte_bits = 8
    no_repeat_bits = math.log2(1 + 1 / CORPUS_WEIGHT)
    expected = [
        escape_bits + byte_bits,
        2 * escape_bits + 5 * byte_bits + no_repeat_bits,
    ]
    assert [row.bits for row in sorted(results["untrained"])] == pytest.approx(expected)
    assert results["empty"] == []
