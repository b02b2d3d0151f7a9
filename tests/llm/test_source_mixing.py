from collections import Counter

import numpy as np
import pytest

from formbook.llm.kernels.cube_method import run_flight_phase, run_landing_phase
from formbook.llm.source_mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    index_by_doc_id,
    collect_all,
    create_documents_df,
    texts_by_id,
)

ROWS = [
    *((doc_id, "w " * (1 + doc_id**2 % 97)) for doc_id in range(20_000)),
    *EDGE_CASE_DOCUMENTS,
]
ROWS = [row for i, row in enumerate(ROWS) if not 9000 < i < 9010]
SOURCE_CYCLE = ["hot", "Z", "hot", "é", "hot", None, "hot", "", "hot", "a"]
SOURCES = {doc_id: SOURCE_CYCLE[(doc_id or 0) % 10] for doc_id, _ in ROWS}
SOURCES |= {9001: "wordless", 9002: "wordless"}
SETTINGS = {
    "weighting": cyclic_weights([5, 2, 1]),
    "budget_share": 1.5,
    "max_epochs": 2,
}


def expected_targets(sizes: Counter) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, targets = (
        {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted_sources)},
        1.5 * sizes.total(),
        {},
    )
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def results(spark):
    def create_corpus_df(rows):
        return create_documents_df(
            spark, rows, source=[SOURCES[doc_id] for doc_id, _ in rows]
        )

    return collect_all(
        spark,
        plan=lambda: plan_mix(create_corpus_df(ROWS), **SETTINGS),
        mixed=lambda: mix_sources(
            create_corpus_df(ROWS[::-1]).repartition(11), **SETTINGS
        ).select("doc_id", "copies"),
        named=lambda: plan_mix(
            create_corpus_df(ROWS[:200]),
            named_weights({"a": 1, None: 1}),
            budget_share=9,
            max_epochs=3,
        ),
        empty=lambda: plan_mix(create_corpus_df([]), **SETTINGS),
    )


@pytest.mark.parametrize(
    "sizes", [[900, 400, 70, 60, 30, 9, 5, 5, 1, 0], [7] * 10, [50] + [3] * 9]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probabilities, rng = (
        np.array(sizes),
        np.linspace(0.15, 0.8, 10),
        np.random.default_rng(0),
    )
    samples = np.array(
        [run_flight_phase(probabilities, sizes, 2, rng) for _ in range(600)]
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples.sum(axis=1) == pytest.approx(
        probabilities.sum()
    ) and samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.07)


def test_landing_phase_picks_rounding_closest_to_totals():
    assert run_landing_phase(
        np.array([1, 0.5, 0.5, 0.75, 0]), np.array([9, 100, 60, 40, 9])
    ).tolist() == [1, 0, 1, 1, 0]


def test_sources_meet_word_and_document_targets(results):
    plan = index_by_doc_id(results["plan"])
    texts = texts_by_id(ROWS)
    sizes = Counter()
    assert {doc_id: row["size"] for doc_id, row in plan.items()} == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    for doc_id, row in plan.items():
        sizes[SOURCES[doc_id]] += row["size"]
    targets = expected_targets(sizes)
    assert (
        0
        < sum(targets[source] == 2 * size > 0 for source, size in sizes.items())
        < len(sizes) - 2
    )
    for source, target in targets.items():
        source_rows, sampling_rate = [
            row for row in plan.values() if row.source == source
        ], target / max(sizes[source], 1)
        assert {(row.source_size, round(row.target, 4)) for row in source_rows} == {
            (sizes[source], round(target, 4))
        }
        assert all(
            abs(row.copies - sampling_rate) < 1
            and row.taken == row.copies * row["size"]
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=max(row["size"] for row in source_rows) / 2
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=2
        )


def test_mix_matches_plan_regardless_of_row_order(results):
    assert Counter(results["mixed"]) == Counter(
        {(row.doc_id, "clash"): row.copies for row in results["plan"]}
    )


def test_unweighted_sources_are_not_sampled_even_with_unused_budget(results):
    assert {(row.source in ("a", None), row.copies) for row in results["named"]} == {
        (True, 3),
        (False, 0),
    }


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
