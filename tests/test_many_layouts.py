"""Tests for matching the column headers of many table layouts in one batch."""

import tracemalloc

import pyarrow as pa

from formbook.operators.assignment import _solve_assignment_batch


def test_materializes_one_cost_matrix_at_a_time():
    costs = [[1000 + abs(row - column) for column in range(100)] for row in range(15)]
    matrices = pa.array([costs] * 100 + [None])
    tracemalloc.start()
    try:
        assignments, (_, peak_bytes) = (
            _solve_assignment_batch(matrices),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert assignments.to_pylist() == [
        dict(places=list(range(15)), cost=15_000)
    ] * 100 + [dict(places=None, cost=None)]
    assert peak_bytes < 1 << 20
