"""Outsize groups are shared between tasks, and get the answers that a plain window gives."""

import pytest
from pyspark.sql import functions as F

from formbook.catalog import JOBS
from formbook.operators.windows import (
    BEFORE,
    THROUGH,
    WHOLE,
    Framed,
    with_window_aggregates,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.runs import get_executed_plan

PYTHON_AGGREGATES = {F.count: len, F.sum: sum, F.min: min, F.max: max}
FRAME_ENDS = {"before": BEFORE, "through": THROUGH, "whole": WHOLE}
PER_RACE_JOBS = [
    "draw_bias",
    "odds_calibration",
    "lengths_behind_winner",
    "results_validation",
    "payout_result_audit",
]


@pytest.fixture(autouse=True)
def small_windows(monkeypatch):
    monkeypatch.setattr("formbook.operators.windows.WINDOW_ROWS", 12)


def test_two_outsize_groups_with_ties_and_nulls_equal_brute_force(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = ["a", None] * 150 + ["b"] * 5
    rows = [
        dict(key=key, place=max(at // 7, 9), value=at * 7 % 41 if at % 3 else None)
        for at, key in enumerate(keys)
    ]
    frames = {
        f"{how.__name__}_{to}": Framed(how, F.col("value"), end)
        for how in PYTHON_AGGREGATES
        for to, end in FRAME_ENDS.items()
    }

    def expected(row: dict, frame: Framed) -> int | None:
        framed = (
            other
            for other in rows
            if other["key"] == row["key"] and other["place"] <= row["place"] + frame.end
        )
        values = [other["value"] for other in framed if other["value"] is not None]
        return (
            PYTHON_AGGREGATES[frame.function](values)
            if values or frame.function is F.count
            else None
        )

    found = with_window_aggregates(
        spark.createDataFrame(rows), ["key"], ["place"], **frames
    )
    assert "Union" in get_executed_plan(found)
    assert_same_rows(
        collect_dicts(found),
        [row | {name: expected(row, frames[name]) for name in frames} for row in rows],
    )
