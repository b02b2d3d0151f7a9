"""Tests that compare sketch estimates and confidence intervals with reference values."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from formbook.plans.betting.backtests import bet_return_intervals
from formbook.plans.sketches.estimates import (
    approx_active_horses,
    approx_busiest_urls,
    approx_payout_quantiles,
)
from tests.brute_force.values import group_by, deduplicate_by
from tests.support.compare import collect_dicts
from tests.support.rows import make_capture, result
from tests.support.tables import write_tables


@pytest.fixture(scope="module", autouse=True)
def start_early(runs):
    runs.start(
        [
            bet_return_intervals,
            approx_active_horses,
            approx_busiest_urls,
            approx_payout_quantiles,
        ]
    )


def check_active_horses(rows, tables):
    starts_by_group = defaultdict(list)
    for start in tables.term("starts"):
        for key in product([start["race_id"][:4], "all"], [start["venue"], "all"]):
            starts_by_group[key].append(start)
    assert sorted((row["season"], row["venue"]) for row in rows) == sorted(
        starts_by_group
    )
    for row in rows:
        starts = starts_by_group[row["season"], row["venue"]]
        assert row["starts"] == len(starts)
        for entity in ("horse", "jockey", "trainer"):
            exact_count = len({start[f"known_{entity}"] for start in starts} - {None})
            assert row[f"{entity}s"] == pytest.approx(exact_count, rel=0.05, abs=2)


def check_busiest_urls(rows, tables):
    captures = deduplicate_by(tables["race_pages"], "capture_id")
    captures_by_week = group_by(
        captures,
        lambda row: row["fetched_at"].date() - timedelta(row["fetched_at"].weekday()),
    )
    reported = {(row["week_start"], row["url"]): row for row in rows}
    assert len(reported) == len(rows)
    for week, week_captures in captures_by_week.items():
        for url, exact_count in Counter(
            capture["url"] for capture in week_captures
        ).items():
            if row := reported.pop((week, url), None):
                assert (
                    exact_count
                    >= 0.005 * len(week_captures)
                    >= abs(row["captures"] - exact_count)
                )
                assert row["week_captures"] == len(week_captures)
            else:
                assert exact_count < 0.01 * len(week_captures)
    assert not reported


def test_distinct_counts_are_within_five_percent(runs, tables):
    check_active_horses(runs[approx_active_horses].rows, tables)


def test_reports_frequent_urls_and_excludes_infrequent_urls(runs, tables):
    check_busiest_urls(runs[approx_busiest_urls].rows, tables)


def test_sketch_error_bounds_hold_beyond_capacity(spark, tmp_path):
    urls = (
        [f"quiet{i}" for i in range(20_000)]
        + ["polled"] * 10_000
        + ["busy"] * 306
        + ["brisk"] * 150
    )
    tables = write_tables(
        tmp_path,
        race_pages=[make_capture("", "root", None, url=url) for url in urls],
        result_rows=[result(f"202{i % 3}01010101", i) for i in range(20_000)],
    )
    check_busiest_urls(
        collect_dicts(approx_busiest_urls(spark, tables.data_dir)), tables
    )
    check_active_horses(
        collect_dicts(approx_active_horses(spark, tables.data_dir)), tables
    )


def test_quantiles_are_observed_values_within_rank_error(runs, tables):
    amounts = defaultdict(list)
    for payout in tables.term("valid_payouts"):
        for season in (payout["race_id"][:4], "all"):
            amounts[payout["bet_type"], season].append(payout["yen"])
    rows = runs[approx_payout_quantiles].rows
    assert sorted((row["bet_type"], row["season"]) for row in rows) == sorted(amounts)
    for row, percentile in product(rows, (50, 90, 99)):
        group = np.array(amounts[row["bet_type"], row["season"]])
        estimate = row[f"p{percentile}_yen"]
        assert row["payouts"] == len(group) and estimate in group
        assert (
            np.mean(group < estimate) - 0.005
            <= percentile / 100
            <= np.mean(group <= estimate) + 0.005
        )


def test_intervals_match_per_bet_bootstrap(runs, tables):
    win_payouts = {
        (row["race_id"], *row["legs"]): row["yen"]
        for row in tables.term("valid_payouts")
        if row["bet_type"] == "単勝"
    }
    settled_race_ids = {race_id for race_id, _ in win_payouts}
    starters = [
        row
        for row in tables.term("result_runners")
        if row["started"] and row["race_id"] in settled_race_ids
    ]
    bets_by_popularity = group_by(
        (row for row in starters if row["popularity"] is not None), "popularity"
    )
    rows = runs[bet_return_intervals].rows
    assert sorted(row["popularity"] for row in rows) == sorted(bets_by_popularity)
    for row in rows:
        returns = [
            win_payouts.get((bet["race_id"], bet["horse_no"]), 0)
            for bet in bets_by_popularity[row["popularity"]]
        ]
        rates = (
            np.random.default_rng(0).choice(returns, (20_000, len(returns))).sum(axis=1)
            / len(returns)
            / 100
        )
        quantiles = np.quantile(rates, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf")
        assert (row["bets"], row["return_rate"]) == (
            len(returns),
            pytest.approx(np.mean(returns) / 100),
        )
        assert (
            quantiles[0] <= row["rate_low"] <= quantiles[1]
            and quantiles[2] <= row["rate_high"] <= quantiles[3]
        )
