"""Tests for the model jobs: holdout accuracy, data leakage, and stake and payout calculations."""

import re
from collections import Counter
from itertools import combinations, permutations
from math import log, prod
from operator import itemgetter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from formbook.catalog import JOBS_BY_TOPIC
from formbook.plans.models.anomalies import (
    _estimate_payout_yen,
    fit_price_line,
    payout_anomalies,
)
from formbook.plans.models.choice import fit_choice_model
from formbook.plans.models.forecasts import finish_order_model, win_probability_model
from formbook.plans.models.race_time import race_time_model
from formbook.plans.models.running_styles import _fit_centroids, running_style_clusters
from formbook.plans.models.walk_forward import (
    multi_bet_staking_backtest,
    value_bet_walk_forward,
)
from tests.brute_force.values import group_by, omit
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.rows import FIRST_GENERATED_ID
from tests.support.runs import JobRuns, job_name
from tests.support.tables import write_tables

runner_key = itemgetter("race_id", "horse_no")
CUTOFF_DATE = "20250501"


@pytest.fixture(scope="module", autouse=True)
def start_early(runs):
    runs.start(JOBS_BY_TOPIC["models"])


@pytest.fixture(scope="module")
def places(tables):
    return {runner_key(row): row["place"] for row in tables.term("result_runners")}


@pytest.fixture(scope="module")
def card_odds(tables):
    return {
        (row["race_id"], row["runner_no"]): row["odds"]
        for row in tables.term("card_runners")
    }


@pytest.fixture(scope="module")
def paid(tables):
    return {
        (row["bet_type"], row["race_id"], *row["legs"]): row["yen"]
        for row in tables.term("valid_payouts")
    }


def compute_holdout_losses(rows, is_winner, card_odds):
    """Return the mean log loss of the model and of the market odds over races with a single winner.

    Also assert that each race's win probabilities are positive and sum to one.
    """
    model_losses, market_losses = [], []
    for race in group_by(rows, "race_id").values():
        assert min(row["win_probability"] for row in race) > 0
        assert sum(row["win_probability"] for row in race) == pytest.approx(1)
        winners = [row for row in race if is_winner(runner_key(row))]
        if len(winners) == 1:
            implied_probs = {
                row["horse_no"]: 1 / (card_odds[runner_key(row)] or 20) for row in race
            }
            model_losses.append(-log(winners[0]["win_probability"]))
            market_losses.append(
                -log(
                    implied_probs[winners[0]["horse_no"]] / sum(implied_probs.values())
                )
            )
    assert len(model_losses) >= 50
    return fmean(model_losses), fmean(market_losses)


def test_win_probability_log_loss_is_comparable_to_market_odds(runs, places, card_odds):
    run = runs[win_probability_model]
    assert sorted(map(runner_key, run.rows)) == sorted(
        key for key in card_odds if key[0] >= "2025"
    )
    model_loss, market_loss = compute_holdout_losses(
        run.rows, lambda key: places.get(key) == 1, card_odds
    )
    assert model_loss <= 1.05 * market_loss
    (report,) = run.stored("reports/held_out_loss")
    assert (report["model_loss"], report["card_odds_loss"]) == pytest.approx(
        (model_loss, market_loss)
    )
    assert model_loss < report["equal_chances_loss"]


def test_finish_order_model_ranks_most_pairs_correctly(runs, places, card_odds):
    run, concordant = runs[finish_order_model], []
    assert sorted(map(runner_key, run.rows)) == sorted(
        key for key in card_odds if key[0] >= "2025"
    )
    for race in group_by(
        sorted(run.rows, key=itemgetter("predicted_rank")), "race_id"
    ).values():
        assert [row["predicted_rank"] for row in race] == list(range(1, len(race) + 1))
        finishes = filter(None, (places.get(runner_key(row)) for row in race))
        concordant += [
            first < second
            for first, second in combinations(finishes, 2)
            if first != second
        ]
    assert fmean(concordant) >= 0.55
    (report,) = run.stored("reports/held_out_order")
    assert (report["pairs"], report["in_order"]) == (len(concordant), sum(concordant))


def test_race_time_mae_is_comparable_to_course_mean_baseline(runs, tables):
    timed_rows = [
        row
        for row in tables.term("horse_histories")
        if row["course"] and row["seconds"]
    ]
    train_rows = [row for row in timed_rows if row["run_date"].year < 2025]
    course_means = {
        course: fmean(row["seconds"] for row in rows)
        for course, rows in group_by(train_rows, "course").items()
    }
    global_mean = fmean(row["seconds"] for row in train_rows)
    run = runs[race_time_model]
    assert (
        len(run.rows) == len(timed_rows) - len(train_rows)
        and min(row["predicted_seconds"] for row in run.rows) > 0
    )
    model_mae = fmean(
        abs(row["predicted_seconds"] - row["seconds"]) for row in run.rows
    )
    baseline_mae = fmean(
        abs(course_means.get(row["course"], global_mean) - row["seconds"])
        for row in run.rows
    )
    assert model_mae <= 1.1 * baseline_mae
    (report,) = run.stored("reports/held_out_error")
    assert (report["model_error"], report["baseline_error"]) == pytest.approx(
        (model_mae, baseline_mae)
    )


def compute_running_positions(tables):
    starts = tables.term("starts")
    field_sizes = Counter(row["race_id"] for row in starts)
    valid_starts = [
        row
        for row in starts
        if re.fullmatch("[0-9]{1,2}([ -][0-9]{1,2})*", row["passing_order"] or "")
    ]
    for horse_id, rows in group_by(
        (row for row in valid_starts if row["place"]), "known_horse"
    ).items():
        relative_positions = [
            [
                int(pos) / field_sizes[row["race_id"]]
                for pos in re.split("[ -]", row["passing_order"])
            ]
            for row in rows
        ]
        if horse_id and len(rows) > 1:
            mean_early, mean_late = (
                fmean(corners[i] for corners in relative_positions) for i in (0, -1)
            )
            yield dict(
                horse_id=horse_id,
                starts=len(rows),
                mean_early=mean_early,
                mean_late=mean_late,
            )


def test_running_style_clusters_have_lower_inertia_than_quartile_bins(runs, tables):
    def compute_inertia(groups):
        points = [
            np.array([(row["mean_early"], row["mean_late"]) for row in group])
            for group in groups
        ]
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in points)

    run = runs[running_style_clusters]
    assert_same_rows(
        (omit(row, "style_no") for row in run.rows), compute_running_positions(tables)
    )
    clusters = [rows for _, rows in sorted(group_by(run.rows, "style_no").items())]
    early_means = [fmean(row["mean_early"] for row in rows) for rows in clusters]
    assert len(clusters) == len(run.stored("centres")) == 4 and early_means == sorted(
        early_means
    )
    assert compute_inertia(clusters) <= 0.95 * compute_inertia(
        np.array_split(sorted(run.rows, key=itemgetter("mean_early", "horse_id")), 4)
    )


def test_most_payouts_are_close_to_expected_amount(runs, tables):
    runners_with_odds = {
        runner_key(row) for row in tables.term("result_runners") if row["odds"]
    }
    horse_payouts = [
        row for row in tables.term("valid_payouts") if row["bet_type"] != "枠連"
    ]
    expected_ids = [
        row["row_id"]
        for row in horse_payouts
        if all((row["race_id"], leg) in runners_with_odds for leg in row["legs"])
    ]
    run = runs[payout_anomalies]
    assert sorted(row["row_id"] for row in run.rows) == sorted(expected_ids)
    assert all(
        row["suspicious"] != (0.1 <= row["payout_yen"] / row["expected_yen"] <= 10)
        for row in run.rows
    )
    assert {row["suspicious"] for row in run.rows if row["payout_yen"] > 10**10} == {
        True
    }
    assert_same_rows(
        run.stored("review"), [row for row in run.rows if row["suspicious"]]
    )
    # Generated edge-case rows have arbitrary amounts, so evaluate the fit on the original sample rows only.
    for rows in group_by(
        (row for row in run.rows if row["row_id"] < FIRST_GENERATED_ID), "bet_type"
    ).values():
        assert (
            fmean(0.5 <= row["payout_yen"] / row["expected_yen"] <= 2 for row in rows)
            >= 0.8
        )
        assert fmean(row["suspicious"] for row in rows) <= 0.03


def test_value_bets_require_positive_expected_value_and_settle_from_payouts(
    runs, card_odds, paid
):
    run = runs[value_bet_walk_forward]
    first_year = min(card_odds)[0][:4]
    eligible_race_ids = {
        key[1] for key in paid if key[0] == "単勝" and key[1][:4] > first_year
    }
    assert sorted(map(runner_key, run.rows)) == sorted(
        key for key, odds in card_odds.items() if odds and key[0] in eligible_race_ids
    )
    for row in run.rows:
        is_value_bet = row["win_probability"] * card_odds[runner_key(row)] > 1
        assert (row["stake_yen"], row["returned_yen"]) == (
            100 * is_value_bet,
            paid.get(("単勝", *runner_key(row)), 0) * is_value_bet,
        )
    model_loss, market_loss = compute_holdout_losses(
        run.rows, lambda key: ("単勝", *key) in paid, card_odds
    )
    assert model_loss <= 1.05 * market_loss
    assert sum(year["stake_yen"] for year in run.stored("reports/years")) == sum(
        row["stake_yen"] for row in run.rows
    )


def compute_ticket_probabilities(race: list[dict]) -> Counter:
    """Return the probability of each ticket on the top four runners, summed over its winning finish orders."""
    ticket_probs = Counter()
    race_id = race[0]["race_id"]
    runners = [row for row in race if 0 <= row["horse_no"] <= 99]
    runners.sort(key=lambda row: (-round(row["win_probability"], 12), row["horse_no"]))
    for num_legs, ordered_bet, unordered_bet in [
        (2, "馬単", "馬連"),
        (3, "3連単", "3連複"),
    ]:
        for order in permutations(runners, num_legs):
            win_probs, horse_nos = (
                [row[name] for row in order] for name in ("win_probability", "horse_no")
            )
            order_prob = prod(
                p / max(p, 1 - sum(win_probs[:i])) for i, p in enumerate(win_probs)
            )
            ticket_probs[ordered_bet, race_id, *horse_nos] += order_prob
            ticket_probs[unordered_bet, race_id, *sorted(horse_nos)] += order_prob
            for pair in (
                combinations(sorted(horse_nos), 2)
                if num_legs == min(3, len(runners))
                else ()
            ):
                ticket_probs["ワイド", race_id, *pair] += order_prob
    top_horse_nos = {row["horse_no"] for row in runners[:4]}
    return Counter(
        {
            ticket: prob
            for ticket, prob in ticket_probs.items()
            if top_horse_nos.issuperset(ticket[2:])
        }
    )


@pytest.mark.parametrize("opening", [1_000_000, 20_000])
def test_staking_backtest_matches_sequential_simulation(
    spark, tables, runs, paid, opening
):
    offered_bets = {key[:2] for key in paid}
    bankrolls = [opening]
    expected = []
    played = True
    for race_id, race in sorted(
        group_by(runs[value_bet_walk_forward].rows, "race_id").items()
    ):
        probs = Counter(
            {
                ticket: prob
                for ticket, prob in compute_ticket_probabilities(race).items()
                if ticket[:2] in offered_bets
            }
        )
        shares = {
            ticket: round(50 * prob / probs.total(), 6)
            for ticket, prob in probs.items()
        }
        if units := +Counter(
            {ticket: int(share + 0.5) for ticket, share in shares.items()}
        ):
            before, stake = bankrolls[-1], 100 * units.total()
            played = played and stake <= before
            returned = sum(
                count * paid.get(ticket, 0) for ticket, count in units.items()
            )
            bankrolls.append(after := before - stake + returned)
            bankroll_fields = dict(
                bankroll_before_yen=before,
                bankroll_after_yen=after,
                drawdown=1 - after / max(bankrolls),
            )
            expected.append(
                dict(
                    race_id=race_id,
                    race_year=int(race_id[:4]),
                    tickets=len(units),
                    hits=len(units.keys() & paid),
                )
                | dict(stake_yen=stake, returned_yen=returned, played=played)
                | (bankroll_fields if played else dict.fromkeys(bankroll_fields))
            )
    if opening == 1_000_000:
        assert len({row["race_year"] for row in expected if row["played"]}) > 1
        assert_same_rows(runs[multi_bet_staking_backtest].rows, expected)
    else:
        low_bankroll_df = multi_bet_staking_backtest(
            spark, tables.data_dir, bankroll_yen=opening, stake_share=0.25
        )
        assert not played
        assert_same_rows(collect_dicts(low_bankroll_df), expected)


@pytest.fixture(scope="module")
def rewritten_future(spark, tables, pool, selected_jobs, tmp_path_factory):
    """Run the jobs on tables with reversed row order and altered outcomes from ``CUTOFF_DATE`` onward."""

    def force_dead_heat(row):
        return {"finish": "1"}

    def alter_combination(row):
        return {
            "combination": row["combination"]
            and row["combination"].translate(str.maketrans("1234", "2341"))
        }

    def alter_race_times(row):
        override = {"race_time": "3:33.3"}
        past_runs = row["past_runs"] or []
        return {
            "past_runs": [
                run | override if run and run["race_time"] and is_future(run) else run
                for run in past_runs
            ]
        }

    def is_future(run):
        return CUTOFF_DATE <= f"20{run['date']}".replace("/", "") < "2026"

    transforms = {
        "result_rows": force_dead_heat,
        "payout_rows": alter_combination,
        "card_rows": alter_race_times,
    }
    altered_tables = write_tables(
        tmp_path_factory.mktemp("future"),
        **{
            name: [
                row | transform(row) if row["race_id"] >= CUTOFF_DATE else row
                for row in reversed(tables[name])
            ]
            for name, transform in transforms.items()
        },
    )
    job_runner = JobRuns(
        spark, altered_tables.data_dir, tmp_path_factory.mktemp("outputs"), pool
    )
    job_runner.start(selected_jobs)
    return job_runner


@pytest.mark.parametrize(
    "job",
    [
        win_probability_model,
        finish_order_model,
        value_bet_walk_forward,
        race_time_model,
    ],
    ids=job_name,
)
def test_forecasts_do_not_leak_same_day_or_future_outcomes(job, runs, rewritten_future):
    def get_date_key(row):
        return row["race_id"][:8] if "race_id" in row else f"{row['run_date']:%Y%m%d}"

    first_altered_date = min(
        get_date_key(row) for row in runs[job].rows if get_date_key(row) >= CUTOFF_DATE
    )
    expected, actual = (
        [
            omit(row, "seconds", "returned_yen")
            for row in job_runner[job].rows
            if get_date_key(row) <= first_altered_date
        ]
        for job_runner in (runs, rewritten_future)
    )
    assert_same_rows(actual, expected)


def test_choice_model_recovers_true_weights_for_each_period(spark):
    rng = np.random.default_rng(2)
    true_weights = np.array([0.8, -0.5])
    features = rng.normal(size=(3000, 5, 2))
    winners = (features @ true_weights + rng.gumbel(size=(3000, 5))).argmax(axis=1)
    rows = [
        (
            race % 3,
            str(race),
            0.0,
            float(horse == winners[race]),
            *map(float, features[race, horse]),
        )
        for race in range(3000)
        for horse in range(5)
    ]
    train_df = spark.createDataFrame(
        rows,
        "period int, race_id string, offset double, credit double, a double, b double",
    )
    model = fit_choice_model(train_df, ["a", "b"], prior_spread=0.3)
    assert all(
        model.weights[period] == pytest.approx(true_weights, abs=0.1)
        for period in range(3)
    )


def test_choice_model_converges_to_large_weights_independently_of_later_periods(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    true_weights = np.array([4.0, -3.0])
    features = rng.normal(size=(6000, 4, 2))
    winners = (features @ true_weights + rng.gumbel(size=(6000, 4))).argmax(axis=1)
    race_ids = np.repeat(np.arange(6000), 4)
    labels = np.eye(4)[winners].ravel()
    a, b = features.reshape(-1, 2).T
    columns = dict(
        period=race_ids % 2, race_id=race_ids, offset=0 * a, credit=labels, a=a, b=b
    )
    train_df = spark.createDataFrame(pa.table(columns))
    model = fit_choice_model(train_df, ["a", "b"], prior_spread=10)
    assert model.weights[1] == pytest.approx(true_weights, abs=0.2)
    assert (
        fit_choice_model(
            train_df.where("period = 0"), ["a", "b"], prior_spread=10
        ).weights[0]
        == model.weights[0]
    )
    monkeypatch.setattr("formbook.plans.models.choice.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_choice_model(train_df, ["a", "b"], prior_spread=10)


def test_price_line_moves_from_prior_to_data_and_is_robust_to_outliers():
    log_probs = np.linspace(-6, -1, 21)
    log_amounts = 4 - 0.8 * log_probs + log(100) * (np.arange(21) == 20)
    slopes = [
        fit_price_line(log_probs, log_amounts, np.full(21, weight))[1]
        for weight in (0.001, 1, 1000)
    ]
    assert slopes == sorted(slopes) and (slopes[0], slopes[2]) == pytest.approx(
        (-1, -0.8), abs=0.01
    )


def test_payout_estimates_are_fitted_on_unrounded_probabilities_and_amounts(spark):
    rng = np.random.default_rng(4)
    log_probs = rng.uniform(-6, -1, 60)
    amounts = np.exp(4 - 0.8 * log_probs + rng.normal(0, 0.3, 60)).round()
    payouts_df = spark.createDataFrame(
        pa.table(dict(bet_type=["win"] * 60, log_chance=log_probs, payout_yen=amounts))
    )
    intercept, slope = fit_price_line(log_probs, np.log(amounts), np.ones(60))
    collected_log_probs, estimates = np.array(
        payouts_df.select("log_chance", _estimate_payout_yen(payouts_df)).collect()
    ).T
    assert estimates == pytest.approx(
        np.exp(intercept + slope * collected_log_probs), rel=1e-5
    )


def test_each_centroid_is_the_mean_of_its_assigned_points(spark):
    points = np.random.default_rng(5).uniform(0.4, 0.5, (500, 2))
    horses_df = spark.createDataFrame(
        pa.table(dict(mean_early=points[:, 0], mean_late=points[:, 1]))
    )
    centroids = np.array(_fit_centroids(horses_df))
    labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert centroids == pytest.approx(
        np.array([points[labels == i].mean(axis=0) for i in range(4)]), abs=1e-8
    )
