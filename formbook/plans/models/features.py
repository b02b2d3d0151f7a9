"""Entrant features for the models. Every feature is non-null and close to 0 for an average horse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.racing import known_id
from formbook.operators.relational import alias_columns, union_all
from formbook.operators.saved_rows import (
    parse_results,
    get_runners,
    with_race_shares,
    with_rivals_beaten,
)
from formbook.plans.form.card_form import build_entrants
from formbook.workspace import materialize

HOLDOUT_YEAR = 2025
DEFAULT_ODDS = 20
# The odds already price in most available information, so corrections to them are expected to be small.
CORRECTION_PRIOR_STD = 0.1
FORM_PRIOR_STD = 0.3

# Log-scale score of a finishing place relative to a mid-field 6th. Places are capped at 18th.
_PLACE_SCORE_SQL = "ln(6 / least(place, 18))"
CARD_FORM_FEATURES = {
    "mean_merit": f"aggregate(past_places, 0D, (sum, place) -> sum + {_PLACE_SCORE_SQL}) / (size(past_places) + 1)",
    "last_merit": f"zeroifnull(get(transform(past_places, place -> {_PLACE_SCORE_SQL}), 0))",
    "unraced": "double(past_count = 0)",
    "rest": "zeroifnull(ln(least(days_off, 365) / 60))",
}
# Log of the probability implied by the card odds, before normalizing within the race.
MARKET_FEATURE = "market"
# The same signal as a model feature, clipped so that one misparsed price cannot skew the fit.
BACKING_FEATURE = "backing"
RECORD_FEATURE = "record"


def build_card_features(card_rows: DataFrame) -> DataFrame:
    """Compute ``CARD_FORM_FEATURES``, ``MARKET_FEATURE`` and ``BACKING_FEATURE`` from each runner's own card."""
    return build_entrants(card_rows).select(
        "race_id",
        "race_date",
        "race_year",
        "horse_no",
        "card_odds",
        *alias_columns(horse_id=known_id("horse_id"), **CARD_FORM_FEATURES),
        F.expr(f"-ln(least(coalesce(card_odds, {DEFAULT_ODDS}), 1e6))").alias(
            MARKET_FEATURE
        ),
        F.expr(
            f"ln({DEFAULT_ODDS} / least(coalesce(card_odds, {DEFAULT_ODDS}), 100))"
        ).alias(BACKING_FEATURE),
    )


def _compute_prior_record(cards: DataFrame, results: DataFrame) -> DataFrame:
    """Score each entrant's results from earlier dates, with shrinkage towards 0 for small samples."""
    group_keys = ["horse_id", "race_date"]
    daily_scores = (
        union_all([results.select(*group_keys, "score"), cards.select(*group_keys)])
        .where("horse_id IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*alias_columns(above_par="sum(4 * score - 2)", runs="count(score)"))
    )
    prior_window = (
        Window.partitionBy("horse_id")
        .orderBy("race_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_scores.select(
        *group_keys,
        (
            F.sum("above_par").over(prior_window)
            / (F.sum("runs").over(prior_window) + 3)
        ).alias(RECORD_FEATURE),
    )


def build_labelled_entrants(card_rows: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Extend :func:`build_card_features` with the horse's prior ``record``, and its ``place`` and ``score``.

    ``place`` and ``score`` are the labels for training and evaluation. They are null if there is no result.
    """
    cards = materialize(build_card_features(card_rows))
    finishers = parse_results(get_runners(result_rows)).where("place IS NOT NULL")
    scored = with_rivals_beaten(
        finishers.select("race_id", "horse_no", "horse_id", "race_date", "place")
    )
    results = materialize(scored.drop("rivals"))
    return materialize(
        cards.join(
            _compute_prior_record(cards, results), ["horse_id", "race_date"], "left"
        )
        .fillna(0.0, [RECORD_FEATURE])
        .join(results.drop("horse_id", "race_date"), ["race_id", "horse_no"], "left")
    )


def with_baselines(
    entrants: DataFrame, is_winner: Column, **weights: Column
) -> DataFrame:
    """Add ``market_chance``, ``sole_winner`` and each of ``weights`` normalized to a probability within the race.

    ``sole_winner`` is true if the runner is the only one in its race for which ``is_winner`` holds.
    Only races with a single winner are evaluated.
    """
    normalized = with_race_shares(
        entrants,
        market_chance=F.exp(MARKET_FEATURE),
        sole_winner=is_winner.cast("int"),
        **weights,
    )
    return normalized.withColumn("sole_winner", F.expr("sole_winner <=> 1"))
