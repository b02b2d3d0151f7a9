"""Bet on learnt chances year by year, each year with a model that knows only the years before it."""

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.arrays import array_sum
from formbook.functions.bets import (
    MULTI_HORSE_BETS,
    STAKE_YEN,
    WIDE,
    WIN,
    normalize_legs,
    ticket_probability,
)
from formbook.functions.keys import is_race_key, race_year
from formbook.operators.relational import alias_columns
from formbook.operators.running import with_running_maxima, with_running_sums
from formbook.operators.saved_rows import valid_payouts, with_race_shares
from formbook.plans.betting.backtests import settle_bets
from formbook.plans.models.choice import fit_and_reload
from formbook.plans.models.features import (
    BACKING_FEATURE,
    CARD_FORM_FEATURES,
    CORRECTION_PRIOR_STD,
    MARKET_FEATURE,
    build_card_features,
    with_baselines,
)
from formbook.sinks.tables import append_report, write_table
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder


def _read_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_payouts(read_table(spark, data_dir, "payout_rows"))
    return materialize(valid.select("race_id", "bet_type", "legs", "payout_yen"))


def predict_walk_forward(
    card_rows: DataFrame, payouts: DataFrame, folder: str
) -> DataFrame:
    """Give priced card runners a ``win_probability``, in races that paid a win, after the first year."""
    priced = build_card_features(card_rows).where("card_odds IS NOT NULL")
    labels = alias_columns(
        period="race_year", offset=MARKET_FEATURE, credit="double(returned_yen > 0)"
    )
    examples = materialize(settle_bets(priced, payouts, WIN).select("*", *labels))
    model = fit_and_reload(
        examples,
        [BACKING_FEATURE, *CARD_FORM_FEATURES],
        CORRECTION_PRIOR_STD,
        f"{folder}/model",
    )
    first_year = card_rows.where(is_race_key()).agg(F.min(race_year())).scalar()
    later = examples.where(F.col("race_year") > first_year)
    return with_race_shares(
        later, win_probability=F.exp(model.utility("race_year - 1"))
    )


def value_bet_walk_forward(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backtest win bets on the horses whose card odds are longer than their learnt chance warrants.

    ``reports/years`` has each year's stakes, returns and loss beside that of the card's odds.
    """
    folder = resolve_output_folder(spark, output)
    chances = predict_walk_forward(
        read_table(spark, data_dir, "card_rows"), _read_payouts(spark, data_dir), folder
    )
    is_value = "win_probability * card_odds > 1"
    columns = ["race_id", "horse_no", "card_odds", "win_probability"]
    settled = with_baselines(chances, F.col("credit") > 0).select(
        *columns,
        "race_year",
        *alias_columns(
            stake_yen=f"if({is_value}, {STAKE_YEN}L, 0)",
            returned_yen=f"if({is_value}, returned_yen, 0)",
        ),
        "market_chance",
        "sole_winner",
    )
    bets = write_table(settled, f"{folder}/bets")
    years = bets.groupBy("race_year").agg(
        *alias_columns(
            stake_yen="sum(stake_yen)",
            returned_yen="sum(returned_yen)",
            model_loss="avg(-ln(win_probability)) FILTER (WHERE sole_winner)",
            card_odds_loss="avg(-ln(market_chance)) FILTER (WHERE sole_winner)",
        )
    )
    append_report(years, f"{folder}/reports/years")
    return bets.select(*columns, "stake_yen", "returned_yen")


def _ticket_probability() -> Column:
    """Return the chance that the ``picked`` horses win their bet; a wide one wins with any third of the ``field``."""
    own = F.col("picked.win_probability")
    others = F.array_except("field", "picked")["win_probability"]
    with_third = F.transform(
        others, lambda third: ticket_probability(F.array_append(own, third))
    )
    return F.greatest(
        ticket_probability(own),
        F.when(F.col("bet_type") == WIDE.name, array_sum(with_third)),
    )


def _build_candidate_tickets(chances: DataFrame, leaders: int) -> DataFrame:
    """List the tickets that each race's likeliest ``leaders`` make up, with their ``chance``.

    A ticket names a horse by two digits, which bounds the field.
    """
    patterns = ", ".join(
        f"struct('{bet.name}', array{picks})"
        for bet in MULTI_HORSE_BETS
        for picks in (permutations if bet.ordered else combinations)(
            range(leaders), bet.legs
        )
    )
    runner = "struct(-round(win_probability, 12) AS order, horse_no, win_probability)"
    ticket = alias_columns(
        legs=normalize_legs(F.col("picked.horse_no")), chance=_ticket_probability()
    )
    return (
        chances.where("horse_no BETWEEN 0 AND 99")
        .groupBy("race_id")
        .agg(*alias_columns(field=f"sort_array(collect_list({runner}))"))
        .selectExpr("*", f"inline(array({patterns})) AS (bet_type, picks)")
        .where("array_max(picks) < size(field)")
        .withColumn("picked", F.expr("transform(picks, at -> field[at])"))
        .select("race_id", "bet_type", *ticket)
    )


def _simulate_bankroll(races: DataFrame, bankroll_yen: int) -> DataFrame:
    """Play the races in order from one bankroll. From the first whose stake it cannot cover, none is ``played``."""
    in_order = [], F.col("race_year"), ["race_id"]
    played = with_running_sums(
        races, *in_order, profit=F.expr("returned_yen - stake_yen")
    )
    played = played.withColumn(
        "bankroll_before_yen",
        F.expr(f"{bankroll_yen} + profit - returned_yen + stake_yen"),
    )
    played = materialize(
        played.withColumn("bankroll_after_yen", bankroll_yen + F.col("profit"))
    )
    shortfall = F.expr("stake_yen - bankroll_before_yen")
    followed = with_running_maxima(
        played, *in_order, peak=F.col("bankroll_after_yen"), shortfall=shortfall
    )
    return followed.withColumn("played", F.col("shortfall") <= 0).selectExpr(
        *races.columns,
        "played",
        "if(played, bankroll_before_yen, NULL) AS bankroll_before_yen",
        "if(played, bankroll_after_yen, NULL) AS bankroll_after_yen",
        f"if(played, 1 - bankroll_after_yen / greatest(peak, {bankroll_yen}), NULL) AS drawdown",
    )


def multi_bet_staking_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    bankroll_yen: int = 1_000_000,
    stake_share: float = 0.005,
    leaders: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Spread a bankroll over pair and triple bets from learnt chances, race by race, and settle it.

    One bankroll runs through all years. Each race stakes about ``stake_share`` of the opening amount, in
    whole tickets, over the five pair and triple bets among the model's ``leaders``, in proportion to each
    ticket's chance: Kelly's division of a fixed stake, which needs no prices in advance. A bet type without
    a valid payout in the race is not played. Play ends for good when the bankroll cannot cover a race.

    The result has a row per race. One that is no longer ``played`` shows what it would have staked and returned,
    and has no bankroll. ``tickets`` has every bet that was made, and ``reports/years`` each season played.
    """
    if not 0 < stake_share < 1 or leaders < 2:
        raise ValueError("stake a share between 0 and 1, on at least two leaders")
    folder = resolve_output_folder(spark, output)
    payouts = _read_payouts(spark, data_dir)
    chances = predict_walk_forward(
        read_table(spark, data_dir, "card_rows"), payouts, folder
    )
    offered = _build_candidate_tickets(chances, leaders).join(
        payouts, ["race_id", "bet_type"], "left_semi"
    )
    share = F.col("chance") / F.sum("chance").over(Window.partitionBy("race_id"))
    units = F.round(F.round(share * (bankroll_yen * stake_share / STAKE_YEN), 6)).cast(
        "bigint"
    )
    bought = offered.withColumn("units", units).where("units > 0")
    tickets = materialize(bought.join(payouts, ["race_id", "bet_type", "legs"], "left"))
    races = tickets.groupBy("race_id").agg(
        *alias_columns(
            race_year=race_year(),
            tickets="int(count(*))",
            hits="int(count(payout_yen))",
            stake_yen=f"sum(units) * {STAKE_YEN}",
            returned_yen="sum(units * zeroifnull(payout_yen))",
        )
    )
    followed = materialize(_simulate_bankroll(materialize(races), bankroll_yen))
    played = followed.where("played")
    write_table(tickets.join(played, "race_id", "left_semi"), f"{folder}/tickets")
    years = played.groupBy("race_year").agg(
        *alias_columns(
            races="count(*)",
            stake_yen="sum(stake_yen)",
            returned_yen="sum(returned_yen)",
            closing_bankroll_yen="max_by(bankroll_after_yen, race_id)",
            worst_drawdown="max(drawdown)",
        )
    )
    append_report(years, f"{folder}/reports/years")
    return followed
