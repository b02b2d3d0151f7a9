"""Backtests of fixed betting strategies at 100 yen a ticket. Returns come from payouts, not finishing positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions import map_lookup
from formbook.functions.bets import MULTI_HORSE_BETS, SHOW, STAKE_YEN, WIN, BetType
from formbook.functions.keys import race_year
from formbook.functions.numbers import parse_integer
from formbook.functions.racing import is_start
from formbook.operators.bootstrap import bootstrap_means
from formbook.operators.relational import alias_columns, top_per_key
from formbook.operators.running import with_running_maxima, with_running_sums
from formbook.operators.saved_rows import build_payout_maps, get_runners, valid_payouts
from formbook.sources.tables import read_table
from formbook.workspace import materialize

BOX_SIZES = (3, 4, 5)


def _read_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_runners(read_table(spark, data_dir, "result_rows")).where(is_start())


def _read_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_payouts(read_table(spark, data_dir, "payout_rows"))


def settle_bets(
    selections: DataFrame, payouts: DataFrame, *bet_types: BetType
) -> DataFrame:
    """Settle a single-horse bet on each selection against valid payouts, adding ``bet_type`` and ``returned_yen``.

    A race with no valid payout for a bet type is excluded for that type.
    """
    joined = selections.join(build_payout_maps(payouts, *bet_types), "race_id")
    return joined.selectExpr(
        "* EXCEPT (prices)", "zeroifnull(prices[horse_no]) AS returned_yen"
    )


def _simulate_flat_bets(
    spark: SparkSession, data_dir: str, *bet_types: BetType
) -> DataFrame:
    starters = _read_starters(spark, data_dir).withColumn(
        "popularity", parse_integer("popularity")
    )
    return settle_bets(
        starters.where("popularity IS NOT NULL"),
        _read_payouts(spark, data_dir),
        *bet_types,
    )


def flat_bet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns of a win bet and a show bet on every starter, grouped by popularity rank."""
    return (
        _simulate_flat_bets(spark, data_dir, WIN, SHOW)
        .groupBy("bet_type", "popularity")
        .agg(
            *alias_columns(
                bets="count(*)",
                hits="count_if(returned_yen > 0)",
                returned_yen="sum(returned_yen)",
            )
        )
        .withColumn("return_rate", F.col("returned_yen") / (F.col("bets") * STAKE_YEN))
    )


def bet_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the return rate of win bets at each popularity rank."""
    return bootstrap_means(
        _simulate_flat_bets(spark, data_dir, WIN), "popularity", "returned_yen"
    ).selectExpr(
        "popularity",
        "size AS bets",
        f"mean / {STAKE_YEN} AS return_rate",
        f"low / {STAKE_YEN} AS rate_low",
        f"high / {STAKE_YEN} AS rate_high",
    )


def box_bet_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying every combination of the three, four or five horses with the lowest odds.

    Tickets are counted rather than enumerated: a payout is a hit if and only if all its legs are in the box.
    """
    starters_with_odds = _read_starters(spark, data_dir).where("odds IS NOT NULL")
    favourites = (
        top_per_key(
            starters_with_odds,
            ["race_id"],
            ["odds", "horse_no"],
            max(BOX_SIZES),
            "rank",
        )
        .groupBy("race_id")
        .agg(
            *alias_columns(
                favourites="sort_array(collect_list(struct(rank, horse_no))).horse_no"
            )
        )
    )
    tickets_by_box_size = {
        size: map_lookup(
            {bet.name: bet.tickets(size) for bet in MULTI_HORSE_BETS}, "bet_type"
        )
        for size in BOX_SIZES
    }
    return (
        _read_payouts(spark, data_dir)
        .where(F.col("bet_type").isin(*(bet.name for bet in MULTI_HORSE_BETS)))
        .join(favourites, "race_id")
        .withColumn("box_size", F.explode(F.lit(list(BOX_SIZES))))
        .where("size(favourites) >= box_size")
        .withColumn(
            "hit",
            F.expr("size(array_except(legs, slice(favourites, 1, box_size))) = 0"),
        )
        .groupBy("race_year", "bet_type", "box_size")
        .agg(
            *alias_columns(
                races="count(DISTINCT race_id)",
                hits="count_if(hit)",
                returned_yen="sum(if(hit, payout_yen, 0))",
            )
        )
        .withColumn(
            "tickets", F.col("races") * map_lookup(tickets_by_box_size, "box_size")
        )
        .select(
            "race_year",
            "bet_type",
            "box_size",
            "races",
            "tickets",
            "hits",
            "returned_yen",
        )
        .withColumn(
            "return_rate", F.col("returned_yen") / (F.col("tickets") * STAKE_YEN)
        )
    )


def favourite_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative profit and drawdown of a win bet on the favourite in every race."""
    favourites = (
        _read_starters(spark, data_dir)
        .where("odds IS NOT NULL")
        .groupBy("race_id")
        .agg(*alias_columns(horse_no="min_by(horse_no, struct(odds, horse_no))"))
    )
    settled = settle_bets(favourites, _read_payouts(spark, data_dir), WIN)
    bets = materialize(
        settled.selectExpr(
            "race_id", "horse_no", f"returned_yen - {STAKE_YEN} AS profit_yen"
        )
    )
    # With one row per race ID, each yearly window partition has fewer than 44,000 rows.
    window_args = {"keys": [], "stretch": race_year(), "order": ["race_id"]}
    balances = with_running_sums(
        bets, **window_args, bet_no=F.lit(1), balance_yen=F.col("profit_yen")
    )
    return with_running_maxima(
        balances, **window_args, peak_yen=F.col("balance_yen")
    ).selectExpr(
        "race_id",
        "bet_no",
        "horse_no",
        "profit_yen",
        "balance_yen",
        "greatest(peak_yen, 0) - balance_yen AS drawdown_yen",
    )
