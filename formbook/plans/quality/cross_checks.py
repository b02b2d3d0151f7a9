"""Check one saved table against another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets.past_runs import select_past_run_fields
from formbook.functions.bets import STAKE_YEN, WIN
from formbook.functions.racing import known_id, place
from formbook.operators.relational import first_per_key, salted_left_join
from formbook.operators.saved_rows import (
    get_current_rows,
    past_runs,
    get_runners,
    starts,
    valid_payouts,
)
from formbook.operators.windows import Framed, with_window_aggregates
from formbook.sources.tables import read_table

TOLERANCE_YEN = 5


def payout_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check win payouts against the saved winners and their odds, for races in both tables."""
    results, payouts = (
        read_table(spark, data_dir, name) for name in ("result_rows", "payout_rows")
    )
    shared_races = (
        results.select("race_id")
        .distinct()
        .join(payouts.select("race_id").distinct(), "race_id")
    )
    horses = get_runners(results).select(
        "race_id", "horse_no", "odds", (place() == 1).alias("won")
    )
    horses = with_window_aggregates(
        horses, ["race_id"], winners=Framed(F.sum, F.col("won").cast("int"))
    )
    paid = valid_payouts(payouts).where(F.col("bet_type") == WIN.name)
    # Rounded, so that binary error in the odds cannot decide a difference of exactly the tolerance.
    error_yen = F.round(F.abs(F.col("payout_yen") - F.col("odds") * STAKE_YEN), 6)
    verdict = (
        F.when(F.isnull("payout_yen"), "unpaid")
        .when(F.expr("won IS NOT TRUE"), "not_winner")
        .when(F.col("winners") > 1, "dead_heat")
        .when(F.isnull("odds"), "no_odds")
        .when(error_yen <= TOLERANCE_YEN, "ok")
        .otherwise("wrong_amount")
    )
    return (
        horses.join(
            paid.selectExpr("race_id", "legs[0] AS horse_no", "payout_yen"),
            ["race_id", "horse_no"],
            "full",
        )
        .where("won OR payout_yen IS NOT NULL")
        .join(shared_races, "race_id", "left_semi")
        .select(
            "race_id",
            "horse_no",
            F.col("odds").alias("win_odds"),
            "payout_yen",
            verdict.alias("verdict"),
        )
    )


def past_run_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each past run on a card to the saved start it describes, and compare their finishes."""
    cards = get_current_rows(
        select_past_run_fields(
            read_table(spark, data_dir, "card_rows"), "date", "finish"
        )
    )
    printed = past_runs(cards).select(
        F.col("row_id").alias("card_row_id"),
        "entry_no",
        known_id("horse_id").alias("horse_id"),
        "run_date",
        F.col("run.finish").alias("printed_finish"),
    )
    known = starts(read_table(spark, data_dir, "result_rows")).where(
        "horse_id IS NOT NULL"
    )
    saved = first_per_key(
        known, ["horse_id", "race_date"], ["race_id", "row_id"]
    ).selectExpr(
        "horse_id",
        "race_date AS run_date",
        "race_id AS past_race_id",
        "row_id AS result_row_id",
        "finish",
    )
    verdict = (
        F.when(F.expr("horse_id IS NULL OR run_date IS NULL"), "unlinkable")
        .when(F.isnull("result_row_id"), "not_found")
        .when(
            F.expr("(finish <> '' AND printed_finish <> '') IS NOT TRUE"), "no_finish"
        )
        .when(F.expr("finish = printed_finish"), "agree")
        .otherwise("differ")
    )
    return salted_left_join(
        printed, saved, ["horse_id", "run_date"], spread_by="card_row_id"
    ).select(
        "card_row_id",
        "entry_no",
        "run_date",
        "past_race_id",
        "result_row_id",
        verdict.alias("verdict"),
    )
