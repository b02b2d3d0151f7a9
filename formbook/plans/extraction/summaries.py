"""Aggregate all four datasets into one summary row per race."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import COUNTED_CARDS, COUNTED_DATASETS, RESULTS
from formbook.functions.bets import WIN
from formbook.functions.keys import extract_venue_code
from formbook.functions.numbers import number, parse_integer
from formbook.functions.racing import place
from formbook.operators.extraction import extract, row_count
from formbook.operators.meetings import with_venue_name
from formbook.operators.relational import alias_columns
from formbook.sources.tables import read_table


def race_summaries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Summarize each race that has results: its name, field size, winner and payouts.

    The archive is scanned once, and a race's three pages are combined in a single aggregation to avoid a join.
    """
    pages = extract(
        read_table(spark, data_dir, "race_pages"), *COUNTED_DATASETS, output=output
    )
    win_payouts = F.filter("payouts", lambda payout: payout["bet_type"] == WIN.name)
    max_win_yen, max_payout_yen = (
        F.array_max(
            F.transform(
                payouts["payout_yen"], lambda text: parse_integer(text, "bigint")
            )
        )
        for payouts in (win_payouts, F.col("payouts"))
    )
    races = pages.groupBy("race_id").agg(
        *alias_columns(
            venue=extract_venue_code(),
            race_name="max(get(named, 0).race_name)",
            result_count=F.max(row_count(RESULTS)),
            winner=F.max(
                F.get(F.filter("results", lambda row: place(row["finish"]) == 1), 0)
            ),
            win_payout_yen=F.max(max_win_yen),
            top_payout_yen=F.max(max_payout_yen),
            card_count=F.max(row_count(COUNTED_CARDS)),
        )
    )
    return with_venue_name(
        races.where("result_count > 0"), read_table(spark, data_dir, "venues")
    ).select(
        "race_id",
        "venue_name",
        "race_name",
        "result_count",
        *alias_columns(
            winner_name="winner.horse_name",
            winner_id="winner.horse_id",
            winner_odds=number("winner.win_odds"),
        ),
        "win_payout_yen",
        "top_payout_yen",
        "card_count",
    )
