"""Measure how well the odds and the draw predict race winners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.keys import extract_venue_code
from formbook.functions.numbers import parse_integer
from formbook.functions.racing import is_start, place
from formbook.operators.medians import exact_median
from formbook.operators.meetings import with_venue_name
from formbook.operators.relational import alias_columns
from formbook.operators.saved_rows import get_starts_with_odds, get_runners, starts
from formbook.operators.windows import Framed, row_count, with_window_aggregates
from formbook.sources.tables import read_table
from formbook.workspace import materialize

NUM_FRAMES = 8
ODDS_BANDS = (1, 2, 3, 5, 10, 20, 50, 100)
RETURN_RATE = "avg(if(won, odds, 0))"


def draw_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual wins with the wins expected by chance for each venue and starting frame."""
    starters = starts(read_table(spark, data_dir, "result_rows"))
    frame_stats = (
        with_window_aggregates(
            starters,
            ["race_id"],
            winners=Framed(F.sum, F.col("won").cast("int")),
            field=row_count(),
        )
        .groupBy(
            *alias_columns(
                venue=extract_venue_code(), frame_no=parse_integer("frame_no")
            )
        )
        .agg(
            *alias_columns(
                starts="count(*)",
                wins="count_if(won)",
                expected_wins="sum(winners / field)",
            )
        )
        .where(F.col("frame_no").between(1, NUM_FRAMES))
    )
    return with_venue_name(
        frame_stats, read_table(spark, data_dir, "venues")
    ).selectExpr(
        "venue",
        "frame_no",
        "venue_name",
        "starts",
        "wins",
        "expected_wins",
        "try_divide(wins, expected_wins) AS impact",
    )


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the implied probabilities of final odds with actual win rates, by year and odds band."""
    odds_band = F.greatest(
        *(
            F.when(F.col("odds") >= lower_bound, lower_bound)
            for lower_bound in ODDS_BANDS
        )
    )
    return (
        get_starts_with_odds(read_table(spark, data_dir, "result_rows"))
        .groupBy("race_year", odds_band.alias("band_from"))
        .agg(
            *alias_columns(
                starts="count(*)",
                wins="count_if(won)",
                win_rate="avg(int(won))",
                mean_chance="avg(market_chance)",
                return_rate=RETURN_RATE,
            )
        )
    )


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise results by year and by whether odds shortened or drifted between the race card and the start."""
    card_odds = get_runners(read_table(spark, data_dir, "card_rows")).selectExpr(
        "race_id", "horse_no", "odds AS card_odds"
    )
    direction = "CASE WHEN odds < card_odds THEN 'shortened' WHEN odds > card_odds THEN 'drifted' ELSE 'unchanged' END"
    movements = materialize(
        get_runners(read_table(spark, data_dir, "result_rows"))
        .where(is_start())
        .join(card_odds, ["race_id", "horse_no"])
        .select(
            "race_year",
            "odds",
            *alias_columns(
                direction=direction, ratio="odds / card_odds", won=place() == 1
            )
        )
        .where("ratio IS NOT NULL")
    )
    keys = ["race_year", "direction"]
    totals = movements.groupBy(*keys).agg(
        *alias_columns(
            runners="count(*)", wins="count_if(won)", return_rate=RETURN_RATE
        )
    )
    medians = exact_median(movements, keys, "ratio", "median_ratio")
    return totals.join(medians, keys).select(
        *keys, "runners", "wins", "median_ratio", "return_rate"
    )
