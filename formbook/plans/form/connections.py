"""Jockey and trainer statistics. Starts are pre-aggregated before any window function is applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.operators.relational import alias_columns
from formbook.operators.saved_rows import get_starts_with_odds, starts
from formbook.sources.tables import read_table
from formbook.workspace import materialize

LEADERBOARD_SIZE = 10
TRAINER_FORM_DAYS = 90


def compute_daily_form(
    starts_df: DataFrame, id_col: str, lookback_days: int
) -> DataFrame:
    """Count starts and wins per jockey or trainer and race day, with rolling and career totals before that day."""
    daily_counts = (
        starts_df.where(F.isnotnull(id_col))
        .groupBy(id_col, "race_date")
        .agg(
            *alias_columns(
                starts="count(*)", wins="count_if(won)", day_no="unix_date(race_date)"
            )
        )
    )
    window = Window.partitionBy(id_col).orderBy("day_no")
    frame_starts = {"recent": -lookback_days, "career": Window.unboundedPreceding}
    return daily_counts.withColumns(
        {
            f"{period}_{metric}": F.zeroifnull(
                F.sum(metric).over(window.rangeBetween(frame_start, -1))
            )
            for period, frame_start in frame_starts.items()
            for metric in ("starts", "wins")
        }
    ).drop("day_no")


def trainer_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trainer's rolling 90-day and career win rates prior to each race day."""
    daily_form = compute_daily_form(
        starts(read_table(spark, data_dir, "result_rows")),
        "trainer_id",
        TRAINER_FORM_DAYS,
    )
    return daily_form.selectExpr(
        "* EXCEPT (career_starts, career_wins)",
        "try_divide(recent_wins, recent_starts) AS recent_win_rate",
        "try_divide(career_wins, career_starts) AS career_win_rate",
    )


def jockey_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top ten jockeys by wins, second places and third places, with their previous year's rank."""
    season_stats = materialize(
        starts(read_table(spark, data_dir, "result_rows"))
        .where("jockey_id IS NOT NULL")
        .groupBy("race_year", "jockey_id")
        .agg(
            *alias_columns(
                starts="count(*)",
                wins="count_if(won)",
                second_places="count_if(place = 2)",
                third_places="count_if(place = 3)",
            )
        )
    )
    # Most jockeys are tied with many others, so rank the distinct count combinations instead of every jockey.
    rank_cols = ["wins", "second_places", "third_places"]
    cumulative_jockeys = F.sum("jockeys").over(
        Window.partitionBy("race_year").orderBy(*map(F.desc, rank_cols))
    )
    ranks = (
        season_stats.groupBy("race_year", *rank_cols)
        .agg(*alias_columns(jockeys="count(*)"))
        .withColumn(
            "season_rank", (cumulative_jockeys - F.col("jockeys") + 1).cast("int")
        )
    )
    ranked = season_stats.join(ranks, ["race_year", *rank_cols])
    previous_ranks = ranked.selectExpr(
        "race_year + 1 AS race_year", "jockey_id", "season_rank AS previous_rank"
    )
    return (
        ranked.where(F.col("season_rank") <= LEADERBOARD_SIZE)
        .join(previous_ranks, ["race_year", "jockey_id"], "left")
        .selectExpr(
            "race_year",
            "jockey_id",
            "season_rank",
            "starts",
            *rank_cols,
            "wins / starts AS win_rate",
            "previous_rank",
        )
    )


def jockey_trainer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each jockey-trainer pair's actual wins with the expected wins implied by the odds."""
    pairs = materialize(
        get_starts_with_odds(read_table(spark, data_dir, "result_rows"))
        .where("jockey_id IS NOT NULL AND trainer_id IS NOT NULL")
        .groupBy("jockey_id", "trainer_id")
        .agg(
            *alias_columns(
                starts="count(*)",
                wins="count_if(won)",
                expected_wins="sum(market_chance)",
            )
        )
    )
    trainer_totals = pairs.groupBy("trainer_id").agg(
        *alias_columns(trainer_starts="sum(starts)")
    )
    return pairs.join(trainer_totals, "trainer_id").selectExpr(
        *pairs.columns,
        "try_divide(wins, expected_wins) AS actual_to_expected",
        "starts / trainer_starts AS trainer_share",
    )
