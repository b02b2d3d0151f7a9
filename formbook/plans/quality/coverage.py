"""Report which days, meetings and races the saved tables cover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.keys import (
    is_race_key,
    meeting_id,
    race_date,
    race_no,
    extract_venue_code,
)
from formbook.operators.meetings import with_venue_name
from formbook.operators.relational import alias_columns, union_all
from formbook.operators.saved_rows import get_current_rows
from formbook.sources.tables import read_table

SAVED_DATASETS = ("result", "payout", "card")


def daily_race_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count races and rows per day in each of the three saved tables, and the races present in all three."""
    rows = union_all(
        get_current_rows(read_table(spark, data_dir, f"{table}_rows")).select(
            "race_id", F.lit(table).alias("saved")
        )
        for table in SAVED_DATASETS
    )
    counts_by_race = rows.groupBy("race_id").agg(
        *alias_columns(
            **{table: f"count_if(saved = '{table}')" for table in SAVED_DATASETS}
        )
    )
    return counts_by_race.groupBy(race_date().alias("race_date")).agg(
        *alias_columns(
            **{f"{table}_races": f"count_if({table} > 0)" for table in SAVED_DATASETS}
        ),
        *alias_columns(complete_races=F.count_if(F.least(*SAVED_DATASETS) > 0)),
        *alias_columns(
            **{f"{table}_count": f"sum({table})" for table in SAVED_DATASETS}
        ),
    )


def held_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the meetings that have saved results, with any missing race numbers."""
    # Every race with a row also has a latest load, so there is no need to filter out superseded loads.
    meetings = (
        read_table(spark, data_dir, "result_rows")
        .where(is_race_key())
        .groupBy(meeting_id().alias("meeting_id"))
        .agg(F.collect_set(race_no()).alias("held"))
        .withColumns(
            {
                "race_date": race_date("meeting_id"),
                "venue": extract_venue_code("meeting_id"),
            }
        )
    )
    season_window = Window.partitionBy("venue", F.year("race_date")).orderBy(
        "race_date"
    )
    return with_venue_name(meetings, read_table(spark, data_dir, "venues")).select(
        "meeting_id",
        "race_date",
        "venue",
        "venue_name",
        *alias_columns(
            meeting_no=F.row_number().over(season_window),
            races="size(held)",
            last_race_no="array_max(held)",
            missing_races=(
                "array_join(filter(sequence(1, array_max(held)), number -> NOT array_contains(held, number)), ',')"
            ),
        ),
    )
