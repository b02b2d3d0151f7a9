"""Race meeting helpers. A dataset includes a meeting only if race 01 produces a row in that dataset.

The downloader requests race 01 to check whether a venue raced that day, and skips the meeting if it
returns no rows. Applying the same rule to stored pages makes a dataset independent of any other
pages in the archive. A missing race after race 01 does not end a meeting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.keys import (
    RACES_PER_MEETING,
    VENUE_CODES,
    meeting_id,
    build_race_key,
    race_no,
)


def meeting_is_open(has_rows: Column, *partition_cols: str) -> Column:
    """Return whether ``has_rows`` is true for race 01 of each row's meeting. Expects one row per page.

    A meeting has twelve pages of each kind, so the window is small; a self-join would parse the pages twice.
    """
    first_race_has_rows = F.coalesce((race_no() == 1) & has_rows, F.lit(False))
    return F.bool_or(first_race_has_rows).over(
        Window.partitionBy(meeting_id(), *partition_cols)
    )


def expand_to_races(meetings: DataFrame) -> DataFrame:
    """Expand each ``meeting_id`` into its twelve candidate races, adding ``race_no`` and ``race_id``."""
    races = meetings.withColumn(
        "race_no", F.expr(f"explode(sequence(1, {RACES_PER_MEETING}))")
    )
    return races.withColumn("race_id", build_race_key("meeting_id", "race_no"))


def with_venue_name(df: DataFrame, venues: DataFrame) -> DataFrame:
    """Look up ``venue_name`` by ``venue``. Filtering to the ten valid venue codes bounds the broadcast size."""
    venue_names = venues.where(F.col("venue").isin(*VENUE_CODES)).select(
        "venue", "venue_name"
    )
    return df.join(F.broadcast(venue_names), "venue", "left")
