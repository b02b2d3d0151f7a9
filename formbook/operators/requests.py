"""Validate crawl requests (a dataset, a date range and a list of venues) and expand them into meetings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.datasets import DATASETS
from formbook.functions.keys import VENUE_CODES, build_meeting_key, parse_day

DAYS_PER_CHUNK = 32


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``first_day``, ``last_day``, ``venues`` and ``rejection``, which is null for valid requests.

    A null venue list means all venues. Otherwise unknown codes are ignored and a duplicate code
    keeps its first position. A reversed date range is valid but empty.
    """
    requested_venues = F.coalesce("venue_codes", F.lit(list(VENUE_CODES)))
    parsed = requests.withColumns(
        {
            "first_day": parse_day("start_date"),
            "last_day": parse_day("end_date"),
            "venues": F.array_distinct(
                F.filter(requested_venues, lambda code: code.isin(*VENUE_CODES))
            ),
        }
    )
    return parsed.withColumn(
        "rejection",
        F.when(~F.col("dataset").isin(*DATASETS), "unknown_dataset")
        .when(F.isnull("first_day"), "bad_start_date")
        .when(F.isnull("last_day"), "bad_end_date"),
    )


def date_spine(ranges: DataFrame) -> DataFrame:
    """Expand each row into one row per ``race_date`` from ``first_day`` to ``last_day``, inclusive.

    Ranges are split into chunks and repartitioned before being exploded into days, so a very long
    range is not processed by a single task.
    """
    span_days = "datediff(last_day, first_day)"
    chunk_end = f"least(_stretch + {DAYS_PER_CHUNK - 1}, {span_days})"
    return (
        ranges.where("first_day <= last_day")
        .withColumn(
            "_stretch", F.expr(f"explode(sequence(0, {span_days}, {DAYS_PER_CHUNK}))")
        )
        .repartition(ranges.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_day", F.expr(f"explode(sequence(_stretch, {chunk_end}))"))
        .withColumn("race_date", F.date_add("first_day", "_day"))
        .drop("_stretch", "_day")
    )


def get_requested_meetings(validated_requests: DataFrame) -> DataFrame:
    """Return the meetings covered by valid requests, with their fetch order in ``meeting_no``."""
    valid_requests = validated_requests.where("rejection IS NULL")
    days = date_spine(
        valid_requests.select(
            "request_id", "dataset", "first_day", "last_day", "venues"
        )
    )
    return days.selectExpr("*", "posexplode(venues) AS (venue_at, venue)").select(
        "request_id",
        "dataset",
        "race_date",
        "venue",
        build_meeting_key("race_date", "venue").alias("meeting_id"),
        F.expr(
            "bigint(datediff(race_date, first_day)) * size(venues) + venue_at + 1 AS meeting_no"
        ),
    )
