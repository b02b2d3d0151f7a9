"""Inspect how crawl requests and captures resolve to current pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.keys import format_day, build_page_url
from formbook.operators.captures import (
    get_current_pages,
    label_captures,
    get_latest_accepted_ids,
    page_digest,
    filter_race_captures,
)
from formbook.operators.extraction import page_kind
from formbook.operators.meetings import expand_to_races
from formbook.operators.relational import alias_columns
from formbook.operators.requests import (
    validate_requests,
    date_spine,
    get_requested_meetings,
)
from formbook.sources.tables import read_table


def requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid requests covering each dataset and day."""
    valid_requests = validate_requests(
        read_table(spark, data_dir, "crawl_requests")
    ).where("rejection IS NULL")
    days = date_spine(valid_requests.select("dataset", "first_day", "last_day"))
    return days.groupBy("dataset", "race_date").agg(
        *alias_columns(day_key=format_day("race_date"), requests="count(*)")
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct captures, with the page kind and race ID parsed from each URL."""
    captures = read_table(spark, data_dir, "race_pages").withColumn(
        "html_bytes", F.octet_length("html").cast("bigint")
    )
    output_cols = (
        "capture_id",
        "url",
        "fetched_at",
        "status",
        "kind",
        "race_id",
        "accepted",
        "html_bytes",
    )
    return label_captures(captures).select(*output_cols).distinct()


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures by page kind, HTTP status and whether they are accepted for extraction."""
    return (
        label_captures(read_table(spark, data_dir, "race_pages"))
        .groupBy("kind", "status", "accepted")
        .agg(*alias_columns(captures="count(DISTINCT capture_id)"))
    )


def requested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current capture of each requested URL; ``capture_id`` is null if there is none."""
    meetings = (
        get_requested_meetings(
            validate_requests(read_table(spark, data_dir, "crawl_requests"))
        )
        .groupBy(page_kind().alias("kind"), "meeting_id")
        .agg(*alias_columns(requests="count(*)"))
    )
    latest_ids = get_latest_accepted_ids(
        filter_race_captures(read_table(spark, data_dir, "race_pages")),
        "kind",
        "race_id",
    )
    pages = expand_to_races(meetings).join(latest_ids, ["kind", "race_id"], "left")
    return pages.select(
        build_page_url("race_id", "kind").alias("url"),
        "race_id",
        "requests",
        "capture_id",
    )


def current_page_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the size and digest of each URL's current page, so archives can be compared without transferring pages."""
    pages = get_current_pages(label_captures(read_table(spark, data_dir, "race_pages")))
    metadata_cols = alias_columns(
        html_bytes="bigint(octet_length(html))", digest=page_digest()
    )
    return pages.select("url", "kind", "race_id", "capture_id", *metadata_cols)
