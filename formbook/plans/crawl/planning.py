"""Build the lists of URLs for a downloader to fetch. This module does no fetching itself."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import COUNTED_DATASETS
from formbook.functions.keys import (
    RACES_PER_MEETING,
    meeting_id,
    build_page_url,
    race_no,
)
from formbook.operators.captures import (
    get_current_pages,
    summarise_fetch_history,
    filter_race_captures,
)
from formbook.operators.extraction import page_kind, parse_pages, count_rows_per_page
from formbook.operators.meetings import expand_to_races
from formbook.operators.relational import alias_columns
from formbook.operators.requests import validate_requests, get_requested_meetings
from formbook.sinks.tables import append_report, write_table
from formbook.sources.tables import read_table
from formbook.workspace import resolve_output_folder


def race_manifest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Expand the crawl requests into every candidate race and its URL, numbered in fetch order.

    Invalid requests are appended to ``reports/rejected_requests`` with the rejection reason.
    """
    requests = read_table(spark, data_dir, "crawl_requests")
    validated = validate_requests(requests)
    rejected = validated.where("rejection IS NOT NULL").select(
        *requests.columns, "rejection"
    )
    append_report(
        rejected, f"{resolve_output_folder(spark, output)}/reports/rejected_requests"
    )
    return expand_to_races(get_requested_meetings(validated)).select(
        "request_id",
        "race_id",
        "race_date",
        "venue",
        "race_no",
        *alias_columns(
            url=build_page_url("race_id", page_kind()),
            fetch_no=f"(meeting_no - 1) * {RACES_PER_MEETING} + race_no",
        ),
    )


def _get_opened_meetings(captures: DataFrame) -> DataFrame:
    """Return, per dataset, the meetings whose race 01 page has rows. No other pages are parsed."""
    first_race_pages = parse_pages(
        get_current_pages(captures.where(race_no() == 1)), *COUNTED_DATASETS
    )
    non_empty_pages = count_rows_per_page(first_race_pages, *COUNTED_DATASETS).where(
        "page_rows > 0"
    )
    return non_empty_pages.select(
        "dataset", *alias_columns(meeting_id=meeting_id(), opened="true")
    )


def refetch_list(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List the requested pages that the downloader still needs to fetch.

    Races 02-12 are included only once race 01 has produced rows. A URL is excluded if it has an
    accepted capture or its latest capture is a 404.
    """
    captures = filter_race_captures(read_table(spark, data_dir, "race_pages"))
    request_counts = (
        get_requested_meetings(
            validate_requests(read_table(spark, data_dir, "crawl_requests"))
        )
        .groupBy("dataset", "meeting_id")
        .agg(*alias_columns(requests="count(*)"))
        .join(_get_opened_meetings(captures), ["dataset", "meeting_id"], "left")
        .groupBy(page_kind().alias("kind"), "meeting_id")
        .agg(
            *alias_columns(
                for_opener="sum(requests)",
                for_others="sum(requests) FILTER (WHERE opened)",
            )
        )
    )
    pending_urls = (
        expand_to_races(request_counts)
        .withColumn("requests", F.expr("if(race_no = 1, for_opener, for_others)"))
        .where("requests > 0")
        .join(
            summarise_fetch_history(captures).drop("url"), ["kind", "race_id"], "left"
        )
        .where("NOT (fetched <=> true OR last_status <=> 404)")
        .select(
            build_page_url("race_id", "kind").alias("url"),
            "race_id",
            "requests",
            F.zeroifnull("attempts").alias("attempts"),
            "last_status",
            "last_fetched_at",
        )
    )
    return write_table(
        pending_urls, f"{resolve_output_folder(spark, output)}/refetch_list"
    )
