"""Detect changes between consecutive fetches of a result page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import RESULTS
from formbook.operators.captures import (
    fetch_captures,
    page_digest,
    filter_race_captures,
)
from formbook.operators.extraction import parse_pages, row_count, explode_typed_rows
from formbook.operators.relational import alias_columns, first_per_key
from formbook.operators.running import with_previous_row
from formbook.sources.tables import read_table
from formbook.workspace import materialize

COMPARED_COLUMNS = ("finish", "race_time", "win_odds", "last_3f")


def _assign_page_versions(captures: DataFrame) -> DataFrame:
    """Return the fetches of pages that changed, with ``version`` set to the lowest capture id with the same HTML."""
    fetches = captures.select(
        "race_id", "capture_id", "fetched_at", page_digest().alias("digest")
    )
    fetches = materialize(fetches.distinct())
    versions = fetches.groupBy("race_id", "digest").agg(
        *alias_columns(version="min(capture_id)")
    )
    changed_races = (
        fetches.groupBy("race_id")
        .agg(*alias_columns(changed="min(digest) <> max(digest)"))
        .where("changed")
    )
    return fetches.join(
        versions.join(changed_races, "race_id", "left_semi"), ["race_id", "digest"]
    ).drop("digest")


def _differences(transitions: DataFrame, runners: DataFrame) -> DataFrame:
    """Diff the old and new page versions of each transition, runner by runner."""
    stacked_versions = transitions.selectExpr(
        "race_id",
        "capture_id",
        "previous.capture_id AS previous_capture_id",
        "stack(2, false, previous.version, true, version) AS (is_new, version)",
    )
    return (
        stacked_versions.join(runners, "version")
        .groupBy("race_id", "capture_id", "horse_no", "previous_capture_id")
        .agg(
            *alias_columns(
                old="max(compared) FILTER (WHERE NOT is_new)",
                new="max(compared) FILTER (WHERE is_new)",
            )
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "* EXCEPT (old, new)",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.finish AS old_finish",
            "new.finish AS new_finish",
            "old.race_time AS old_race_time",
            "new.race_time AS new_race_time",
        )
    )


def result_page_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runners that were changed, added or removed between consecutive fetches of a result page.

    Fetches that yield no rows are skipped. Most polls return an unchanged page, so each distinct
    HTML version is parsed once, and pages that never changed are not parsed at all.
    """
    captures = filter_race_captures(
        read_table(spark, data_dir, "race_pages"), RESULTS.kind
    ).where("accepted")
    fetches = materialize(_assign_page_versions(captures))
    parsed = parse_pages(
        fetch_captures(captures, fetches.where("capture_id = version")), RESULTS
    )
    pages = materialize(parsed.withColumnRenamed("capture_id", "version")).where(
        row_count(RESULTS) > 0
    )

    runner_rows = explode_typed_rows(pages, RESULTS, "version").where(
        "horse_no IS NOT NULL"
    )
    runners = first_per_key(runner_rows, ["version", "horse_no"], ["row_no"])
    fetch_history = with_previous_row(
        fetches.join(pages, "version", "left_semi"),
        keys=["race_id"],
        order=["fetched_at", "capture_id"],
        columns=["capture_id", "version"],
    )
    return _differences(
        fetch_history.where("version <> previous.version"),
        runners.select(
            "version", "horse_no", F.struct(*COMPARED_COLUMNS).alias("compared")
        ),
    )
