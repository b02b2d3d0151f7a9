"""Monitor the crawl as captures arrive, using streaming aggregations with fixed-size state per key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.functions.keys import RACES_PER_MEETING, meeting_id, race_month, race_no
from formbook.functions.times import utc_hour_start, utc_month_start
from formbook.operators.captures import label_captures, filter_race_captures
from formbook.operators.relational import alias_columns
from formbook.sinks.monthly import MonthlyTables
from formbook.sources.tables import SCHEMAS
from formbook.streaming.feed import (
    SELECT_FETCH_METADATA,
    StreamTransform,
    select_columns,
    upsert_updates,
    run_stream,
)
from formbook.streaming.seen_ids import deduplicate_stream
from formbook.workspace import resolve_output_folder


def meeting_progress(captures: DataFrame) -> DataFrame:
    """Count each meeting's races by fetch status. Supports batch and streaming input.

    State is one capture per race (accepted first, then latest), so duplicate or late captures cannot corrupt it.
    """
    best_attempts_sql = ", ".join(
        f"max(if(race_no = {i + 1}, attempt, NULL))" for i in range(RACES_PER_MEETING)
    )
    status_conditions = {
        "fetched": "race.accepted",
        "not_found": "NOT race.accepted AND race.status <=> 404",
        "failing": "NOT race.accepted AND NOT race.status <=> 404",
        "untried": "race IS NULL",
    }
    return (
        filter_race_captures(captures)
        .withColumns(
            {
                "race_no": race_no(),
                "attempt": F.struct("accepted", "fetched_at", "capture_id", "status"),
            }
        )
        .groupBy("kind", meeting_id().alias("meeting_id"))
        .agg(
            *alias_columns(
                races=f"array({best_attempts_sql})", last_fetched_at="max(fetched_at)"
            )
        )
        .selectExpr(
            "kind",
            "meeting_id",
            *(
                f"size(filter(races, race -> {condition})) AS {status}"
                for status, condition in status_conditions.items()
            ),
            "races[0].accepted IS TRUE AS opener_fetched",
            "last_fetched_at",
        )
    )


def fetch_health(captures: DataFrame) -> DataFrame:
    """Count fetches by outcome for each UTC hour and page kind. Supports batch and streaming input."""
    fetches = label_captures(captures).select(
        "capture_id",
        "kind",
        "status",
        "accepted",
        *alias_columns(
            hour_start=utc_hour_start("fetched_at"),
            html_bytes="zeroifnull(octet_length(html))",
        ),
    )
    return (
        deduplicate_stream(fetches, "capture_id")
        .groupBy("hour_start", "kind")
        .agg(
            *alias_columns(
                captures="count(*)",
                accepted="count_if(accepted)",
                not_found="count_if(status = 404)",
                blocked="count_if(status IN (403, 429))",
                no_response="count_if(status IS NULL)",
                other_errors="count_if(NOT accepted AND status NOT IN (403, 404, 429))",
                html_bytes="sum(html_bytes)",
            )
        )
        .withColumn(
            "alert", F.expr("2 * (blocked + no_response + other_errors) > captures")
        )
    )


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    preprocess: StreamTransform,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: list[str],
    month: Column,
    output: str | None,
    follow: bool,
) -> DataFrame:
    folder = resolve_output_folder(spark, output)
    store = MonthlyTables(spark, f"{folder}/tables", [aggregate.__name__], keys, month)
    sources = {"race_pages": preprocess}
    run_stream(
        spark,
        data_dir,
        sources,
        lambda captures: upsert_updates(aggregate(captures), store),
        folder,
        follow,
    )
    return store.read()


def stream_meeting_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Track crawl progress for each meeting and page kind."""
    keys = ["kind", "meeting_id"]
    month = race_month("meeting_id")
    return _run_monitor(
        spark,
        data_dir,
        SELECT_FETCH_METADATA,
        meeting_progress,
        keys,
        month,
        output,
        follow,
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Track hourly crawl health, setting an alert when most fetches fail or are throttled."""
    keys = ["hour_start", "kind"]
    month = utc_month_start("hour_start")
    return _run_monitor(
        spark, data_dir, select_columns("*"), fetch_health, keys, month, output, follow
    )


def stream_fetch_log(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Append each fetch to the ``fetch_log`` table exactly once, even with duplicate or late deliveries."""
    folder = resolve_output_folder(spark, output)
    path = f"{folder}/fetch_log"

    def build_writer(captures: DataFrame) -> DataStreamWriter:
        return (
            deduplicate_stream(captures, "capture_id")
            .writeStream.format("parquet")
            .option("path", path)
        )

    run_stream(
        spark,
        data_dir,
        {"race_pages": SELECT_FETCH_METADATA},
        build_writer,
        folder,
        follow,
    )
    return label_captures(
        SELECT_FETCH_METADATA(spark.read.schema(SCHEMAS["race_pages"]).parquet(path))
    )
