"""Sessionize each meeting's fetches into visits, handling arbitrarily late data.

Spark's session windows are closed by a watermark and cannot count the gaps inside a session. Instead,
the stream maintains per-second aggregates (bursts), and each micro-batch rebuilds the visits of the
affected meetings from those.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.functions.keys import meeting_id, race_month, race_no
from formbook.functions.times import epoch_period_index
from formbook.operators.captures import filter_race_captures
from formbook.operators.relational import alias_columns
from formbook.sinks.monthly import MonthlyTables
from formbook.streaming.feed import SELECT_FETCH_METADATA, run_stream
from formbook.streaming.seen_ids import deduplicate_stream
from formbook.workspace import materialize, resolve_output_folder

MEETING_KEY = ["kind", "meeting_id"]
RAPID_FETCH_SECONDS = 1
VISIT_GAP_SECONDS = 600


def aggregate_fetch_bursts(captures: DataFrame) -> DataFrame:
    """Aggregate each meeting's fetches per second; every fetch after a second's first counts as rapid (``hasty``)."""
    fetches = filter_race_captures(captures).select(
        "capture_id",
        "kind",
        "fetched_at",
        "accepted",
        *alias_columns(meeting_id=meeting_id(), race_no=race_no()),
    )
    return (
        deduplicate_stream(fetches, "capture_id")
        .groupBy(
            *MEETING_KEY,
            epoch_period_index("fetched_at", RAPID_FETCH_SECONDS).alias("second_no"),
        )
        .agg(
            *alias_columns(
                started_at="min(fetched_at)",
                ended_at="max(fetched_at)",
                captures="count(*)",
                race_bits="bit_or(shiftleft(1, race_no))",
                failures="count_if(NOT accepted)",
                hasty="count(*) - 1",
            )
        )
    )


def _gap_seconds(window: WindowSpec) -> Column:
    return (
        F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(window))
    ) / 1e6


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    """Merge consecutive spans by meeting and ``group_col``; ``gap`` must hold the seconds since the previous span."""
    return spans.groupBy(*MEETING_KEY, group_col).agg(
        *alias_columns(
            started_at="min(started_at)",
            ended_at="max(ended_at)",
            captures="sum(captures)",
            race_bits="bit_or(race_bits)",
            failures="sum(failures)",
            hasty=f"sum(hasty) + count_if(gap < {RAPID_FETCH_SECONDS})",
        )
    )


def sessionize_bursts(bursts: DataFrame) -> DataFrame:
    """Sessionize bursts into visits, starting a new visit after a gap of more than ten minutes.

    A ten-minute slot cannot contain such a gap, so slots are pre-aggregated in parallel. The window
    over a whole meeting then has at most 144 rows per day, regardless of the polling rate.
    """
    slot_window = Window.partitionBy(*MEETING_KEY, "slot").orderBy("started_at")
    with_slot = bursts.withColumn(
        "slot", epoch_period_index("started_at", VISIT_GAP_SECONDS)
    )
    slots = _merge_spans(with_slot.withColumn("gap", _gap_seconds(slot_window)), "slot")

    meeting_window = Window.partitionBy(*MEETING_KEY).orderBy("started_at")
    with_gap = slots.withColumn("gap", _gap_seconds(meeting_window))
    with_visit = with_gap.withColumn(
        "visit", F.count_if(F.col("gap") > VISIT_GAP_SECONDS).over(meeting_window)
    )
    return _merge_spans(with_visit, "visit").selectExpr(
        *MEETING_KEY,
        "started_at",
        "ended_at",
        "captures",
        "bit_count(race_bits) AS races",
        "failures",
        "hasty",
    )


class VisitTracker:
    """Maintain the bursts and visits tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        month = race_month("meeting_id")
        self._bursts = MonthlyTables(
            spark, f"{folder}/state", ["bursts"], [*MEETING_KEY, "second_no"], month
        )
        self._visits = MonthlyTables(
            spark, f"{folder}/tables", ["visits"], MEETING_KEY, month
        )

    def _add_batch(self, updated_bursts: DataFrame, batch_id: int) -> None:
        updated_bursts = materialize(updated_bursts)
        self._bursts.merge(batch_id, updated_bursts)
        self._visits.merge(
            batch_id,
            materialize(
                sessionize_bursts(
                    self._bursts.lookup(updated_bursts.select(*MEETING_KEY))
                )
            ),
        )

    def writer(self, captures: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the visits from a stream of captures."""
        return (
            aggregate_fetch_bursts(captures)
            .writeStream.outputMode("update")
            .foreachBatch(self._add_batch)
        )

    def read(self) -> DataFrame:
        """Return the visits as of the last batch."""
        return self._visits.read()


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Sessionize incoming fetches into visits, to monitor visit duration and rate-limit compliance."""
    folder = resolve_output_folder(spark, output)
    tracker = VisitTracker(spark, folder)
    run_stream(
        spark,
        data_dir,
        {"race_pages": SELECT_FETCH_METADATA},
        tracker.writer,
        folder,
        follow,
    )
    return tracker.read()
