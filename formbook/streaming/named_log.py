"""Append every version of each race's named results to a CSV log, exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.datasets import NAMED_RESULTS
from formbook.files import Folder
from formbook.functions.keys import meeting_id, race_month, race_no
from formbook.operators.captures import (
    fetch_captures,
    page_digest,
    filter_race_captures,
)
from formbook.operators.extraction import parse_pages, row_count, explode_text_rows
from formbook.operators.relational import alias_columns, union_all
from formbook.plans.crawl.request_runs import tally_named_log
from formbook.sinks.csv import append_csv
from formbook.sinks.monthly import MonthlyTables
from formbook.sources.csv_files import read_csv
from formbook.streaming.feed import filter_accepted_pages, run_stream
from formbook.workspace import materialize, resolve_output_folder

VERSION_KEY = ["meeting_id", "race_id", "digest"]
LOG_ORDER = ["race_id", "capture_id", "row_no"]


class NamedResultsLog:
    """An append-only CSV log in ``folder``, with a state table of the page versions seen so far.

    The state table distinguishes duplicates from amendments, and buffers rows until their meeting's
    race 01 arrives. A batch's CSV files are published by a single rename before its versions are
    recorded, so a batch replayed after a crash finds the existing files and appends nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = Folder(spark, f"{folder}/log")
        self._folder = folder
        self._versions = MonthlyTables(
            spark,
            f"{folder}/tables",
            ["versions"],
            VERSION_KEY,
            race_month("meeting_id"),
        )

    def add_batch(self, captures: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's publishable new versions, plus any buffered versions that it unblocks."""
        if self._versions.has_batch(batch_id):
            return
        pages = filter_race_captures(captures, NAMED_RESULTS.kind).where("accepted")
        version_cols = alias_columns(
            meeting_id=meeting_id(), race_id="race_id", digest=page_digest()
        )
        incoming = materialize(
            pages.groupBy(*version_cols).agg(
                *alias_columns(capture_id="min(capture_id)")
            )
        )
        existing_dfs = []
        if (stored := self._versions.lookup(incoming.select("meeting_id"))) is not None:
            existing_dfs = [materialize(stored).withColumn("is_new", F.lit(False))]
            incoming = incoming.join(existing_dfs[0], VERSION_KEY, "left_anti")
        parsed = parse_pages(
            fetch_captures(pages, incoming), NAMED_RESULTS, output=self._folder
        )
        new_versions = materialize(
            incoming.join(parsed.select("capture_id", NAMED_RESULTS.name), "capture_id")
        )

        self._append(
            _filter_publishable_versions(
                union_all(
                    [new_versions.withColumn("is_new", F.lit(True)), *existing_dfs]
                )
            ),
            batch_id,
        )
        self._versions.merge(batch_id, new_versions)

    def _append(self, versions: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id:012d}"
        if self._log.names(batch_name):
            return
        rows = explode_text_rows(materialize(versions), NAMED_RESULTS, "capture_id")
        with self._log.staging() as staging:
            if append_csv(
                rows,
                f"{self._log.path}/{staging}/{batch_name}",
                NAMED_RESULTS.headers,
                LOG_ORDER,
            ):
                self._log.publish({f"{staging}/{batch_name}": batch_name})

    def writer(self, captures: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch of captures to the log."""
        return captures.writeStream.foreachBatch(self.add_batch)

    def read(self) -> DataFrame:
        """Read the whole log with every column as a string."""
        batch_paths = [
            f"{self._log.path}/{name}"
            for name in self._log.names()
            if name.startswith("batch-")
        ]
        return read_csv(self._spark, batch_paths, list(NAMED_RESULTS.headers))


def _filter_publishable_versions(versions: DataFrame) -> DataFrame:
    """Keep new versions of meetings with a non-empty race 01, and buffered ones if it first arrived in this batch."""
    first_races = versions.where((race_no() == 1) & (row_count(NAMED_RESULTS) > 0))
    ready_meetings = first_races.groupBy("meeting_id").agg(
        *alias_columns(just_opened="bool_and(is_new)")
    )
    return versions.join(ready_meetings, "meeting_id").where("is_new OR just_opened")


def stream_named_append(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Append each new version of a race's named results to CSV as it arrives, and return counts from the log."""
    folder = resolve_output_folder(spark, output)
    log = NamedResultsLog(spark, folder)
    run_stream(
        spark,
        data_dir,
        {"race_pages": filter_accepted_pages(NAMED_RESULTS.kind)},
        log.writer,
        folder,
        follow,
    )
    return tally_named_log(log.read()).drop("race_name")
