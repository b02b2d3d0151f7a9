"""Resumable month-by-month backfill of a dataset from the full archive."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import RESULTS, Dataset, get_dataset
from formbook.files import Folder, list_existing_paths
from formbook.functions.keys import race_month
from formbook.operators.captures import get_latest_accepted_ids, filter_race_captures
from formbook.operators.extraction import extract, explode_typed_rows
from formbook.operators.relational import alias_columns
from formbook.plans.loads.ledger import MonthInput, fingerprint_months
from formbook.plans.loads.steps import PAGES_PER_STEP, group_months_into_steps
from formbook.sinks.tables import overwrite_partitions, write_table
from formbook.sources.archive import filter_by_months
from formbook.sources.tables import read_table
from formbook.workspace import resolve_output_folder

log = logging.getLogger(__name__)


class MonthCheckpoint(NamedTuple):
    """Checkpoint for a completed month: the run number, and the count and fingerprint of its input pages."""

    run: int
    pages: int
    fingerprint: str


def _needs_loading(month: MonthInput, checkpoint: MonthCheckpoint | None) -> bool:
    if checkpoint is None:
        return True
    if month.pages < checkpoint.pages:
        log.warning(
            "keeping %s: the archive has only %d of its %d pages",
            month.key,
            month.pages,
            checkpoint.pages,
        )
        return False
    return month.fingerprint != checkpoint.fingerprint


class BackfillRun:
    """A single backfill run for a dataset in ``folder``; ``number`` is its 1-based run number in that folder.

    Each month's partition is written to the dataset's table, then immediately checkpointed under ``progress``.
    If a run is interrupted in between, the month stays pending and the next run overwrites its partition.

    A completed month becomes pending again when a page is added or refetched. If it has fewer pages than its
    checkpoint, the archive has been pruned, so the existing partition is kept and a warning is logged.
    """

    def __init__(self, archive: DataFrame, folder: str, dataset: Dataset = RESULTS):
        self._spark = archive.sparkSession
        self._dataset = dataset
        self._folder = folder
        self._captures = filter_race_captures(archive, dataset.kind)
        latest_ids = get_latest_accepted_ids(
            self._captures, "kind", "race_id"
        ).withColumn("is_parsed", F.lit(False))
        self._inputs = {
            month_input.month: month_input
            for month_input in fingerprint_months(latest_ids)
        }
        self._table = Folder(self._spark, f"{folder}/{dataset.name}")
        self._progress = Folder(self._spark, f"{folder}/progress/{dataset.name}")
        self.number = len(self._progress.names("runs")) + 1
        self._progress.create_marker(f"runs/{self.number:06d}")

    def _completions(self) -> dict[date, MonthCheckpoint]:
        """Read each month's latest checkpoint. A marker without a page count and fingerprint is always stale."""
        markers = (
            (*name.split("_"), 0, "")[:4]
            for name in self._progress.names("completed_months")
        )
        checkpoints = (
            (month, MonthCheckpoint(int(run), int(pages), fingerprint))
            for month, run, pages, fingerprint in markers
        )
        return {
            date.fromisoformat(month): checkpoint
            for month, checkpoint in sorted(checkpoints)
        }

    def _record(self, month: date) -> None:
        month_input = self._inputs[month]
        self._progress.create_marker(
            f"completed_months/{month}_{self.number}_{month_input.pages}_{month_input.fingerprint}"
        )

    def pending_months(self) -> list[date]:
        """List the months that have no checkpoint or need reloading."""
        checkpoints = self._completions()
        return [
            month
            for month, month_input in self._inputs.items()
            if _needs_loading(month_input, checkpoints.get(month))
        ]

    def write(
        self,
        months: Sequence[date],
        on_month_written: Callable[[date], None] = lambda month: None,
    ) -> bool:
        """Extract ``months`` in one scan and write or overwrite each partition. Return whether any month has rows."""
        pages = extract(
            filter_by_months(self._captures, months), self._dataset, output=self._folder
        )
        rows = explode_typed_rows(
            pages.withColumn("race_month", race_month()), self._dataset, "race_month"
        )
        existing_partitions = set(self._table.names())
        with self._table.staging() as staging:
            staged_rows = write_table(
                rows, f"{self._table.path}/{staging}/rows", "race_month"
            )
            staged_partitions = set(self._table.names(f"{staging}/rows")) & {
                f"race_month={month}" for month in months
            }
            for month in months:
                if (partition := f"race_month={month}") in existing_partitions:
                    month_rows = staged_rows.where(F.col("race_month") == month)
                    overwrite_partitions(
                        month_rows, self._table.path, "race_month", [month]
                    )
                elif partition in staged_partitions:
                    self._table.publish({f"{staging}/rows/{partition}": partition})
                on_month_written(month)
        return bool(staged_partitions)

    def complete(
        self, months: Sequence[date], pages_per_step: int = PAGES_PER_STEP
    ) -> None:
        """Write and checkpoint ``months`` in steps. An interruption loses at most one step's parsing work."""
        for step in group_months_into_steps(
            {month: self._inputs[month].pages for month in months}, pages_per_step
        ):
            self.write(step, self._record)
            log.info(
                "run %d completed %s from %s to %s",
                self.number,
                self._dataset.name,
                step[0],
                step[-1],
            )

    def report(self) -> DataFrame:
        """Summarize each completed, non-empty month from the stored table and its checkpoint."""
        run_by_month = {
            month: checkpoint.run for month, checkpoint in self._completions().items()
        }
        checkpoint_data = {
            "race_month": pa.array(list(run_by_month), pa.date32()),
            "completed_by": pa.array(run_by_month.values(), pa.int32()),
        }
        return (
            self._spark.read.schema("race_id string, race_month date")
            .parquet(*list_existing_paths(self._spark, self._table.path))
            .groupBy("race_month")
            .agg(*alias_columns(races="count(DISTINCT race_id)", row_count="count(*)"))
            .join(self._spark.createDataFrame(pa.table(checkpoint_data)), "race_month")
        )


def results_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = RESULTS.name,
    pages_per_step: int = PAGES_PER_STEP,
    output: str | None = None,
) -> DataFrame:
    """Backfill the months of a dataset (results by default) that are incomplete or whose input has changed."""
    run = BackfillRun(
        read_table(spark, data_dir, "race_pages"),
        resolve_output_folder(spark, output),
        get_dataset(dataset),
    )
    run.complete(run.pending_months(), pages_per_step)
    return run.report()


def results_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_in_year: int = 2025,
    output: str | None = None,
) -> DataFrame:
    """Simulate a backfill that is interrupted between a write and its checkpoint, then restarted twice.

    The first run completes the months before ``stop_in_year`` and ends with the next month's rows
    written but not checkpointed. The second finishes the load, and the third is a no-op.
    """
    folder = resolve_output_folder(spark, output)
    interrupted_run = BackfillRun(read_table(spark, data_dir, "race_pages"), folder)
    pending_months = interrupted_run.pending_months()
    interrupted_run.complete(
        [month for month in pending_months if month.year < stop_in_year]
    )
    for month in pending_months:
        if month.year >= stop_in_year and interrupted_run.write([month]):
            break
    results_backfill(spark, data_dir, output=folder)
    return results_backfill(spark, data_dir, output=folder)
