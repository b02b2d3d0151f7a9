"""Incrementally extract datasets to CSV in date order, with checkpoints, keeping the files in sync with the archive."""

import logging
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import DATASETS, NAMED_RESULTS, Dataset, get_dataset
from formbook.files import Folder
from formbook.functions.keys import race_month
from formbook.operators.captures import fetch_captures, filter_race_captures
from formbook.operators.extraction import (
    PAGE_COLUMNS,
    mask_unopened_meetings,
    parse_pages,
    explode_text_rows,
)
from formbook.operators.relational import alias_columns, coerce_numeric
from formbook.plans.loads.ledger import Ledger, MonthInput, fingerprint_months
from formbook.plans.loads.steps import PAGES_PER_STEP, group_months_into_steps
from formbook.session import run_concurrently
from formbook.sinks.csv import FINAL_SUFFIX, SNAPSHOT_SUFFIX, format_period
from formbook.sinks.dataset_files import format_dataset_records
from formbook.sinks.monthly import MonthlyTables
from formbook.sources.archive import (
    RaceRange,
    filter_by_months,
    filter_by_ranges,
    parse_day,
)
from formbook.sources.csv_files import read_raw_records
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _year_end(day: date) -> date:
    return date(day.year, 12, 31)


def _rows(pages: DataFrame, dataset: Dataset, periods: Collection[str]) -> DataFrame:
    """Explode a dataset's rows for the given years or months. The range predicate enables Parquet data skipping."""
    first = min(periods)
    last = max(periods)
    in_list = ", ".join(map(repr, sorted(periods)))
    period_pages = pages.where(
        f"race_id BETWEEN '{first}' AND '{last}~' AND left(race_id, {len(first)}) IN ({in_list})"
    )
    return explode_text_rows(
        mask_unopened_meetings(
            period_pages.where(F.col("kind") == dataset.kind), dataset
        ),
        dataset,
    )


class IncrementalRun:
    """Resumable extraction of datasets into ``folder`` that skips work completed by earlier runs.

    A run fingerprints each month's current pages using only the metadata columns, and processes the months whose
    fingerprint differs from the ledger. The same check covers months that were never processed, were interrupted,
    or have since received late or amended pages, regardless of when those were fetched.

    A step covers months from one or more years. It parses any unparsed pages, merges them into ``progress/pages``,
    writes the files for those months, and records the months in the ledger. Each write commits by atomic rename, so
    after a failure at any point the output is readable, no saved page is reparsed and no record is duplicated.
    A saved page is retained until a later capture replaces it, even if it is deleted from the archive.
    """

    def __init__(self, archive: DataFrame, datasets: Sequence[str] | None, folder: str):
        self._spark = archive.sparkSession
        self._archive = archive
        self.datasets = [
            get_dataset(name) for name in dict.fromkeys(datasets or DATASETS)
        ]
        self._output, progress_folder = Folder(self._spark, folder), Folder(
            self._spark, f"{folder}/progress"
        )
        self._ledger = Ledger(
            progress_folder, (dataset.name for dataset in self.datasets)
        )
        key_cols = ["kind", "race_id"]
        version_cols = ["fetched_at", "capture_id"]
        self._pages = MonthlyTables(
            self._spark,
            f"{progress_folder.path}/pages",
            ["pages"],
            key_cols,
            race_month(),
            version_cols,
        )

    def advance(
        self, through: date = date.max, pages_per_step: int = PAGES_PER_STEP
    ) -> None:
        """Sync the output files with the archive for races up to and including ``through``."""
        for day in self.saves([through], pages_per_step):
            log.info("%s is up to date through %s", self._output.path, day)

    def saves(
        self, days: Sequence[date], pages_per_step: int = PAGES_PER_STEP
    ) -> Iterator[date]:
        """Process up to each of ``days`` in turn, yielding the last day covered after each checkpoint."""
        kinds = sorted({dataset.kind for dataset in self.datasets})
        for through in days:
            captures = filter_race_captures(
                filter_by_ranges(self._archive, RaceRange(last_day=through)), *kinds
            ).where("accepted")
            current_pages = materialize(self._current_pages(captures))
            stale_months = [
                month
                for month in fingerprint_months(current_pages)
                if not self._ledger.is_current(month)
            ]
            for months, last_day in self._steps(stale_months, through, pages_per_step):
                self._parse(captures, current_pages, months)
                self._publish(months, last_day)
                if last_day < through:
                    yield last_day
            yield through

    def saved_pages(self) -> DataFrame:
        """Return the source capture metadata for each saved page."""
        pages = (
            self._pages.read()
            if self._pages.has_batch(0)
            else filter_race_captures(self._archive).limit(0)
        )
        return pages.select(*PAGE_COLUMNS)

    def _current_pages(self, captures: DataFrame) -> DataFrame:
        archive_pages = captures.select(*PAGE_COLUMNS, F.lit(False).alias("is_parsed"))
        all_pages = archive_pages.unionByName(
            self.saved_pages().withColumn("is_parsed", F.lit(True))
        )
        latest = all_pages.groupBy("kind", "race_id").agg(
            *alias_columns(page="max(struct(fetched_at, capture_id, is_parsed))")
        )
        return latest.select("kind", "race_id", "page.capture_id", "page.is_parsed")

    def _steps(
        self, stale_months: Sequence[MonthInput], through: date, pages_per_step: int
    ) -> Iterator[tuple[list[MonthInput], date]]:
        """Batch the stale months into steps, each with its last day. An unfinished year resumes even if not stale."""
        unparsed_counts = Counter()
        watermark = self._ledger.handled_through
        if watermark and watermark < min(through, _year_end(watermark)):
            unparsed_counts[watermark.replace(day=1)] = 0
        for month in stale_months:
            unparsed_counts[month.month] += month.unparsed
        steps = list(
            group_months_into_steps(
                dict(sorted(unparsed_counts.items())), pages_per_step
            )
        )
        for step, next_step in zip_longest(steps, steps[1:]):
            ends_year = next_step is None or next_step[0].year > step[-1].year
            last_day = (
                _year_end(step[-1])
                if ends_year
                else RaceRange.of_months(step[0], step[-1]).last_day
            )
            yield [month for month in stale_months if month.month in step], min(
                last_day, through
            )

    def _parse(
        self,
        captures: DataFrame,
        current_pages: DataFrame,
        months: Sequence[MonthInput],
    ) -> None:
        if unparsed_months := sorted(
            {month.month for month in months if month.unparsed}
        ):
            unparsed_pages = current_pages.where(
                ~F.col("is_parsed") & race_month().isin(unparsed_months)
            )
            pages = fetch_captures(
                filter_by_months(captures, unparsed_months), unparsed_pages
            )
            self._pages.merge(
                self._pages.next_batch_id(),
                parse_pages(pages, *self.datasets, output=self._output.path),
            )

    def _publish(self, months: Sequence[MonthInput], last_day: date) -> None:
        prev_watermark = self._ledger.handled_through
        watermark = max(prev_watermark or date.min, last_day)
        resumed_years = (
            {prev_watermark.year}
            if prev_watermark
            and prev_watermark < min(last_day, _year_end(prev_watermark))
            else set()
        )
        export_months = {}
        for dataset in self.datasets:
            export_months[dataset.name] = {
                month.month for month in months if month.kind == dataset.kind
            }
            if dataset is not NAMED_RESULTS:
                years = resumed_years | {
                    month.year for month in export_months[dataset.name]
                }
                export_months[dataset.name] = {
                    date(year, month_no, 1)
                    for year in years
                    for month_no in range(1, 13)
                }
        if stale_datasets := [
            dataset for dataset in self.datasets if export_months[dataset.name]
        ]:
            pages = self._pages.read(months=set().union(*export_months.values()))
            exports = (
                partial(
                    self._write, pages, dataset, export_months[dataset.name], watermark
                )
                for dataset in stale_datasets
            )
            run_concurrently(self._spark, *exports)
        self._ledger.record(months, watermark)

    def _write(
        self,
        pages: DataFrame,
        dataset: Dataset,
        months: Collection[date],
        reached: date,
    ) -> None:
        """Write a dataset's files for ``months``: all final files in one pass, and an unfinished year as a snapshot."""
        if dataset is NAMED_RESULTS:
            periods = {format_period(month, "month") for month in months}
            records = format_dataset_records(
                _rows(pages, NAMED_RESULTS, periods), NAMED_RESULTS, file_per="month"
            )
            records.export(
                f"{self._output.path}/{NAMED_RESULTS.name}",
                NAMED_RESULTS.name,
                covering=periods,
            )
            return
        unfinished_years = {
            format_period(month, "year")
            for month in months
            if reached < _year_end(month)
        }
        if (
            finished_years := {format_period(month, "year") for month in months}
            - unfinished_years
        ):
            records = format_dataset_records(
                coerce_numeric(_rows(pages, dataset, finished_years), dataset.numeric),
                dataset,
            )
            records.export(
                self._output.path, dataset.name, FINAL_SUFFIX, finished_years
            )
            # A finished year with no records has no final file to supersede its snapshot, so clear the snapshot.
            if empty_years := finished_years - set(records.periods):
                replace(records, prefixes=()).export(
                    self._output.path, dataset.name, SNAPSHOT_SUFFIX, empty_years
                )
        if unfinished_years:
            records = format_dataset_records(
                _rows(pages, dataset, unfinished_years), dataset
            ).finished_by(reached)
            records.export(
                self._output.path, dataset.name, SNAPSHOT_SUFFIX, unfinished_years
            )

    def records(self) -> DataFrame:
        """Read the output files with ``read_raw_records`` and add ``dataset``. A final file supersedes its snapshot."""
        prefixes = tuple(f"{dataset.name}_" for dataset in self.datasets)
        files = {
            subfolder + name
            for subfolder in ("", f"{NAMED_RESULTS.name}/")
            for name in self._output.names(subfolder)
            if name.startswith(prefixes) and name.endswith(FINAL_SUFFIX)
        }
        files -= {name.removesuffix(FINAL_SUFFIX) + SNAPSHOT_SUFFIX for name in files}
        records = read_raw_records(
            self._spark, [f"{self._output.path}/{name}" for name in sorted(files)]
        )
        return records.withColumn(
            "dataset", F.regexp_extract("file_name", "^[a-z]+", 0)
        )

    def report(self) -> DataFrame:
        """Count the races and records in the output files by dataset and month."""
        return (
            self.records()
            .where("record_no > 0")
            .withColumn("race_id", F.substring("csv_record", 1, 12))
            .groupBy("dataset", race_month().alias("race_month"))
            .agg(*alias_columns(races="count(DISTINCT race_id)", row_count="count(*)"))
        )


def datasets_save(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] | None = None,
    end: str | None = None,
    pages_per_step: int = PAGES_PER_STEP,
    output: str | None = None,
) -> DataFrame:
    """Extract datasets to CSV with checkpoints; a rerun reprocesses only the months whose pages have changed.

    Named results get one file per month, and other datasets one per year. A year that ``end`` leaves unfinished gets
    an untyped snapshot of its finished months. The output matches that of a fresh run, regardless of earlier runs.
    """
    through = date.max if end is None else parse_day(end)
    run = IncrementalRun(
        read_table(spark, data_dir, "race_pages"),
        datasets,
        resolve_output_folder(spark, output),
    )
    run.advance(through, pages_per_step)
    return run.report()


def datasets_save_and_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] | None = None,
    stop_after: str = "20250629",
    output: str | None = None,
) -> DataFrame:
    """Simulate a run that is interrupted mid-month and resumed; compare row counts at the stop and on completion."""
    folder = resolve_output_folder(spark, output)
    stop_day = parse_day(stop_after)
    interrupted_run = IncrementalRun(
        read_table(spark, data_dir, "race_pages"), datasets, folder
    )
    for day in interrupted_run.saves([stop_day, date.max]):
        if day == stop_day:
            break
    counts_at_stop = materialize(
        interrupted_run.report().selectExpr(
            "dataset", "race_month", "row_count AS rows_at_stop"
        )
    )
    final_counts = datasets_save(spark, data_dir, datasets=datasets, output=folder)
    return final_counts.join(
        counts_at_stop, ["dataset", "race_month"], "left"
    ).selectExpr(
        "dataset",
        "race_month",
        "zeroifnull(rows_at_stop) AS rows_at_stop",
        "races",
        "row_count",
    )
