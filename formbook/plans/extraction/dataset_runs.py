"""End-to-end jobs that extract each dataset from the page archive to CSV files."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import CARDS, NAMED_RESULTS, PAYOUTS, RESULTS, Dataset
from formbook.datasets.finishing_tables import CELL_FIELDS
from formbook.datasets.past_runs import pivot_latest_runs
from formbook.operators.extraction import extract, source_order, explode_text_rows
from formbook.operators.relational import alias_columns, coerce_numeric
from formbook.session import run_concurrently
from formbook.sinks.csv import SNAPSHOT_SUFFIX, CsvRecords, append_csv
from formbook.sinks.dataset_files import format_dataset_records
from formbook.sinks.tables import append_report
from formbook.sources.archive import RaceRange, scan_archive
from formbook.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def _extract_range(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    race_range: RaceRange,
    folder: str,
) -> DataFrame:
    """Parse the pages in the range once and return their rows as raw text."""
    return explode_text_rows(
        extract(
            scan_archive(spark, data_dir, race_range, dataset.kind),
            dataset,
            output=folder,
        ),
        dataset,
    )


def _write_daily_report(rows: DataFrame, dataset: Dataset, folder: str) -> None:
    daily_counts = rows.rollup("race_date").agg(
        *alias_columns(races="count_if(row_no = 1)", row_count="count(*)")
    )
    observation = Observation()
    daily_counts = daily_counts.withColumn("dataset", F.lit(dataset.name)).observe(
        observation, F.max("row_count").alias("rows")
    )
    append_report(daily_counts, f"{folder}/reports/races_per_day")
    log.info("%s: %s rows", dataset.name, observation.get["rows"] or "no")


def _write_yearly_files(
    rows: DataFrame,
    dataset: Dataset,
    race_range: RaceRange,
    folder: str,
    **format_options,
) -> DataFrame:
    """Write the daily report, the raw text snapshots and the final typed files, and return the typed rows."""
    spark = rows.sparkSession
    typed_rows = coerce_numeric(rows, dataset.numeric)

    def write_snapshot(records: CsvRecords) -> None:
        records.finished_by(race_range.last_day).export(
            folder, dataset.name, SNAPSHOT_SUFFIX
        )

    def write_final(records: CsvRecords) -> None:
        records.export(folder, dataset.name)

    def format_and_write(df: DataFrame, *writers: Callable[[CsvRecords], None]) -> None:
        records = format_dataset_records(df, dataset, **format_options)
        run_concurrently(spark, *(partial(writer, records) for writer in writers))

    # Without numeric columns, snapshots and final files use identical records, so format them only once.
    tasks = (
        [(rows, write_snapshot), (typed_rows, write_final)]
        if dataset.numeric
        else [(rows, write_snapshot, write_final)]
    )
    run_concurrently(
        spark,
        partial(_write_daily_report, rows, dataset, folder),
        *(partial(format_and_write, *task) for task in tasks),
    )
    return typed_rows


def named_results(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = None,
    end: str | None = None,
    venues: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract finishing tables with the race's name, all text, and append them to CSV.

    Rows go to ``<output>/named`` in order of day, listed venue, race and row. Nothing is replaced,
    so running a range twice stores it twice.
    """
    race_range = RaceRange.of(start=start, end=end, venues=venues)
    folder = resolve_output_folder(spark, output)
    rows = _extract_range(spark, data_dir, NAMED_RESULTS, race_range, folder)
    run_concurrently(
        spark,
        lambda: _write_daily_report(rows, NAMED_RESULTS, folder),
        lambda: append_csv(
            rows,
            f"{folder}/{NAMED_RESULTS.name}",
            NAMED_RESULTS.headers,
            source_order(race_range.venues),
        ),
    )
    return rows.select("race_id", "race_name", "row_no", *CELL_FIELDS)


def race_results(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    start: str | None = None,
    end: str | None = None,
    output: str | None = None,
    file_per: str = "year",
) -> DataFrame:
    """Extract typed finishing tables with horse, jockey and trainer ids, into a CSV file per year.

    Beside ``results_<year>.csv`` lies ``results_<year>_temp.csv``, the finished months as text, in
    which values that are no numbers can still be seen. A rerun takes over both.
    """
    race_range = RaceRange.of(year, start, end)
    folder = resolve_output_folder(spark, output)
    rows = _extract_range(spark, data_dir, RESULTS, race_range, folder)
    return _write_yearly_files(rows, RESULTS, race_range, folder, file_per=file_per)


def race_payouts(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    start: str | None = None,
    end: str | None = None,
    output: str | None = None,
    file_per: str = "year",
) -> DataFrame:
    """Extract every winning combination and its payout into one CSV file per year.

    Writes ``payouts_<year>.csv`` and its raw text snapshot, as in :func:`race_results`.
    """
    race_range = RaceRange.of(year, start, end)
    folder = resolve_output_folder(spark, output)
    rows = _extract_range(spark, data_dir, PAYOUTS, race_range, folder)
    return _write_yearly_files(rows, PAYOUTS, race_range, folder, file_per=file_per)


def race_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    start: str | None = None,
    end: str | None = None,
    run_numbers: Sequence[int] | None = None,
    output: str | None = None,
    file_per: str = "year",
) -> DataFrame:
    """Extract each race's entrants, with past runs pivoted to columns, into one CSV file per year.

    Writes ``cards_<year>.csv`` and its snapshot, as in :func:`race_results`, with eleven columns for every run
    number on that year's cards. The returned DataFrame has ``prev1_`` columns for the latest run and the rest
    as JSON in ``other_runs``. If ``run_numbers`` is given, the files and the DataFrame pivot only those runs.
    """
    race_range = RaceRange.of(year, start, end)
    folder = resolve_output_folder(spark, output)
    rows = _extract_range(spark, data_dir, CARDS, race_range, folder)
    _write_yearly_files(
        rows, CARDS, race_range, folder, file_per=file_per, run_numbers=run_numbers
    )
    return (
        pivot_latest_runs(rows)
        if run_numbers is None
        else pivot_latest_runs(rows, run_numbers)
    )
