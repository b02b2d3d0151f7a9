"""Export saved rows as yearly CSV files and snapshots."""

from collections import defaultdict
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import CARDS, PAYOUTS, RESULTS, Dataset
from formbook.datasets.past_runs import (
    PAST_RUN_FIELDS,
    past_run_column_name,
    build_past_run_headers,
    pivot_past_runs,
)
from formbook.functions.keys import race_date
from formbook.operators.relational import alias_columns, coerce_numeric
from formbook.operators.saved_rows import get_current_rows
from formbook.session import run_concurrently
from formbook.sinks.csv import (
    export_csv,
    export_snapshot,
    year_from_file_name,
    is_month_complete,
)
from formbook.sources.archive import parse_day
from formbook.sources.csv_bodies import split_fields
from formbook.sources.csv_files import read_raw_records
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder


def _export_typed(
    saved_rows: DataFrame, dataset: Dataset, folder: str, file_per: str
) -> DataFrame:
    typed_rows = coerce_numeric(get_current_rows(saved_rows), dataset.numeric)
    paths = export_csv(
        typed_rows, folder, dataset.name, dataset.headers, "row_id", file_per=file_per
    )
    records = read_raw_records(saved_rows.sparkSession, paths)
    return records.select(
        year_from_file_name().alias("race_year"), "record_no", "csv_record"
    )


def results_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    file_per: str = "year",
) -> DataFrame:
    """Export the saved results, typed and sorted, as one CSV file per year, and return the written records."""
    return _export_typed(
        read_table(spark, data_dir, "result_rows"),
        RESULTS,
        resolve_output_folder(spark, output),
        file_per,
    )


def payouts_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    file_per: str = "year",
) -> DataFrame:
    """Export the saved payouts, typed and sorted, as one CSV file per year, and return the written records."""
    return _export_typed(
        read_table(spark, data_dir, "payout_rows"),
        PAYOUTS,
        resolve_output_folder(spark, output),
        file_per,
    )


def _find_populated_columns(
    cards: DataFrame,
) -> tuple[list[int], dict[frozenset[str], list[int]]]:
    """Return the past-run numbers in use, and the years grouped by their set of populated wide-format columns."""
    card_exprs = ", ".join(
        f"if(count({name}) > 0, '{name}', NULL)" for name in CARDS.headers
    )
    past_run_exprs = ", ".join(
        f"if(count(run.{name}) > 0, '{name}', NULL)" for name in PAST_RUN_FIELDS
    )
    column_usage = (
        cards.withColumn(
            "run", F.expr("explode_outer(filter(past_runs, run -> run.run_no >= 0))")
        )
        .groupBy("race_year", "run.run_no")
        .agg(
            *alias_columns(
                own=f"array_compact(array({card_exprs}))",
                past=f"array_compact(array({past_run_exprs}))",
            )
        )
        .collect()
    )
    columns_by_year = defaultdict(set)
    years_by_columns = defaultdict(list)
    for row in column_usage:
        columns_by_year[row.race_year].update(
            row.own, (past_run_column_name(row.run_no, name) for name in row.past)
        )
    for year, columns in columns_by_year.items():
        years_by_columns[frozenset(columns)].append(year)
    return sorted({row.run_no for row in column_usage if row.past}), years_by_columns


def _count_populated_values(records: DataFrame, max_columns: int) -> DataFrame:
    """Count the non-null values in each column of each year's files."""
    count_exprs = ", ".join(
        f"count(get(fields, {index})) - 1" for index in range(max_columns)
    )
    return (
        records.withColumn("fields", split_fields(F.col("csv_record")))
        .groupBy("file_name")
        .agg(
            *alias_columns(
                records="count(*) - 1",
                header="max(csv_record) FILTER (WHERE record_no = 0)",
                counts=f"array({count_exprs})",
            )
        )
        .select(
            "file_name",
            "records",
            "counts",
            F.posexplode(split_fields(F.col("header"))).alias("at", "header"),
        )
        .groupBy(year_from_file_name().alias("race_year"), "header")
        .agg(*alias_columns(records="sum(records)", filled="sum(counts[at])"))
    )


def cards_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    file_per: str = "year",
) -> DataFrame:
    """Export the saved cards as yearly CSV files with past runs pivoted to columns; return non-null counts per column.

    Each year's file has only the columns populated in that year. Years with the same columns share one write,
    and the writes run concurrently. Monthly and daily files use the columns of their year.
    """
    folder = resolve_output_folder(spark, output)
    cards = materialize(get_current_rows(read_table(spark, data_dir, "card_rows")))
    run_numbers, years_by_columns = _find_populated_columns(cards)
    wide_cards = pivot_past_runs(cards, run_numbers)
    headers = {**CARDS.headers, **build_past_run_headers(run_numbers)}

    def export_years(columns: frozenset[str], years: list[int]) -> list[str]:
        selected_headers = {
            name: header for name, header in headers.items() if name in columns
        }
        rows = wide_cards.where(F.col("race_year").isin(years))
        return export_csv(
            rows, folder, CARDS.name, selected_headers, "row_id", file_per=file_per
        )

    paths = list(
        chain(
            *run_concurrently(
                spark,
                *(partial(export_years, *group) for group in years_by_columns.items()),
            )
        )
    )
    return _count_populated_values(read_raw_records(spark, paths), len(headers))


def _write_snapshots(
    saved_rows: DataFrame, dataset: Dataset, through: str | None, folder: str
) -> DataFrame:
    """Write the snapshots and return year-to-date totals for each month end.

    Each month's snapshot would overwrite the previous one, so only the last is written; the earlier
    snapshots are prefixes of it.
    """
    last_day = date.max if through is None else parse_day(through)
    rows = get_current_rows(saved_rows)
    export_snapshot(rows, folder, dataset.name, dataset.headers, "row_id", last_day)
    monthly_totals = (
        rows.groupBy("race_id")
        .agg(*alias_columns(race_rows="count(*)"))
        .groupBy(F.last_day(race_date()).alias("added"))
        .agg(
            *alias_columns(
                races="count(*)", new_rows="sum(race_rows)", last_race_id="max(race_id)"
            )
        )
    )
    remaining_month_ends = "transform(sequence(0, 12 - month(added)), later -> last_day(add_months(added, later)))"
    return (
        monthly_totals.withColumn("month_end", F.explode(F.expr(remaining_month_ends)))
        .where(is_month_complete(last_day, "month_end"))
        .groupBy("month_end")
        .agg(
            *alias_columns(
                races="sum(races)",
                row_count="sum(new_rows)",
                new_rows="sum(if(added = month_end, new_rows, 0))",
                last_race_id="max(last_race_id)",
            )
        )
    )


def month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    through: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Snapshot each year's saved results as raw text, covering the months complete as of ``through``."""
    saved_rows = read_table(spark, data_dir, "result_rows")
    return _write_snapshots(
        saved_rows, RESULTS, through, resolve_output_folder(spark, output)
    )


def payout_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    through: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Snapshot each year's saved payouts as raw text, covering the months complete as of ``through``."""
    saved_rows = read_table(spark, data_dir, "payout_rows")
    return _write_snapshots(
        saved_rows, PAYOUTS, through, resolve_output_folder(spark, output)
    )
