"""CSV record formatting for the four datasets, shared by all extraction jobs for a consistent file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.datasets import CARDS, Dataset
from formbook.datasets.past_runs import (
    PAST_RUN_FIELDS,
    build_past_run_headers,
    collect_run_numbers_by_year,
)
from formbook.functions import map_lookup
from formbook.functions.arrays import evaluate_once
from formbook.functions.keys import race_year
from formbook.sinks.csv import CsvRecords, csv_record, encode_csv_fields, format_records


def format_dataset_records(
    rows: DataFrame,
    dataset: Dataset,
    file_per: str = "year",
    run_numbers: Sequence[int] | None = None,
) -> CsvRecords:
    """Format a dataset's string or typed rows as CSV records with the dataset's headers.

    Card files get eleven extra columns for each run number present in that year, or for each of ``run_numbers``.
    All years are formatted in a single pass, even if their columns differ.
    """
    base_record = csv_record(rows, dataset.headers)
    headers = list(dataset.headers.values())
    if dataset is not CARDS or not (
        numbers_by_year := collect_run_numbers_by_year(rows, run_numbers)
    ):
        return format_records(
            rows, base_record, lambda period: headers, "row_no", file_per
        )

    run_entries = F.transform(
        "past_runs",
        lambda run: F.struct(
            run["run_no"], encode_csv_fields(run.dropFields("run_no"))
        ),
    )
    year_run_numbers = map_lookup(
        {
            year: F.lit(numbers).cast("array<int>")
            for year, numbers in numbers_by_year.items()
        },
        race_year(),
    )
    empty_fields = F.lit("," * (len(PAST_RUN_FIELDS) - 1))

    def build_past_run_fields(runs_by_number: Column) -> Column:
        return F.transform(
            year_run_numbers,
            lambda run_no: F.coalesce(runs_by_number[run_no], empty_fields),
        )

    def build_header(period: str) -> list[str]:
        return [
            *headers,
            *build_past_run_headers(numbers_by_year.get(int(period[:4]), [])).values(),
        ]

    record = F.concat_ws(
        ",",
        base_record,
        evaluate_once(F.map_from_entries(run_entries), build_past_run_fields),
    )
    return format_records(rows, record, build_header, "row_no", file_per)
