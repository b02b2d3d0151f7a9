"""Rebuild all four datasets from one scan of the archive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import DATASETS, Dataset
from formbook.functions.keys import race_year
from formbook.operators.extraction import (
    extract,
    summarise_row_counts,
    explode_typed_rows,
)
from formbook.operators.relational import union_all
from formbook.session import run_concurrently
from formbook.sinks.tables import overwrite_partitions
from formbook.sources.archive import RaceRange, filter_by_ranges
from formbook.sources.tables import read_table
from formbook.workspace import resolve_output_folder


def archive_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the four datasets as tables partitioned by year, and return a summary of their row counts.

    If ``years`` is given, only those partitions are extracted and overwritten. Race cards keep their
    past runs as an array, so the table schema is the same for every year.
    """
    folder = resolve_output_folder(spark, output)
    archive = read_table(spark, data_dir, "race_pages")
    if years is not None:
        archive = filter_by_ranges(archive, *map(RaceRange.of, years))
    pages = extract(archive, *DATASETS.values(), output=folder).withColumn(
        "race_year", race_year()
    )

    def write_dataset(dataset: Dataset) -> DataFrame:
        rows = explode_typed_rows(pages, dataset, "race_year")
        table = overwrite_partitions(
            rows, f"{folder}/{dataset.name}", "race_year", years
        )
        return table.select(
            F.lit(dataset.name).alias("dataset"), "race_year", "race_id", "row_no"
        )

    tables = run_concurrently(
        spark, *(partial(write_dataset, dataset) for dataset in DATASETS.values())
    )
    return summarise_row_counts(union_all(tables), "dataset", "race_year")
