"""Inspect how pages are parsed into rows. The meeting filter is reported here, but not applied."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import (
    CARDS,
    COUNTED_DATASETS,
    NAMED_RESULTS,
    PAYOUTS,
    RESULTS,
    Dataset,
)
from formbook.datasets.finishing_tables import race_name
from formbook.datasets.payouts import parse_bets
from formbook.functions.keys import meeting_id, race_no
from formbook.operators.extraction import (
    parse_current_pages,
    count_rows_per_page,
    select_current_pages,
    explode_text_rows,
)
from formbook.operators.relational import alias_columns
from formbook.sources.tables import read_table


def _row_widths(dataset: Dataset) -> Column:
    if dataset is NAMED_RESULTS:
        return F.col(NAMED_RESULTS.name)["rows"]["width"]
    table = dataset.table(F.col(dataset.name))
    return F.transform(table["cells"] if dataset.name == CARDS.name else table, F.size)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells in each row of every dataset's source HTML table, to help diagnose dropped rows."""
    pages = select_current_pages(
        read_table(spark, data_dir, "race_pages"), *COUNTED_DATASETS
    )
    width_cols = alias_columns(
        **{dataset.name: _row_widths(dataset) for dataset in COUNTED_DATASETS}
    )
    return (
        pages.unpivot("race_id", width_cols, "dataset", "widths")
        .selectExpr("dataset", "race_id", "posexplode(widths) AS (at, cells)")
        .selectExpr("dataset", "race_id", "at + 1 AS table_row_no", "cells")
    )


def race_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every race from the title or heading of its root page, with or without a finishing table."""
    pages = select_current_pages(
        read_table(spark, data_dir, "race_pages"), NAMED_RESULTS
    )
    return pages.select("race_id", race_name().alias("race_name"))


def printed_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bets as raw text; a nonzero ``unpaired`` means that combinations and prices are misaligned."""
    return (
        select_current_pages(read_table(spark, data_dir, "race_pages"), PAYOUTS)
        .select(
            "race_id", F.posexplode(parse_bets(F.col(PAYOUTS.name))).alias("at", "bet")
        )
        .selectExpr(
            "race_id",
            "at + 1 AS bet_no",
            "bet.bet_type",
            "array_join(bet.combinations, '|') AS combinations",
            "array_join(bet.prices, '|') AS prices",
            "abs(size(bet.combinations) - size(bet.prices)) AS unpaired",
        )
    )


def printed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the finishing tables of all result pages as text, before any number is read."""
    return explode_text_rows(
        parse_current_pages(read_table(spark, data_dir, "race_pages"), RESULTS), RESULTS
    )


def meeting_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report race and row counts per dataset and meeting, and whether the meeting passes the meeting filter."""
    parsed = parse_current_pages(
        read_table(spark, data_dir, "race_pages"), *COUNTED_DATASETS
    )
    return (
        count_rows_per_page(parsed, *COUNTED_DATASETS)
        .where("page_rows > 0")
        .groupBy("dataset", meeting_id().alias("meeting_id"))
        .agg(
            *alias_columns(
                races="count(*)",
                row_count="sum(page_rows)",
                kept=F.bool_or(race_no() == 1),
            )
        )
    )
