"""Inspect how race card lines are parsed into entrants. The meeting filter is not applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import CARDS, COUNTED_CARDS
from formbook.datasets.cards import card_lines, count_runners
from formbook.functions.numbers import parse_integer
from formbook.operators.extraction import (
    parse_current_pages,
    select_current_pages,
    explode_text_rows,
)
from formbook.operators.relational import alias_columns
from formbook.sources.tables import read_table


def _read_card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = select_current_pages(
        read_table(spark, data_dir, "race_pages"), COUNTED_CARDS
    )
    return pages.select("race_id", card_lines(F.col(CARDS.name)).alias("lines"))


def card_field_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runner count and highest past-run number for each card."""
    max_run_no = (
        "array_max(transform(lines.run_digits, digits -> try_cast(digits AS INT)))"
    )
    return _read_card_lines(spark, data_dir).select(
        "race_id",
        *alias_columns(field_size=count_runners(F.col("lines")), last_run_no=max_run_no)
    )


def card_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct card labels and the field each maps to, which helps detect near-duplicate labels."""
    lines = _read_card_lines(spark, data_dir).selectExpr("race_id", "inline(lines)")
    return lines.groupBy("label", "runner_field").agg(
        *alias_columns(lines="count(*)", last_race_id="max(race_id)")
    )


def card_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each card into one row per entrant, with a count of its past runs."""
    entrants = explode_text_rows(
        parse_current_pages(read_table(spark, data_dir, "race_pages"), CARDS), CARDS
    )
    return entrants.selectExpr("* EXCEPT (past_runs)", "size(past_runs) AS past_count")


def card_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entrants on each card whose horse number differs from their column position from the right."""
    matches_position = parse_integer("horse_no").eqNullSafe(F.col("row_no"))
    counts = alias_columns(
        entrants="count(*)", out_of_place=F.count_if(~matches_position)
    )
    return card_entrants(spark, data_dir).groupBy("race_id").agg(*counts)
