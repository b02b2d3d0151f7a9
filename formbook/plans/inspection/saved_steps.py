"""Inspect how saved rows are transformed for export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import CARDS, PAYOUTS
from formbook.datasets.past_runs import collect_run_numbers, pivot_past_runs
from formbook.operators.relational import coerce_numeric, union_all
from formbook.operators.running import with_running_sums
from formbook.operators.saved_rows import get_current_rows
from formbook.sources.tables import read_table
from formbook.workspace import materialize


def saved_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows and distinct races in each saved table."""
    return union_all(
        get_current_rows(read_table(spark, data_dir, table)).selectExpr(
            f"'{table}' AS saved_table",
            "count(DISTINCT race_id) AS races",
            "count(*) AS row_count",
        )
        for table in ("result_rows", "payout_rows", "card_rows")
    )


def typed_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the current saved payout amounts to numbers; invalid values become null and their rows are kept."""
    rows = get_current_rows(read_table(spark, data_dir, "payout_rows"))
    return coerce_numeric(rows.select("row_id", *PAYOUTS.headers), PAYOUTS.numeric)


def wide_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the past runs of the current saved cards into eleven columns per run number."""
    current_rows = get_current_rows(read_table(spark, data_dir, "card_rows"))
    cards = materialize(current_rows.select("row_id", *CARDS.headers, "past_runs"))
    return pivot_past_runs(cards, collect_run_numbers(cards))


def export_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current saved result's record number within its yearly CSV file."""
    rows = get_current_rows(read_table(spark, data_dir, "result_rows")).select(
        "row_id", "race_id", "race_year"
    )
    day_key = F.substring("race_id", 1, 8)
    return with_running_sums(
        materialize(rows),
        ["race_year"],
        day_key,
        ["race_id", "row_id"],
        record_no=F.lit(1),
    )
