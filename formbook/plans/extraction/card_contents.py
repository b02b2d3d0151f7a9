"""Extract race cards into long-format tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import CARDS
from formbook.datasets.cards import card_lines, build_card_selector, count_runners
from formbook.datasets.past_runs import explode_past_runs
from formbook.operators.captures import get_current_pages, filter_race_captures
from formbook.operators.elements import TEXT, select_elements
from formbook.operators.extraction import extract, explode_text_rows
from formbook.operators.page_failures import materialize_parsed_pages
from formbook.sources.tables import read_table


def card_labelled_cells(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Unpivot cards into (runner, label, value) rows, including the lines that the cards dataset ignores.

    Keeps only lines with one cell per runner and excludes past-run lines. Meetings are not filtered on race 01.
    """
    pages = get_current_pages(
        filter_race_captures(read_table(spark, data_dir, "race_pages"), CARDS.kind)
    )
    return (
        materialize_parsed_pages(
            select_elements(
                pages.select("race_id", "html"), {"card": build_card_selector(TEXT)}
            ),
            output,
        )
        .select("race_id", card_lines(F.col("card")).alias("lines"))
        .withColumn("field_size", count_runners(F.col("lines")))
        .selectExpr(
            "race_id", "field_size", "posexplode_outer(lines) AS (line_at, line)"
        )
        .where("size(line.cells) = field_size AND line.run_digits IS NULL")
        .selectExpr("*", "posexplode(line.cells) AS (from_left, cell_text)")
        .selectExpr(
            "race_id",
            "line_at + 1 AS line_no",
            "field_size - from_left AS row_no",
            "field_size",
            "line.label",
            "line.runner_field",
            "cell_text",
        )
    )


def card_past_runs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract one row per past run listed on the cards, with no limit on the number of runs."""
    entrants = explode_text_rows(
        extract(read_table(spark, data_dir, "race_pages"), CARDS, output=output), CARDS
    )
    past_runs = explode_past_runs(entrants, "race_id", "row_no", "horse_no", "horse_id")
    return past_runs.selectExpr(
        "race_id", "row_no", "run_no", "* EXCEPT (race_id, row_no, run_no)"
    )
