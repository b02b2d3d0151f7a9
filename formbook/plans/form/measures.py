"""Numeric measures parsed from the composite text fields of saved results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions import racing
from formbook.functions.numbers import number
from formbook.operators.relational import alias_columns
from formbook.operators.saved_rows import get_current_rows
from formbook.operators.windows import (
    THROUGH,
    Framed,
    with_row_number,
    with_window_aggregates,
)
from formbook.sources.tables import read_table


def runner_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result's outcome, age, weights, time and running positions; unparseable values become null."""
    sex, age = racing.parse_sex_and_age()
    body_kg, body_change = racing.parse_body_weight()
    positions = racing.positions()
    return get_current_rows(read_table(spark, data_dir, "result_rows")).select(
        "row_id",
        "race_id",
        *alias_columns(
            outcome=racing.parse_outcome(),
            place=racing.place(),
            sex=sex,
            age=age,
            apprentice=F.col("carried_weight")
            .rlike(racing.APPRENTICE_MARK_PATTERN)
            .eqNullSafe(True),
            carried_kg=number(
                F.regexp_replace("carried_weight", racing.APPRENTICE_MARK_PATTERN, "")
            ),
            seconds=racing.seconds(),
            first_position=F.element_at(positions, 1),
            last_position=F.element_at(positions, -1),
            body_kg=body_kg,
            body_change=body_change,
        ),
    )


def lengths_behind_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each finisher's distance behind the winner as the running sum of margins between finishers.

    An unparseable margin makes the distance null for that horse and every horse behind it.
    """
    rows = get_current_rows(read_table(spark, data_dir, "result_rows"))
    parsed = rows.select(
        "row_id",
        "race_id",
        *alias_columns(place=racing.place(), margin_lengths=racing.margin_lengths()),
    )
    window_keys = ["race_id"], ["place", "row_id"]
    finishers = with_row_number(
        parsed.where("place IS NOT NULL"), *window_keys, "position"
    )
    margins = finishers.withColumn(
        "margin_lengths", F.expr("if(position = 1, 0D, margin_lengths)")
    )
    running_sum, running_count = (
        Framed(agg_func, F.col("margin_lengths"), THROUGH)
        for agg_func in (F.sum, F.count)
    )
    cumulative_margins = with_window_aggregates(
        margins, *window_keys, total=running_sum, readable=running_count
    )
    return cumulative_margins.selectExpr(
        *parsed.columns, "if(readable = position, total, NULL) AS lengths_behind"
    )
