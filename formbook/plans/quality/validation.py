"""Run data quality checks on saved rows and split them into clean and quarantine tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import PAYOUTS, RESULTS, Dataset
from formbook.functions.bets import NOT_SOLD, leg_count, legs
from formbook.functions.numbers import parse_number, parse_integer
from formbook.functions.racing import known_id, place, seconds
from formbook.operators.relational import alias_columns, union_all
from formbook.operators.saved_rows import (
    get_current_rows,
    distinct_rows,
    get_invalid_key_rows,
    get_latest_loads,
)
from formbook.operators.windows import BEFORE, Framed, with_window_aggregates
from formbook.sinks.tables import write_table
from formbook.sources.tables import read_table
from formbook.workspace import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)

FATAL_CHECKS = ("bad_horse_nos", "bad_places", "time_inversions")


def count_cast_failures(saved_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the non-empty strings in a dataset's numeric columns that fail to parse as numbers."""
    failure_cols = [
        F.when(
            (F.col(name) != "") & parse_number(name, data_type).isNull(), F.col(name)
        ).alias(name)
        for name, data_type in dataset.numeric.items()
    ]
    failures_df, total_rows = materialize_with_count(
        get_current_rows(saved_df).select("race_id", *failure_cols)
    )
    return (
        failures_df.unpivot(
            "race_id", list(dataset.numeric), "column_name", "raw_value"
        )
        .where("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            *alias_columns(
                row_count="count(*)",
                races="count(DISTINCT race_id)",
                first_race_id="min(race_id)",
            )
        )
        .withColumn("share", F.try_divide("row_count", F.lit(total_rows)))
    )


def numeric_coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved values that silently become null when cast to their numeric types."""
    result_failures_df = count_cast_failures(
        read_table(spark, data_dir, "result_rows"), RESULTS
    )
    return result_failures_df.unionByName(
        count_cast_failures(read_table(spark, data_dir, "payout_rows"), PAYOUTS)
    )


def _add_race_window_stats(df: DataFrame) -> DataFrame:
    """Add the counts and running maxima needed by the row checks, using windows to avoid a self-join."""
    placed_time = F.when(F.isnotnull("place"), F.col("seconds"))
    preceding_aggs = {
        "ahead": Framed(F.count, F.col("place"), BEFORE),
        "slowest_ahead": Framed(F.max, placed_time, BEFORE),
    }
    ranked_df = with_window_aggregates(
        df.withColumn("order", F.zeroifnull("place")),
        ["race_id"],
        ["order"],
        **preceding_aggs,
    )
    return with_window_aggregates(
        ranked_df, ["race_id", "number"], same_number=Framed(F.count, F.col("number"))
    )


def _row_check_conditions() -> dict[str, Column]:
    ids = F.concat(
        *(known_id(name) for name in ("horse_id", "jockey_id", "trainer_id"))
    )
    return {
        "winners": F.col("place") == 1,
        "bad_horse_nos": F.col("same_number") != 1,
        "unknown_ids": ids.isNull(),
        "bad_places": F.col("place") != F.col("ahead") + 1,
        "time_inversions": F.col("slowest_ahead") > F.col("seconds"),
    }


def validate_races(results_df: DataFrame) -> DataFrame:
    """Count the current result rows matching each check per race, and list the race's ``failed_checks``."""
    parsed_cols = alias_columns(
        place=place(), seconds=seconds(), number=parse_integer("horse_no")
    )
    checks = _row_check_conditions()
    failures = [
        F.when(F.col("winners") == 0, "no_winner"),
        *(F.when(F.col(name) > 0, name) for name in FATAL_CHECKS),
    ]
    return (
        _add_race_window_stats(
            results_df.select(
                "race_id", "horse_id", "jockey_id", "trainer_id", *parsed_cols
            )
        )
        .withColumns(checks)
        .groupBy("race_id")
        .agg(
            *alias_columns(
                row_count="int(count(*))",
                **{name: f"int(count_if({name}))" for name in checks},
            )
        )
        .withColumn("failed_checks", F.array_compact(F.array(*failures)))
    )


def results_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check each saved finishing table for consistency, and split its rows into clean and quarantine.

    A race fails without a winner, or for bad horse numbers, places that skip or overlap, or a horse
    faster than one placed ahead of it. Unknown ids only warn.
    """
    output_dir = resolve_output_folder(spark, output)
    saved_df = read_table(spark, data_dir, "result_rows")
    latest_df = get_latest_loads(saved_df)
    races_df = materialize(validate_races(distinct_rows(latest_df)))
    failed_df = races_df.where("size(failed_checks) > 0").select(
        "race_id", "failed_checks"
    )
    # Split out failed races before deduplicating so that each full row is shuffled only once.
    write_table(
        distinct_rows(latest_df.join(failed_df, "race_id", "left_anti")),
        f"{output_dir}/clean",
    )
    invalid_key_df = (
        get_invalid_key_rows(saved_df)
        .drop("race_date")
        .withColumn("failed_checks", F.lit(["no_race_key"]))
    )
    write_table(
        union_all(
            [distinct_rows(latest_df.join(failed_df, "race_id")), invalid_key_df]
        ),
        f"{output_dir}/quarantine",
    )
    return races_df.selectExpr(
        "* EXCEPT (failed_checks)", "size(failed_checks) = 0 AS passed"
    )


def validate_payouts(payouts_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` to current payout rows, plus the parsed ``legs`` and ``amount`` if both are valid."""
    failure_reason = (
        F.when(leg_count().isNull(), "unknown_type")
        .when(F.col("payout_yen") == NOT_SOLD, "not_sold")
        .when(F.isnull("legs"), "bad_legs")
        .when(F.expr("amount IS NULL OR amount <= 0"), "bad_amount")
    )
    parsed_df = (
        payouts_df.withColumns(
            {"legs": legs(), "amount": parse_integer("payout_yen", "bigint")}
        )
        .withColumn("flaw", failure_reason)
        .withColumns(
            {name: F.when(F.isnull("flaw"), F.col(name)) for name in ("legs", "amount")}
        )
    )
    tickets_df = with_window_aggregates(
        parsed_df,
        ["race_id", "bet_type", "legs"],
        first_id=Framed(F.min, F.col("row_id")),
    )
    verdict = F.expr("coalesce(flaw, if(row_id = first_id, 'valid', 'repeat'))")
    return tickets_df.withColumn("verdict", verdict).drop("flaw", "first_id")


def payouts_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate saved payouts, split each combination into legs, and quarantine the invalid rows."""
    output_dir = resolve_output_folder(spark, output)
    saved_df = read_table(spark, data_dir, "payout_rows")
    validated_df = materialize(validate_payouts(get_current_rows(saved_df)))
    invalid_key_df = (
        get_invalid_key_rows(saved_df)
        .drop("race_date")
        .withColumn("verdict", F.lit("no_race_key"))
    )
    rejected_df = validated_df.where("verdict <> 'valid'").drop("legs", "amount")
    write_table(union_all([rejected_df, invalid_key_df]), f"{output_dir}/quarantine")
    verdicts_df = validated_df.selectExpr(
        "row_id",
        "race_id",
        "bet_type",
        "verdict",
        *(f"get(legs, {i}) AS leg{i + 1}" for i in range(3)),
        "amount AS payout_yen",
    )
    write_table(
        verdicts_df.where("verdict = 'valid'").drop("verdict"), f"{output_dir}/clean"
    )
    return verdicts_df
