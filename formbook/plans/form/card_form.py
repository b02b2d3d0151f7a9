"""Form statistics derived from the past runs listed on race cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets.past_runs import select_past_run_fields
from formbook.functions.arrays import array_sum
from formbook.functions.bets import SHOW, WIN
from formbook.functions.numbers import number
from formbook.functions.racing import known_id, place, run_date, seconds
from formbook.functions.text import blank_to_null
from formbook.operators.relational import alias_columns
from formbook.operators.saved_rows import (
    get_current_rows,
    past_runs,
    build_payout_maps,
    get_runners,
    valid_payouts,
)
from formbook.sinks.tables import write_table, write_yearly_table
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder


def build_run_histories(card_rows: DataFrame) -> DataFrame:
    """Deduplicate past runs by horse and run date, keeping the version from the latest card."""
    cards = get_current_rows(
        select_past_run_fields(
            card_rows, "date", "meeting", "course", "finish", "race_time", "last_3f"
        )
    )
    return (
        past_runs(cards.where(known_id("horse_id").isNotNull()))
        .where("run_date IS NOT NULL")
        .groupBy("horse_id", "run_date")
        .agg(
            *alias_columns(
                run="max_by(run, struct(race_id, ~row_id, -entry_no))",
                sightings="count(*)",
                finish_conflict="(min(nullif(run.finish, '')) <> max(run.finish)) IS TRUE",
            )
        )
        .select(
            "horse_id",
            "run_date",
            *alias_columns(
                venue_name=blank_to_null(F.translate("run.meeting", "0123456789", "")),
                course=blank_to_null("run.course"),
                place=place("run.finish"),
                seconds=seconds("run.race_time"),
                last_3f=number("run.last_3f"),
            ),
            "sightings",
            "finish_conflict",
        )
    )


def horse_history_from_cards(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the past runs from all cards into one history per horse, including races missing from the results."""
    history = build_run_histories(read_table(spark, data_dir, "card_rows"))
    return write_table(history, f"{resolve_output_folder(spark, output)}/horse_history")


def speed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize race times to speed figures, where 100 is the course par adjusted for the daily track variant.

    Times are in tenths of a second and under ten minutes, so low cardinality keeps the exact medians cheap.
    """
    history = build_run_histories(read_table(spark, data_dir, "card_rows"))
    runs = materialize(
        history.select(
            "horse_id", "run_date", "venue_name", "course", "seconds"
        ).dropna()
    )
    course_keys = ["venue_name", "course"]
    track_keys = ["run_date", "venue_name", "surface"]
    par_times = runs.groupBy(*course_keys).agg(
        *alias_columns(par_seconds="median(seconds)", surface="left(course, 1)")
    )
    runs_with_par = runs.join(par_times, course_keys)
    variants = runs_with_par.groupBy(*track_keys).agg(
        *alias_columns(track_variant="median(seconds / par_seconds)")
    )
    return runs_with_par.join(variants, track_keys).selectExpr(
        *runs.columns,
        "par_seconds",
        "track_variant",
        "100 * par_seconds * track_variant / seconds AS figure",
    )


def build_entrants(card_rows: DataFrame) -> DataFrame:
    """Add past-run statistics to each card runner; ``past_places`` is ordered most recent first."""
    run_dates = F.transform("past_runs.date", lambda date_text: run_date(date_text))
    return (
        get_runners(select_past_run_fields(card_rows, "run_no", "date", "finish"))
        .withColumn(
            "past_runs",
            F.expr("sort_array(array_compact(coalesce(past_runs, array())))"),
        )
        .withColumn(
            "past_places", F.array_compact(F.transform("past_runs.finish", place))
        )
        .withColumns(
            {
                "past_count": F.size("past_runs"),
                "past_wins": F.size(
                    F.filter("past_places", lambda past_place: past_place == 1)
                ),
                "mean_past_place": F.try_divide(
                    array_sum("past_places"), F.size("past_places")
                ),
                "days_off": F.datediff("race_date", F.array_max(run_dates)),
            }
        )
        .withColumnRenamed("odds", "card_odds")
    )


def card_outcomes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join each entrant's pre-race features to its result and payouts.

    A payout is 0 if that bet type paid out only on other horses, and null if the race has no payout for it.
    """
    results = get_runners(read_table(spark, data_dir, "result_rows")).select(
        "race_id",
        "horse_no",
        *alias_columns(has_result="true", place=place(), final_odds="odds"),
    )
    payouts = (
        build_payout_maps(
            valid_payouts(read_table(spark, data_dir, "payout_rows")), WIN, SHOW
        )
        .groupBy("race_id")
        .agg(
            *alias_columns(
                prices="map_from_entries(collect_list(struct(bet_type, prices)))"
            )
        )
    )
    win_yen, show_yen = (
        F.when(payout_map.isNotNull(), F.zeroifnull(payout_map[F.col("horse_no")]))
        for payout_map in (F.col("prices")[WIN.name], F.col("prices")[SHOW.name])
    )
    outcomes = (
        build_entrants(read_table(spark, data_dir, "card_rows"))
        .select(
            "race_id",
            "horse_no",
            "horse_id",
            "card_odds",
            "past_count",
            "past_wins",
            "mean_past_place",
            "days_off",
        )
        .join(results, ["race_id", "horse_no"], "left")
        .join(payouts, "race_id", "left")
        .withColumns(
            {
                "has_result": F.isnotnull("has_result"),
                "win_yen": win_yen,
                "show_yen": show_yen,
            }
        )
        .drop("prices")
    )
    return write_yearly_table(
        outcomes, f"{resolve_output_folder(spark, output)}/card_outcomes"
    )
