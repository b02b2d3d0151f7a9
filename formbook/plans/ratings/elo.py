"""Quarterly Elo ratings.

All races in a quarter use the ratings from the start of that quarter, so quarters run sequentially
and the races within one run in parallel. Ratings are stored on the log-odds scale, where 1500 maps to 0.

Quarters are batched into steps. Each step writes its rating changes partitioned by ``due``, the next
step in which the horse races, so a step reads only its own runners and skips all inactive horses.
"""

from itertools import groupby
from math import log
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.files import list_existing_paths
from formbook.operators.relational import alias_columns
from formbook.plans.ratings.comparisons import (
    build_comparisons,
    add_performance_metrics,
)
from formbook.sources.tables import read_table
from formbook.workspace import materialize, materialize_with_metrics, new_work_folder

INITIAL_RATING = 1500
K_FACTOR = 32
POINTS_PER_LOG_ODDS = 400 / log(10)
# More quarters per step mean fewer writes, but each quarter reshuffles the changes accumulated in the step.
QUARTERS_PER_STEP = 2
# Sentinel ``due`` value for a horse that never races again.
NO_NEXT_STEP = -1
RATING_CHANGES_SCHEMA = "horse_id string, quarter_start date, races int, change double"


def _apply_quarter_updates(changes_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Append a quarter's rating changes to ``changes_df``, where a horse's changes sum to its rating.

    ``changes_df`` is referenced only once, so quarters can be chained in a single query plan. A horse has
    at most one entry per race key (about 11,000 per quarter), which bounds its window partition.
    """
    horse_window_cols = alias_columns(
        value="zeroifnull(sum(change) OVER (PARTITION BY horse_id))",
        due="max(due) OVER (PARTITION BY horse_id)",
    )
    rated_df = changes_df.unionByName(entries_df, allowMissingColumns=True).select(
        F.expr("* EXCEPT (due)"), *horse_window_cols
    )
    return add_performance_metrics(rated_df).selectExpr(
        *entries_df.columns,
        f"coalesce(change, {K_FACTOR / POINTS_PER_LOG_ODDS}D * surplus) AS change",
    )


def _carry_forward_changes(prior_changes_df: DataFrame) -> DataFrame:
    """Initialize a step with the prior rating changes of the horses that race in it."""
    # These rows have no race, so use a synthetic per-horse race_id to avoid partition skew.
    return prior_changes_df.selectExpr(
        "horse_id", "change", "'horse ' || horse_id AS race_id"
    )


def _assign_steps(comparisons_df: DataFrame) -> DataFrame:
    """Add ``quarter_start``, ``step`` and ``due`` (the next step in which the horse races) to each entry."""
    step_expr = f"int((4 * year(race_date) + quarter(race_date) - 1) DIV {QUARTERS_PER_STEP}) AS step"
    entries_df = materialize(
        comparisons_df.selectExpr(
            "* EXCEPT (race_date)",
            "trunc(race_date, 'quarter') AS quarter_start",
            step_expr,
        )
    )
    next_step_expr = f"lead(step, 1, {NO_NEXT_STEP}) OVER (PARTITION BY horse_id ORDER BY step) AS due"
    return entries_df.join(
        entries_df.select("horse_id", "step")
        .distinct()
        .selectExpr("*", next_step_expr),
        ["horse_id", "step"],
    )


def horse_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horse's Elo rating before and after every quarter in which it raced.

    Every horse starts at 1500. Each race changes its rating by 32 times the difference between the
    actual and expected share of rivals beaten.
    """
    entries_df, metrics = materialize_with_metrics(
        _assign_steps(
            build_comparisons(read_table(spark, data_dir, "result_rows"))
        ).orderBy("quarter_start", "race_id"),
        quarters=F.expr("sort_array(collect_set(struct(step, string(quarter_start))))"),
    )

    work_dir = new_work_folder(spark, "elo")
    changes_reader = spark.read.schema(RATING_CHANGES_SCHEMA)
    for step, quarters in groupby(metrics["quarters"], itemgetter(0)):
        changes_df = _carry_forward_changes(
            changes_reader.parquet(
                *list_existing_paths(spark, f"{work_dir}/due={step}")
            )
        )
        for _, quarter in quarters:
            changes_df = _apply_quarter_updates(
                changes_df, entries_df.where(f"quarter_start = DATE '{quarter}'")
            )
        totals = alias_columns(
            races="int(count_if(block = facing))", change="sum(change)"
        )
        changes_df.groupBy("horse_id", "due", "quarter_start").agg(
            *totals
        ).write.parquet(work_dir, "append", "due")

    cumulative_change = (
        "sum(change) OVER (PARTITION BY horse_id ORDER BY quarter_start)"
    )
    return (
        changes_reader.parquet(*list_existing_paths(spark, work_dir))
        .where("races > 0")
        .selectExpr(
            "horse_id",
            "quarter_start",
            "races",
            f"{INITIAL_RATING} + {POINTS_PER_LOG_ODDS}D * ({cumulative_change} - change) AS rating_before",
            f"{INITIAL_RATING} + {POINTS_PER_LOG_ODDS}D * {cumulative_change} AS rating_after",
        )
    )
