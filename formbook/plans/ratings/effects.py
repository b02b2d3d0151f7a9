"""Ridge regression with one effect per horse and one per jockey."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.fixed_point import solve_fixed_point
from formbook.operators.relational import alias_columns, union_all
from formbook.operators.saved_rows import (
    get_current_rows,
    parse_results,
    with_rivals_beaten,
)
from formbook.sources.tables import read_table
from formbook.workspace import materialize

BASELINE_SCORE = 0.5
L2_PENALTY = 5
TOLERANCE = 1e-9


def _solve_side_effects(
    pair_totals_df: DataFrame, entity_key: str, other_effects_df: DataFrame
) -> DataFrame:
    """Solve for one entity type's effects in closed form, holding the other type's ``value`` fixed."""
    join_key = other_effects_df.columns[0]
    return (
        pair_totals_df.join(other_effects_df.select(join_key, "value"), join_key)
        .groupBy(entity_key)
        .agg(
            *alias_columns(
                value=f"sum(above_par - rides * value) / (sum(rides) + {L2_PENALTY})",
                row_count="sum(rides)",
            )
        )
    )


def horse_jockey_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate horse and jockey effects on the share of rivals beaten, with a baseline of 0.5.

    Uses alternating least squares on totals per horse-jockey pair rather than on individual rows.
    """
    placed_df = parse_results(
        get_current_rows(read_table(spark, data_dir, "result_rows"))
    ).where("place IS NOT NULL")
    pair_totals_df = materialize(
        with_rivals_beaten(placed_df)
        .select("horse_id", "jockey_id", "score")
        .dropna()
        .groupBy("horse_id", "jockey_id")
        .agg(
            *alias_columns(
                rides="count(*)", above_par=F.sum(F.col("score") - BASELINE_SCORE)
            )
        )
    )

    def compute_als_step(jockey_effects_df: DataFrame) -> DataFrame:
        updated_df = _solve_side_effects(
            pair_totals_df,
            "jockey_id",
            _solve_side_effects(pair_totals_df, "horse_id", jockey_effects_df),
        )
        previous_df = jockey_effects_df.withColumnRenamed("value", "before")
        return updated_df.join(previous_df, "jockey_id").selectExpr(
            "jockey_id", "value - before AS step"
        )

    converged_df = solve_fixed_point(
        pair_totals_df.select("jockey_id").distinct(), compute_als_step, TOLERANCE
    )
    horse_effects_df = _solve_side_effects(pair_totals_df, "horse_id", converged_df)
    effects_by_entity = {
        "horse": horse_effects_df,
        "jockey": _solve_side_effects(pair_totals_df, "jockey_id", horse_effects_df),
    }
    return union_all(
        effects_df.selectExpr(
            f"'{entity}' AS entity",
            f"{entity}_id AS entity_id",
            "row_count",
            f"value + {BASELINE_SCORE} AS rating",
        )
        for entity, effects_df in effects_by_entity.items()
    )
