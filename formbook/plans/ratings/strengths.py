"""Bradley-Terry strengths fitted jointly for all horses."""

from pyspark.sql import DataFrame, SparkSession

from formbook.operators.fixed_point import solve_fixed_point
from formbook.operators.relational import (
    alias_columns,
    is_broadcastable,
    with_join_hint,
    materialize_with_size,
)
from formbook.plans.ratings.comparisons import (
    build_comparisons,
    add_performance_metrics,
)
from formbook.sources.tables import read_table
from formbook.workspace import materialize

TOLERANCE = 1e-8
# Updates are simultaneous, so without damping two horses that only race each other would oscillate forever.
DAMPING = 1.5


def fit_strengths(comparisons_df: DataFrame) -> DataFrame:
    """Fit a ``strength`` for each horse in the materialized output of :func:`build_comparisons`.

    Each horse takes a clipped Newton step with its rivals' ratings held fixed. The comparisons are
    repartitioned once and cached; if an executor is lost, its partitions are recomputed from ``comparisons_df``.
    """
    race_count_agg = alias_columns(races="int(count_if(block = facing))")
    horses_df, *size_stats = materialize_with_size(
        comparisons_df.groupBy("horse_id").agg(*race_count_agg)
    )
    # Broadcasting the ratings preserves the race partitioning. If they are too large, partition by the join key to avoid a shuffle.
    partition_keys = (
        ["race_id", "pairing"] if is_broadcastable(*size_stats) else ["horse_id"]
    )
    num_partitions = int(
        comparisons_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = (
        comparisons_df.drop("race_date")
        .repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )

    def compute_newton_step(ratings_df: DataFrame) -> DataFrame:
        step_expr = f"greatest(-1D, least(1D, (sum(surplus) - max(value)) / ({DAMPING} * sum(slope) + 1)))"
        rated_df = partitioned_df.join(
            with_join_hint(ratings_df, *size_stats), "horse_id"
        )
        return (
            add_performance_metrics(rated_df)
            .groupBy("horse_id")
            .agg(*alias_columns(step=step_expr))
        )

    try:
        fitted_df = solve_fixed_point(
            horses_df.select("horse_id"), compute_newton_step, TOLERANCE
        )
    finally:
        partitioned_df.unpersist()
    return horses_df.join(fitted_df, "horse_id").selectExpr(
        "horse_id", "races", "exp(value) AS strength"
    )


def horse_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all horses on a common scale from pairwise finishing order, adjusting for opponent strength.

    A horse of strength s beats one of strength t with probability s / (s + t). Each race has a total
    weight of 1 per horse, and a standard normal prior on ln s keeps unbeaten horses' strengths finite.
    """
    return fit_strengths(
        materialize(build_comparisons(read_table(spark, data_dir, "result_rows")))
    )
