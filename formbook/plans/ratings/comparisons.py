"""Compare each horse's actual score with the score expected from its own and its rivals' ratings.

The expected score is a sum over rivals, computed from an array of their ratings to avoid a pairwise
self-join. Races with more runners than the block size are hashed into blocks that are compared in
pairs, which bounds the array size and the work per task regardless of race size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.saved_rows import get_placings, with_rivals_beaten

BLOCK_SIZE = 256


def build_comparisons(results_df: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return one row per placed horse and opposing block, for races with at least two placed horses."""
    return (
        with_rivals_beaten(get_placings(results_df))
        .where("rivals > 0")
        .withColumn(
            "block", F.expr(f"pmod(xxhash64(horse_id), rivals DIV {block_size} + 1)")
        )
        .withColumn("facing", F.expr(f"explode(sequence(0, rivals DIV {block_size}))"))
        .withColumn(
            "pairing",
            F.expr("shiftleft(least(block, facing), 32) + greatest(block, facing)"),
        )
        .select(
            "race_id",
            "race_date",
            "horse_id",
            "rivals",
            "score",
            "block",
            "facing",
            "pairing",
        )
    )


def add_performance_metrics(rated_df: DataFrame) -> DataFrame:
    """Add ``surplus`` and ``slope`` to :func:`build_comparisons` rows that have a log-odds rating in ``value``.

    ``surplus`` is the actual minus the expected share of rivals beaten, and ``slope`` is the derivative of
    the expected share with respect to the rating. Both are partial values to be summed per horse.
    """
    block_pair_window = "PARTITION BY race_id, pairing"
    win_probabilities = "transform(filter(met, m -> m.block = facing), m -> 1 / (1 + exp(m.value - value)))"
    # A horse is also compared with itself in its own block (p = 0.5); the initial values cancel that term.
    expected_score = "aggregate(chances, if(block = facing, -0.5D, 0D), (sum, p) -> sum + p) / rivals"
    slope = "aggregate(chances, if(block = facing, -0.25D, 0D), (sum, p) -> sum + p * (1 - p)) / rivals"
    return (
        rated_df.selectExpr(
            "*", f"collect_list(struct(block, value)) OVER ({block_pair_window}) AS met"
        )
        .selectExpr("* EXCEPT (met)", f"{win_probabilities} AS chances")
        .selectExpr(
            "* EXCEPT (chances)",
            f"if(block = facing, score, 0) - {expected_score} AS surplus",
            f"{slope} AS slope",
        )
    )
