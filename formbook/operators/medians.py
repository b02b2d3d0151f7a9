"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.operators.relational import alias_columns

BUCKETS_PER_DOUBLING = 256


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of the positive ``value_col`` per key, averaging the middle two values for an even count.

    The built-in median holds all of a group's distinct values in one task's memory. This counts
    values in narrow logarithmic buckets first, then sorts only the buckets containing the middle values.
    """
    counts = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        *alias_columns(copies="count(*)")
    )
    counts = counts.withColumn("band", F.floor(F.log2("value") * BUCKETS_PER_DOUBLING))
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        counts.groupBy(*keys, "band")
        .agg(*alias_columns(in_band="sum(copies)"))
        .withColumn(
            "below",
            F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band"),
        )
        .withColumn("total", F.sum("in_band").over(group_window))
        .where("total BETWEEN 2 * below AND 2 * (below + in_band)")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        counts.join(median_buckets, [*keys, "band"])
        .withColumn("through", F.col("below") + F.sum("copies").over(bucket_window))
        .where("total BETWEEN 2 * (through - copies) AND 2 * through")
        .groupBy(*keys)
        .agg(F.avg("value").alias(output_col))
    )
