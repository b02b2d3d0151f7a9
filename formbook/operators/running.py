"""Running aggregates and lags over groups too large for one task.

A native window sorts a whole group in one task. Here each group is split into consecutive chunks,
identified by ``_stretch``. Each chunk is windowed independently, and the carry-over from earlier
chunks comes from a second window over one summary row per chunk.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.operators.relational import alias_columns
from formbook.workspace import materialize


def _running(
    df: DataFrame,
    keys: Sequence[str],
    stretch: Column,
    order: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    chunked_df = df.withColumn("_stretch", stretch)
    chunk_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = chunked_df.groupBy(*keys, "_stretch").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    carry_over = F.struct(
        *(aggregate(F.col(name)).over(carry_window).alias(name) for name in values)
    )
    results = {
        name: combine(aggregate(value).over(chunk_window), F.col("_carried")[name])
        for name, value in values.items()
    }
    return (
        chunked_df.join(
            totals.select(*keys, "_stretch", carry_over.alias("_carried")),
            [*keys, "_stretch"],
        )
        .withColumns(results)
        .drop("_stretch", "_carried")
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    stretch: Column,
    order: Sequence[str],
    **values: Column
) -> DataFrame:
    """Add each value's running sum, including the current row.

    ``stretch`` is the chunk id and must be non-decreasing in ``order``.
    """
    return _running(
        df,
        keys,
        stretch,
        order,
        values,
        F.sum,
        lambda local, carry_over: local + F.zeroifnull(carry_over),
    )


def with_running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    stretch: Column,
    order: Sequence[str],
    **values: Column
) -> DataFrame:
    """Add each value's running maximum, including the current row.

    ``stretch`` is the chunk id and must be non-decreasing in ``order``.
    """
    return _running(df, keys, stretch, order, values, F.max, F.greatest)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    ``order`` must be unique within a key. Chunks come from sampled range partitioning, so they stay
    balanced even when the data is skewed.
    """
    chunked_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_stretch", F.spark_partition_id()
        )
    )
    row_struct = F.struct(*columns)
    carry_over_df = (
        chunked_df.groupBy(*keys, "_stretch")
        .agg(*alias_columns(_last=F.max_by(row_struct, F.struct(*order))))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_stretch"))
        )
        .where("_last IS NOT NULL")
    )
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    return (
        chunked_df.join(carry_over_df, [*keys, "_stretch"], "left")
        .withColumn(
            "previous", F.coalesce(F.lag(row_struct).over(chunk_window), "_last")
        )
        .drop("_stretch", "_last")
    )
