"""Skew-safe window aggregates that never collect an oversized group in one task.

Groups of normal size, usually all of them, use a native window. An oversized group is first aggregated to one row
per set of *peers*, the rows that tie in the sort order. These rows are range-partitioned into balanced chunks, each
chunk is windowed independently and combined with the carry-over from the others, and the results are joined back.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.operators.relational import materialize_with_join_hint
from formbook.workspace import materialize

# Groups with more rows than this are split across tasks.
WINDOW_ROWS = 100_000
# Frame upper bounds: before the current row's peers, including its peers, or the end of the group.
BEFORE = -1
THROUGH = Window.currentRow
WHOLE = Window.unboundedFollowing


class Framed(NamedTuple):
    """``F.count``, ``F.sum``, ``F.min`` or ``F.max`` of a value, from the start of a group to ``end``."""

    function: Callable[[Column], Column]
    value: Column
    end: int = WHOLE

    def merged(self, parts: str) -> Column:
        """Aggregate a column of partial results."""
        return (F.sum if self.function is F.count else self.function)(F.col(parts))

    def combined(self, first: Column, second: Column) -> Column:
        """Merge two partial results, either of which may be null for an empty frame."""
        if self.function is F.count:
            return F.zeroifnull(first) + F.zeroifnull(second)
        if self.function is F.sum:
            return F.coalesce(first + second, first, second)
        return {F.min: F.least, F.max: F.greatest}[self.function](first, second)


def row_count(end: int = WHOLE) -> Framed:
    """Count a group's rows up to ``end``."""
    return Framed(F.count, F.lit(1), end)


def _with_native_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Mapping[str, Framed]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            name: function(value).over(
                window.rangeBetween(Window.unboundedPreceding, end)
            )
            for name, (function, value, end) in aggs.items()
        }
    )


def _in_stretches(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Mapping[str, Framed]
) -> DataFrame:
    # A struct join key is null-safe. Both sides are materialized so that Spark can split a skewed set of peers.
    keyed_df = materialize(
        df.withColumn("_level", F.struct(F.struct(*keys).alias("group"), *order))
    )
    peer_totals = keyed_df.groupBy("_level").agg(
        *(agg.function(agg.value).alias(name) for name, agg in aggs.items())
    )
    chunk_keys = {"_group": F.col("_level.group"), "_stretch": F.spark_partition_id()}
    peer_totals = materialize(
        peer_totals.repartitionByRange("_level").withColumns(chunk_keys)
    )
    chunk_totals = peer_totals.groupBy(*chunk_keys).agg(
        *(agg.merged(name).alias(name) for name, agg in aggs.items())
    )

    group_window = Window.partitionBy("_group").orderBy("_stretch")
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("_level")
    carry_cols, result_cols = [], []
    for name, agg in aggs.items():
        carry_window = group_window.rowsBetween(
            Window.unboundedPreceding, WHOLE if agg.end == WHOLE else BEFORE
        )
        carry_cols.append(agg.merged(name).over(carry_window).alias(name))
        local = agg.merged(name).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, agg.end)
        )
        carry_over = F.col("_carried")[name]
        result_cols.append(
            (carry_over if agg.end == WHOLE else agg.combined(local, carry_over)).alias(
                name
            )
        )
    carry_over_df = chunk_totals.select(
        *chunk_keys, F.struct(*carry_cols).alias("_carried")
    )
    results_df = materialize(
        peer_totals.join(carry_over_df, list(chunk_keys)).select("_level", *result_cols)
    )
    return keyed_df.drop(*aggs).join(results_df, "_level").drop("_level")


def with_window_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = (), **aggs: Framed
) -> DataFrame:
    """Add window aggregates over each row's group, sorted by ``order`` ascending with nulls first.

    A frame ending at ``BEFORE`` requires ``order`` to be a single non-null integer column. The ``keys`` of ``df``
    are scanned once up front to detect oversized groups.
    """
    skewed_keys = (
        df.groupBy(F.struct(*keys).alias("_group"))
        .count()
        .where(F.col("count") > WINDOW_ROWS)
        .drop("count")
    )
    if skewed_keys.isEmpty():
        return _with_native_window(df, keys, order, aggs)
    hinted_keys = materialize_with_join_hint(skewed_keys)
    normal_df, skewed_df = (
        df.join(hinted_keys, F.struct(*keys) == F.col("_group"), how)
        for how in ("left_anti", "left_semi")
    )
    return _with_native_window(normal_df, keys, order, aggs).unionByName(
        _in_stretches(skewed_df, keys, order, aggs)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 1 in column ``name``. ``order`` must be unique within a group."""
    return with_window_aggregates(
        df, keys, order, **{name: row_count(THROUGH)}
    ).withColumn(name, F.col(name).cast("int"))
