"""Shared relational helpers. None of them collects all rows for a key in a single task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName
from formbook.functions.numbers import parse_number
from formbook.workspace import materialize_with_metrics

# Size limit for a broadcast table, and the per-row overhead added to the size of its values.
BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64
# Number of rows that fit within the limit when each holds a single long.
BROADCAST_ROWS = BROADCAST_BYTES // (ROW_OVERHEAD_BYTES + 8)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank: str,
) -> DataFrame:
    """Keep each key's first ``count`` rows in ``order``, numbered from 1 in column ``rank``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).where(F.col(rank) <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep each key's first row in ``order``."""
    return top_per_key(df, keys, order, 1, "_position").drop("_position")


def deduplicate_by_id(df: DataFrame, row_id: str) -> DataFrame:
    """Keep one row per ``row_id``. On wide rows this is faster than ``dropDuplicates``."""
    return first_per_key(df, [row_id], [row_id])


def is_broadcastable(rows: int, value_bytes: int = 0) -> bool:
    """Return whether a table is small enough to broadcast. Omit ``value_bytes`` only for id-only tables."""
    return (
        rows <= BROADCAST_ROWS
        and rows * ROW_OVERHEAD_BYTES + value_bytes <= BROADCAST_BYTES
    )


def with_join_hint(df: DataFrame, rows: int, value_bytes: int = 0) -> DataFrame:
    """Add a broadcast join hint if the table is small enough, otherwise a sort-merge join hint.

    By default Spark relies on file size, which is a poor estimate for highly repetitive keys.
    """
    return df.hint("broadcast" if is_broadcastable(rows, value_bytes) else "merge")


def materialize_with_size(
    df: DataFrame, row_bytes: Column | None = None
) -> tuple[DataFrame, int, int]:
    """Materialize a table and return it with its row count and value size in bytes, measured in the same pass.

    ``row_bytes`` defaults to the size of the row cast to a string.
    """
    if row_bytes is None:
        row_bytes = F.octet_length(F.struct(*df.columns).cast("string"))
    materialized_df, metrics = materialize_with_metrics(
        df, rows=F.count("*"), size=F.zeroifnull(F.sum(row_bytes))
    )
    return materialized_df, metrics["rows"], metrics["size"]


def materialize_with_join_hint(
    df: DataFrame, row_bytes: Column | None = None
) -> DataFrame:
    """Materialize a table with variable-size rows and choose its join hint from the measured size."""
    return with_join_hint(*materialize_with_size(df, row_bytes))


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join on ``keys``. Rows with a null key never match, and are salted by ``spread_by`` to avoid skew."""
    has_null_key = reduce(or_, map(F.isnull, keys))
    salted = left.withColumn(
        "_salt", F.when(has_null_key, F.hash(spread_by)).otherwise(0)
    )
    # A literal salt on the right would be optimised into a filter, leaving the shuffle keys unchanged.
    return salted.join(
        right.withColumn("_salt", has_null_key.cast("int")), [*keys, "_salt"], "left"
    ).drop("_salt")


def filter_latest_version(
    df: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Keep all rows with the maximum ``version`` for each key.

    The maximum is computed first, from the key and version columns only. Unless the keys are too
    large to broadcast, older rows are then dropped at the scan without a shuffle.
    """
    latest = df.groupBy(*keys).agg(F.max(version).alias(version))
    return df.join(
        materialize_with_join_hint(latest, F.octet_length(F.concat_ws("", *keys))),
        [*keys, version],
        "left_semi",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_subtotals(df: DataFrame, *dimensions: str) -> DataFrame:
    """Repeat each row with the label ``all`` for every combination of the string ``dimensions``, as in a cube."""
    for dimension in dimensions:
        df = df.withColumn(dimension, F.explode(F.array(dimension, F.lit("all"))))
    return df


def coerce_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the given string columns as numbers. Invalid values become null and their rows are kept."""
    return df.withColumns(
        {name: parse_number(name, data_type) for name, data_type in types.items()}
    )


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias columns or SQL expressions for use in ``select``, ``agg`` and ``struct``."""
    return [
        (F.expr(expression) if isinstance(expression, str) else expression).alias(name)
        for name, expression in expressions.items()
    ]


def split_by_range(df: DataFrame, position: Column, count: int) -> list[DataFrame]:
    """Split a table into ``count`` consecutive ranges of the non-null numeric ``position``.

    Every row is in exactly one split, and rows with the same position stay together. The splits have
    similar numbers of distinct positions, so none is empty unless there are fewer positions than splits.
    """
    if count < 1:
        raise ValueError(f"cannot cut a table into {count} parts")
    if count == 1:
        return [df]
    fractions = [i / count for i in range(1, count)]
    positions = df.select(position.alias("position")).distinct()
    bounds = positions.agg(F.percentile_approx("position", fractions)).first()[0] or [
        0
    ] * len(fractions)
    middle_splits = [
        df.where((position > low) & (position <= high))
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        df.where(position <= bounds[0]),
        *middle_splits,
        df.where(position > bounds[-1]),
    ]
