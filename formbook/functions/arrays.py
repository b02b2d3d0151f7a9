"""Helpers for reshaping the small arrays within a single page or row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once and pass it to ``func``; in a lambda, Spark recomputes it per element."""
    return F.transform(F.array(value), func)[0]


def array_sum(values: ColumnOrName) -> Column:
    """Sum the array elements as doubles; an empty array yields 0."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def chunk_cells(cells: Column, chunk_size: int) -> Column:
    """Split a row's cells into chunks of ``chunk_size``, dropping an incomplete trailing chunk."""
    chunks = F.transform(
        cells,
        lambda _, i: F.when(i % chunk_size == 0, F.slice(cells, i + 1, chunk_size)),
    )
    return F.filter(chunks, lambda chunk: F.array_size(chunk) == chunk_size)


def zip_shortest(left: Column, right: Column) -> Column:
    """Zip two arrays of non-null values into ``left``/``right`` structs, truncating to the shorter array."""
    pairs = F.zip_with(
        left, right, lambda a, b: F.struct(a.alias("left"), b.alias("right"))
    )
    return F.filter(
        pairs, lambda pair: pair["left"].isNotNull() & pair["right"].isNotNull()
    )
