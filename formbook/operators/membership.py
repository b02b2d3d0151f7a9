"""A Bloom filter made of built-in expressions, to drop wide rows at the scan instead of shuffling them."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 256 << 20
BITS_PER_KEY = 24
# With fewer bits for a key than this, a filter confuses too many values to repay a second scan.
MIN_BITS_PER_KEY = 6
MAX_PROBES = 6
WORDS_PER_ROW = 64


def _probe_mask(entry: Sequence[Column], probes: int) -> Column:
    places = (
        F.pmod(F.hash(*entry, F.lit(probe)), F.lit(64)) for probe in range(probes)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), place)
            for place in places
        ),
    )


def _build_bloom_filter(
    entries: DataFrame, count: int, key: str, *values: str
) -> tuple[DataFrame, Column, Callable]:
    """Return the filter as a table to broadcast, the condition to join it on, and a test of a key's values."""
    words = min(count * BITS_PER_KEY // 64 + 1, MAX_FILTER_BYTES // 8)
    probes = min(MAX_PROBES, math.ceil(words * 32 / max(count, 1)))
    word = F.pmod(F.xxhash64(key), F.lit(words))
    row = F.floor(word / WORDS_PER_ROW)
    slot = (word % WORDS_PER_ROW).cast("int")

    def holds(*tried: Column) -> Column:
        mask = _probe_mask([F.col(key), *tried], probes)
        return F.bitwise_not(F.col("_words")[slot]).bitwiseAND(mask) == 0

    bits = F.bit_or(_probe_mask([F.col(name) for name in (key, *values)], probes))
    filled = entries.groupBy(row.alias("_row"), slot.alias("slot")).agg(
        bits.alias("bits")
    )
    sparse = filled.groupBy("_row").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("words")
    )
    slots = F.sequence(F.lit(0), F.lit(WORDS_PER_ROW - 1))
    dense = F.transform(
        slots, lambda place: F.coalesce(F.try_element_at("words", place), F.lit(0))
    )
    return (
        F.broadcast(sparse.select("_row", dense.alias("_words"))),
        row == F.col("_row"),
        holds,
    )


def probably_among(df: DataFrame, key: str, wanted: DataFrame, count: int) -> DataFrame:
    """Keep every row whose ``key`` is among the ``count`` keys of ``wanted``, and a few others.

    ``df`` is not shuffled. The broadcast filter never exceeds ``MAX_FILTER_BYTES``: it lets about one
    unwanted row in a thousand through up to 90 million keys, and gradually more beyond that.
    The key must have the same type on both sides.
    """
    words, own_row, holds = _build_bloom_filter(wanted, count, key)
    return df.join(words, own_row & holds(), "left_semi")


def certainly_not_among(
    df: DataFrame, key: str, wanted: DataFrame, count: int
) -> DataFrame:
    """Keep exactly the rows that :func:`probably_among` drops."""
    words, own_row, holds = _build_bloom_filter(wanted, count, key)
    return df.join(words, own_row & holds(), "left_anti")


def fits_in_bloom_filter(count: int) -> bool:
    """Tell whether :func:`with_evident_value` can settle most rows from a table of so many."""
    return count * MIN_BITS_PER_KEY <= MAX_FILTER_BYTES * 8


def with_bloom_lookup(
    df: DataFrame,
    key: str,
    table: DataFrame,
    count: int,
    value: str,
    choices: Sequence[int],
) -> DataFrame:
    """Add the int ``value`` that ``table`` gives each row's key, or null where a filter leaves that open.

    ``table`` has about ``count`` rows, every key of ``df`` and no values but the few ``choices``. The filter
    always passes a key with its true value, so a choice that passes alone is certain. A key with several
    values always gets null. ``df`` is not shuffled.
    """
    words, own_row, holds = _build_bloom_filter(table, count, key, value)
    passing = [holds(F.lit(choice)) for choice in choices]
    alone = sum(passes.cast("int") for passes in passing) == 1
    evident = F.when(alone, F.coalesce(*map(F.when, passing, choices)))
    return (
        df.join(words, own_row, "left")
        .withColumn(value, evident)
        .drop("_row", "_words")
    )
