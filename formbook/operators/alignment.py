"""Align a bet's combinations with its prices when markup has split some values into multiple tokens."""

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.bets import leg_count
from formbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

AS_PRINTED = "as_printed"
REJOINED = "rejoined"
AMBIGUOUS = "ambiguous"
UNREADABLE = "unreadable"
_AMOUNT_PATTERN = r"(?:[1-9][0-9]{0,2}(?:,[0-9]{3}){1,5}|[1-9][0-9]{1,17})"
# Maximum length of a well-formed value in characters, which also bounds the number of tokens it can span.
_MAX_VALUE_LENGTH = 24


class Alignment(NamedTuple):
    """A dynamic programming cell: the maximum pair count so far, the number of optimal paths, and a backpointer."""

    pairs: int
    ways: int
    previous: tuple[int, int] | None


def _iter_value_ends(tokens: Sequence[str], pattern: str) -> Iterator[list[int]]:
    """For each start position, yield the exclusive end positions at which the joined tokens match ``pattern``."""
    for start in range(len(tokens) + 1):
        candidates = enumerate(
            accumulate(tokens[start : start + _MAX_VALUE_LENGTH]), start + 1
        )
        yield [end for end, value in candidates if re.fullmatch(pattern, value)]


def align_tokens(
    left: Sequence[str], right: Sequence[str], left_pattern: str, right_pattern: str
) -> tuple[str, list]:
    """Merge as few adjacent tokens as possible so that both lists have equal length and match their patterns.

    Returns a state and the value pairs. The pairs are empty if no alignment exists or the best one is not unique.
    """
    left_ends = list(_iter_value_ends(left, left_pattern))
    right_ends = list(_iter_value_ends(right, right_pattern))
    dp = [{0: Alignment(0, 1, None)}, *({} for _ in left)]
    for row, cells in enumerate(dp):
        for column, current in cells.items():
            for next_row, next_column in product(left_ends[row], right_ends[column]):
                existing = dp[next_row].get(next_column)
                if existing is None or existing.pairs <= current.pairs:
                    dp[next_row][next_column] = Alignment(
                        current.pairs + 1, current.ways, (row, column)
                    )
                elif existing.pairs == current.pairs + 1:
                    dp[next_row][next_column] = existing._replace(
                        ways=existing.ways + current.ways
                    )
    if (best := dp[-1].get(len(right))) is None or best.ways > 1:
        return AMBIGUOUS if best else UNREADABLE, []
    pairs, (row, column) = [], (len(left), len(right))
    while previous := dp[row][column].previous:
        pairs.append(
            ("".join(left[previous[0] : row]), "".join(right[previous[1] : column]))
        )
        row, column = previous
    return AS_PRINTED if len(left) == len(right) == len(pairs) else REJOINED, pairs[
        ::-1
    ]


def _align_batch(problems: pa.Array) -> pa.Array:
    pair_type = pa.struct([("combination", pa.string()), ("price", pa.string())])
    result_type = pa.struct([("state", pa.string()), ("pairs", pa.list_(pair_type))])
    return pa.array(
        [
            align_tokens(*args.values()) if args else (None, None)
            for args in problems.to_pylist()
        ],
        result_type,
    )


def align_payouts(bet_type: Column, combinations: Column, prices: Column) -> Column:
    """Return a bet's ``state`` and its ``pairs`` of ``combination`` and ``price``, using :func:`align_tokens`.

    A combination must have the leg count of its bet type, or one to three legs if that is unknown. A price is an
    amount of two or more digits, and must end in 円 if that character appears anywhere in its cell. Only the few
    bets that are malformed as printed are aligned in Python.
    """
    extra_legs = F.coalesce((leg_count(bet_type) - 1).cast("string"), F.lit("0,2"))
    combination_pattern = F.concat(
        F.lit("[0-9]{1,2}(?:-[0-9]{1,2}){"), extra_legs, F.lit("}")
    )
    price_pattern = F.when(
        F.array_join(prices, "").contains("円"), f"{_AMOUNT_PATTERN}円"
    ).otherwise(_AMOUNT_PATTERN)

    def all_match(values: Column, pattern: Column) -> Column:
        return F.forall(
            values,
            lambda value: F.regexp_like(
                value, F.concat(F.lit("^"), pattern, F.lit(r"\z"))
            ),
        )

    sizes_match = F.size(combinations) == F.size(prices)
    well_formed = (
        sizes_match
        & all_match(combinations, combination_pattern)
        & all_match(prices, price_pattern)
    )
    raw_pairs = F.arrays_zip(combinations.alias("combination"), prices.alias("price"))
    align_udf = F.arrow_udf(
        _align_batch,
        "state string, pairs array<struct<combination: string, price: string>>",
    )
    aligned = align_udf(
        F.when(
            ~well_formed,
            F.struct(combinations, prices, combination_pattern, price_pattern),
        )
    )
    return F.when(
        well_formed,
        F.struct(F.lit(AS_PRINTED).alias("state"), raw_pairs.alias("pairs")),
    ).otherwise(aligned)
