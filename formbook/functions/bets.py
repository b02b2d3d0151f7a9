"""Bet types and their ticket combinations."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations
from math import comb, perm

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName, as_column, map_lookup
from formbook.functions.arrays import evaluate_once
from formbook.functions.text import extract_full_match

STAKE_YEN = 100
NOT_SOLD = "発売なし"


@dataclass(frozen=True)
class BetType:
    """A bet type: its display name, the number of legs per ticket, and whether leg order matters."""

    name: str
    legs: int
    ordered: bool = False

    def tickets(self, num_horses: int) -> int:
        """Return the number of distinct tickets possible with ``num_horses`` horses."""
        return (
            perm(num_horses, self.legs) if self.ordered else comb(num_horses, self.legs)
        )


WIN = BetType("単勝", 1)
SHOW = BetType("複勝", 1)
BRACKET_QUINELLA = BetType("枠連", 2)
QUINELLA = BetType("馬連", 2)
WIDE = BetType("ワイド", 2)
EXACTA = BetType("馬単", 2, ordered=True)
TRIO = BetType("3連複", 3)
TRIFECTA = BetType("3連単", 3, ordered=True)

MULTI_HORSE_BETS = (QUINELLA, WIDE, EXACTA, TRIO, TRIFECTA)
BET_TYPES = (WIN, SHOW, BRACKET_QUINELLA, *MULTI_HORSE_BETS)


def leg_count(bet_type: ColumnOrName = "bet_type") -> Column:
    """Return the number of legs per ticket for a bet type, or null if the type is unknown."""
    return map_lookup({bet.name: bet.legs for bet in BET_TYPES}, bet_type)


def _is_ordered(bet_type: ColumnOrName) -> Column:
    return as_column(bet_type).isin(*(bet.name for bet in BET_TYPES if bet.ordered))


def normalize_legs(numbers: Column, bet_type: ColumnOrName = "bet_type") -> Column:
    """Sort the legs of unordered bet types so that equivalent tickets compare equal."""
    return F.when(_is_ordered(bet_type), numbers).otherwise(F.sort_array(numbers))


def legs(
    combination: ColumnOrName = "combination", bet_type: ColumnOrName = "bet_type"
) -> Column:
    """Parse a combination such as ``3-7`` into normalized legs, or null if invalid for the bet type.

    Only a bracket quinella may repeat a number, because its legs are brackets rather than horses.
    """
    expected_count = leg_count(bet_type)
    allows_duplicates = as_column(bet_type) == BRACKET_QUINELLA.name

    def validate_legs(numbers: Column) -> Column:
        all_distinct = F.array_size(F.array_distinct(numbers)) == expected_count
        return F.when(
            (F.array_size(numbers) == expected_count)
            & (all_distinct | allows_duplicates),
            normalize_legs(numbers, bet_type),
        )

    return evaluate_once(
        F.split(extract_full_match(combination, r"\d\d?(?:-\d\d?){0,2}", 0), "-").cast(
            "array<int>"
        ),
        validate_legs,
    )


def _harville_probability(win_probs: Sequence[Column]) -> Column:
    """Return the probability that the horses take the top places in the given order (Harville, 1973)."""
    joint_prob = win_probs[0]
    remaining_prob = 1 - win_probs[0]
    for win_prob in win_probs[1:]:
        joint_prob = joint_prob * win_prob / F.greatest(remaining_prob, win_prob)
        remaining_prob = remaining_prob - win_prob
    return joint_prob


def ticket_probability(
    win_probs: Column, bet_type: ColumnOrName = "bet_type"
) -> Column:
    """Return the probability that a ticket's horses take the top places, given their win probabilities.

    Show and wide bets also pay out on lower places, so for them this is only a lower bound.
    """
    prob_by_leg_count = {}
    for num_legs in sorted({bet.legs for bet in BET_TYPES}):
        order_probs = [
            _harville_probability(order)
            for order in permutations([F.get(win_probs, i) for i in range(num_legs)])
        ]
        prob_by_leg_count[num_legs] = F.when(
            _is_ordered(bet_type), order_probs[0]
        ).otherwise(sum(order_probs[1:], order_probs[0]))
    return map_lookup(prob_by_leg_count, F.size(win_probs))
