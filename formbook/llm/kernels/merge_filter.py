"""An automaton that accepts exactly the token sequences that byte-pair encoding (BPE) produces.

A sequence is the BPE tokenization of its text if and only if every adjacent pair is the BPE tokenization of that
pair's text (Berglund and van der Merwe, 2023). The automaton's state is therefore the last token, and a transition
exists unless a merge would cross the boundary between the two tokens. Transitions are computed lazily and cached.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from formbook.llm.kernels.arrays import GOLDEN_RATIO_64

MEMO_BITS = 21


def _trace_bpe_merges(
    token: str, ids: Mapping[str, int], costs: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Run BPE on a token's characters and return (first symbol ID, last symbol ID, next merge cost) for each step.

    The last entry is the final state and has infinite cost.
    """
    symbols, steps = list(token), []
    while True:
        pairs = map(str.__add__, symbols, symbols[1:])
        candidates = (
            (costs[ids[pair]], i) for i, pair in enumerate(pairs) if pair in ids
        )
        cost, pos = min(candidates, default=(np.inf, 0))
        steps.append((ids[symbols[0]], ids[symbols[-1]], cost))
        if cost == np.inf:
            return steps
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class MergeFilter:
    """Validates adjacent token pairs, given the ``ids`` of mergeable tokens and the ``costs`` of all tokens.

    Merges apply in order of lowest cost, with ties going to the leftmost.
    """

    def __init__(self, ids: Mapping[str, int], costs: Sequence[float]):
        self._size = len(costs)
        traces = [[(token_id, token_id, np.inf)] for token_id in range(self._size)]
        merges = {self._size**2: np.inf}
        for token, token_id in ids.items():
            traces[token_id] = _trace_bpe_merges(token, ids, costs)
            splits = ((token[:i], token[i:]) for i in range(1, len(token)))
            merges |= {
                ids[a] * self._size + ids[b]: costs[token_id]
                for a, b in splits
                if a in ids and b in ids
            }
        self.reachable = np.array(
            [steps[-1][0] == token_id for token_id, steps in enumerate(traces)]
        )
        self._starts = np.cumsum([0, *map(len, traces)])
        self._first, self._last, self._next_cost = map(
            np.array, zip(*(step for steps in traces for step in steps))
        )
        self._pairs, self._pair_costs = map(np.array, zip(*sorted(merges.items())))
        self._memo = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` token may follow the corresponding ``left`` token."""
        if self._memo is None:
            self._memo = np.full(1 << MEMO_BITS, -1)
        pairs = left * self._size + right
        slots = (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = self._memo[slots[misses]] = 2 * pairs[
                misses
            ] + self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both tokens' merges in priority order and return True where no merge crosses their boundary."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._starts[left]
        right = self._starts[right]
        while len(pending):
            boundary_pair = self._last[left] * self._size + self._first[right]
            pair_idx = np.searchsorted(self._pairs, boundary_pair)
            boundary_cost = np.where(
                self._pairs[pair_idx] == boundary_pair,
                self._pair_costs[pair_idx],
                np.inf,
            )
            left_cost = self._next_cost[left]
            right_cost = self._next_cost[right]
            crosses = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            is_valid[pending[crosses]] = False
            active = ~crosses & (np.minimum(left_cost, right_cost) < np.inf)
            left_first = left_cost <= right_cost
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_valid
