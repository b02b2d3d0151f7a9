"""Split word sequences into tiles and find the fragments of periodic runs within each tile.

A word *matches* at period ``q`` if it equals the word ``q`` positions later. A run of period ``q`` is then a
maximal span of matching words plus the ``q`` words after it. Octave ``k`` covers the periods in
``[2**k, 2**(k + 1))``. Its boundaries are spaced so that every run contains one followed by a few matching words,
and a tile is the window around one boundary. The Z-functions of the words after the boundary and of the reversed
words before it give the forward and backward match lengths for all periods at once (Main and Lorentz, 1984).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from formbook.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

MAX_SEED_WORDS = 8
_NO_WORD = -1


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a periodic run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError("a run needs at least one word and two repeats")

    def matches_needed(self, period: int) -> int:
        """Return the minimum number of matching words in a run with this period."""
        return max(self.min_words, self.min_repeats * period) - period

    def tiling(self, octave: int) -> "Tiling":
        """Compute the tile layout for an octave. Above ``min_words``, the required matches only grow with the period."""
        min_period = 1 << octave
        min_matches = min(map(self.matches_needed, range(1, self.min_words + 1)))
        min_octave_matches = min(
            map(
                self.matches_needed,
                range(min_period, min_period + min(min_period, self.min_words)),
            )
        )
        seed_length = min(MAX_SEED_WORDS, (min_matches + 1) // 2)
        return Tiling(
            range(min_period, 2 * min_period),
            min_octave_matches - seed_length + 1,
            seed_length,
        )


class Tiling(NamedTuple):
    """Tile layout. Boundaries are ``spacing`` words apart, so every run has one followed by ``seed`` matching words."""

    periods: range
    spacing: int
    seed: int

    @property
    def reach(self) -> int:
        """Maximum forward match length within a tile, just long enough to cover the next tile's seed."""
        return self.spacing + self.seed


class Tiles(NamedTuple):
    """Tiles of one octave: each tile's source row, boundary position and size, plus the flattened words of all tiles."""

    octave: int
    rows: np.ndarray
    boundaries: np.ndarray
    sizes: np.ndarray
    words: np.ndarray


def _compute_seed_hashes(
    words: np.ndarray, seed_length: int, padding: int
) -> np.ndarray:
    hashes = np.zeros(len(words) + padding, np.uint64)
    values = words.astype(np.uint64)
    for shift in range(seed_length):
        hashes[: len(values[shift:])] += values[shift:]
        hashes *= GOLDEN_RATIO_64
    return hashes


def split_into_tiles(
    words: np.ndarray, lengths: np.ndarray, rule: RunRule
) -> Iterator[Tiles]:
    """Split dictionary-encoded texts of ``lengths`` words into tiles for every octave they are long enough for.

    A tile is skipped if the seed at its boundary does not recur at any period in its octave, since it cannot yield
    a fragment. This prunes nearly all tiles in ordinary prose.
    """
    max_length = int(lengths.max(initial=0))
    text_offsets = lengths_to_offsets(lengths)
    hashes = _compute_seed_hashes(words, rule.tiling(0).seed, max_length)
    for octave in takewhile(
        lambda octave: rule.min_repeats << octave <= max_length, count()
    ):
        periods, spacing, seed_length = tiling = rule.tiling(octave)
        is_long_enough = lengths >= max(
            rule.min_words, rule.min_repeats * periods.start
        )
        n_tiles = np.where(
            is_long_enough, (lengths - periods.start - seed_length) // spacing + 1, 0
        )
        rows = lengths_to_parent_indices(n_tiles)
        boundaries = concat_ranges(np.zeros_like(n_tiles), n_tiles) * spacing
        positions = text_offsets[rows] + boundaries
        has_seed_match = (
            sliding_window_view(hashes, len(periods))[positions + periods.start]
            == hashes[positions, None]
        ).any(axis=1)
        if has_seed_match.any():
            rows = rows[has_seed_match]
            boundaries = boundaries[has_seed_match]
            tile_starts = (boundaries - spacing).clip(min=0)
            sizes = (
                np.minimum(boundaries + periods[-1] + tiling.reach, lengths[rows])
                - tile_starts
            )
            yield Tiles(
                octave,
                rows,
                boundaries,
                sizes,
                words[concat_ranges(text_offsets[rows] + tile_starts, sizes)],
            )


def z_function(words: list[int], n_shifts: int) -> list[int]:
    """Return the longest common prefix length of ``words`` and each of its first ``n_shifts`` suffixes."""
    size = len(words)
    z_values, left, right = [size], 0, 0
    for shift in range(1, min(n_shifts, size)):
        if shift < right and z_values[shift - left] < right - shift:
            z_values.append(z_values[shift - left])
            continue
        left, right = shift, max(right, shift)
        while right < size and words[right] == words[right - shift]:
            right += 1
        z_values.append(right - shift)
    return z_values


def _filter_primitive_periods(periods: np.ndarray, z_values: np.ndarray) -> np.ndarray:
    """Keep only primitive periods: those whose prefix is not a repetition of a shorter phrase."""
    max_match_ends = np.maximum.accumulate(np.arange(1, len(z_values)) + z_values[1:])
    min_periods = np.searchsorted(max_match_ends, periods) + 1
    return periods[(min_periods == periods) | (periods % min_periods > 0)]


def find_run_fragments(
    words: list[int], boundary: int, tiling: Tiling, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, start, end)`` for each span of matching words that crosses the tile's boundary.

    A span that both starts and ends inside the tile is yielded only if it qualifies as a run on its own.
    """
    n_before = min(boundary, tiling.spacing)
    forward_z = np.array(z_function(words[n_before:], tiling.periods.stop))
    candidate_periods = tiling.periods.start + np.flatnonzero(
        forward_z[tiling.periods.start :] >= tiling.seed
    )
    if not (
        periods := _filter_primitive_periods(candidate_periods, forward_z).tolist()
    ):
        return
    reversed_words = [
        *reversed(words[:n_before]),
        _NO_WORD,
        *reversed(words[: n_before + periods[-1]]),
    ]
    zero_shift_index = n_before + 1 + periods[-1]
    backward_z = z_function(reversed_words, zero_shift_index - periods[0] + 1)
    for period in periods:
        n_backward = backward_z[zero_shift_index - period]
        n_forward = min(int(forward_z[period]), tiling.reach)
        if (
            n_backward == tiling.spacing
            or n_forward == tiling.reach
            or n_backward + n_forward >= rule.matches_needed(period)
        ):
            yield period, boundary - n_backward, boundary + n_forward
