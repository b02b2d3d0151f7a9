"""Select word-window anchors by winnowing (Schleimer, Wilkerson and Aiken, 2003). Equal windows get equal anchors."""

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
import xxhash

from formbook.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Halves may overlap, which is safe for min and hash."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * GOLDEN_RATIO_64 + second
    return mixed ^ (mixed >> np.uint64(29))


def compute_anchor_runs(
    texts: Sequence[bytes], window: int, anchor_words: int, seed: int
) -> dict[str, np.ndarray]:
    """Compute each word window's anchor: the minimum hash over its n-grams of ``anchor_words`` words.

    Returns one entry per run of consecutive windows with the same ``anchor``: the ``row`` index of its text,
    the index of its ``first`` window and its number of ``windows``.
    """
    hashes = [
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.split(), repeat(seed)), np.uint64
        )
        for text in texts
    ]
    n_words = np.array([len(word_hashes) for word_hashes in hashes])
    min_hashes = _rolling_reduce(
        _rolling_reduce(np.concatenate(hashes), anchor_words, _combine_hashes),
        window - anchor_words + 1,
        np.minimum,
    )

    n_windows = (n_words - window + 1).clip(min=0)
    anchors = min_hashes[concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows)]
    rows = lengths_to_parent_indices(n_windows)
    run_starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) > 0) | (anchors != np.roll(anchors, 1))
    )
    return {
        "row": rows[run_starts],
        "first": run_starts - lengths_to_offsets(n_windows)[rows[run_starts]],
        "windows": np.diff(run_starts, append=len(anchors)),
        "anchor": anchors[run_starts].view(np.int64),
    }
