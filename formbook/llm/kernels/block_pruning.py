"""Best-first top-k search over blocks with upper-bound pruning, vectorized across queries."""

from collections.abc import Callable

import numpy as np

# Sentinel score for an empty result slot. It is below every real score and can be negated without overflow.
NO_SCORE = -(2**63 - 1)

BlockScorer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def best_first(
    bounds: np.ndarray,
    score_blocks: BlockScorer,
    k: int,
    min_scores: np.ndarray,
    max_blocks: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top ``k`` candidates, by descending score and then ascending id.

    ``bounds[query, block]`` is an upper bound on the scores in the block. Each query visits blocks in descending
    bound order, and stops once the bound falls below its current k-th score or its entry in ``min_scores``, a known
    lower bound on the global k-th score. If set, ``max_blocks`` limits the number of blocks visited per query.
    ``score_blocks(queries, blocks)`` scores one block per query and returns a row of ids and
    a row of scores for each. Unfilled slots have ``NO_SCORE``.
    """
    best_ids = np.zeros((len(bounds), k), np.int64)
    best_scores = np.full((len(bounds), k), NO_SCORE, bounds.dtype)
    queries = np.arange(len(bounds))
    for next_block in np.argsort(-bounds, axis=1, kind="stable").T[:max_blocks]:
        thresholds = np.maximum(best_scores[queries, -1], min_scores[queries])
        queries = queries[bounds[queries, next_block[queries]] >= thresholds]
        if not len(queries):
            break
        ids, scores = score_blocks(queries, next_block[queries])
        kth_id = best_ids[queries, -1:]
        kth_score = best_scores[queries, -1:]
        is_improved = (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        ).any(axis=1)
        if is_improved.any():
            improved_queries = queries[is_improved]
            ids = np.hstack([best_ids[improved_queries], ids[is_improved]])
            scores = np.hstack([best_scores[improved_queries], scores[is_improved]])
            order = _argsort_by_score(ids, scores)[:, :k]
            best_ids[improved_queries] = np.take_along_axis(ids, order, axis=1)
            best_scores[improved_queries] = np.take_along_axis(scores, order, axis=1)
    return best_ids, best_scores


def _argsort_by_score(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    by_id = np.argsort(ids, axis=1, kind="stable")
    by_score = np.argsort(
        -np.take_along_axis(scores, by_id, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(by_id, by_score, axis=1)
