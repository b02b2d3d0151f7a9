"""Hamming-distance self-join over binary tries, vectorised across pending node pairs."""

import numpy as np

from formbook.llm.kernels.arrays import lengths_to_offsets, lengths_to_parent_indices

KEY_BITS = 64
# Node pairs are processed depth-first in batches of this size, which bounds the number of pending pairs.
PAIR_BATCH_SIZE = 1 << 15
_PREFIX_MASKS = np.array(
    [((1 << depth) - 1) << (KEY_BITS - depth) for depth in range(KEY_BITS + 1)],
    np.uint64,
)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    suffix_mask = left ^ right
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_mask |= suffix_mask >> np.uint64(shift)
    return KEY_BITS - np.bitwise_count(suffix_mask).astype(np.int64)


def _build_tries(
    keys: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a path-compressed trie for each group of sorted, distinct keys. Root nodes come first.

    Returns each node's first key index, depth in bits, and left child index; the right child is the next node.
    """
    # Among a node's keys, exactly one adjacent pair diverges at that node's depth.
    split_points = np.sort(
        _common_prefix_length(keys[:-1], keys[1:]) * len(keys) + np.arange(1, len(keys))
    )
    offsets = lengths_to_offsets(group_sizes)
    start = offsets[:-1]
    end = offsets[1:]
    levels = []
    n_nodes = 0
    while len(start):
        depth = _common_prefix_length(keys[start], keys[end - 1])
        is_internal = depth < KEY_BITS
        n_nodes += len(start)
        levels.append((start, depth, n_nodes + 2 * (np.cumsum(is_internal) - 1)))
        start, end = start[is_internal], end[is_internal]
        mid = split_points[
            np.searchsorted(
                split_points, depth[is_internal] * len(keys) + start, side="right"
            )
        ] % len(keys)
        start = np.column_stack([start, mid]).ravel()
        end = np.column_stack([mid, end]).ravel()
    return tuple(map(np.concatenate, zip(*levels)))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        roots = parents[nodes] = ancestors
    return roots


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def find_spanning_edges(
    keys: np.ndarray, group_sizes: np.ndarray, cross_only: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the graph that links keys of the same group within Hamming ``max_distance``.

    ``keys`` is the concatenation of groups of distinct keys, with lengths ``group_sizes``. In groups flagged
    ``cross_only``, only keys in different subtrees of the root are compared. Edges are pairs of indices into ``keys``
    and give the same connected components as the full graph. There are fewer edges than keys, however dense it is.
    """
    order = np.lexsort([keys, lengths_to_parent_indices(group_sizes)])
    keys = keys[order]
    first_key, depth, child = _build_tries(keys, group_sizes)
    node_keys = keys[first_key]
    parents = np.arange(len(keys))

    roots = np.arange(len(group_sizes))
    stack = [np.where(cross_only, [child[roots], child[roots] + 1], roots)]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIR_BATCH_SIZE:
            stack.append(pairs[:, PAIR_BATCH_SIZE:])
        pairs = pairs[:, :PAIR_BATCH_SIZE]
        shallow, deep = np.where(depth[pairs[0]] <= depth[pairs[1]], pairs, pairs[::-1])
        in_range = (
            np.bitwise_count(
                (node_keys[shallow] ^ node_keys[deep]) & _PREFIX_MASKS[depth[shallow]]
            )
            <= max_distance
        )
        shallow, deep = shallow[in_range], deep[in_range]

        is_leaf = depth[shallow] == KEY_BITS
        is_self = shallow == deep
        _union_components(
            parents,
            first_key[shallow[is_leaf & ~is_self]],
            first_key[deep[is_leaf & ~is_self]],
        )
        self_child = child[shallow[is_self & ~is_leaf]]
        cross_child = child[shallow[~is_self & ~is_leaf]]
        other = deep[~is_self & ~is_leaf]
        if len(self_child) or len(cross_child):
            self_join_pairs = (
                [self_child, self_child],
                [self_child, self_child + 1],
                [self_child + 1, self_child + 1],
            )
            stack.append(
                np.hstack(
                    [*self_join_pairs, [cross_child, other], [cross_child + 1, other]]
                )
            )

    non_roots = np.flatnonzero(parents != np.arange(len(keys)))
    return order[non_roots], order[_find_roots(parents, non_roots)]
