"""Exact nearest-neighbour search over sparse non-negative vectors using a block-max inverted index."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from formbook.llm.kernels.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
)

BLOCK_SIZE = 2048
# Small blocks need little memory to invert, but each costs a term lookup per query, so merge this many for search.
BLOCK_MERGE_FACTOR = 4
# Number of queries searched together.
QUERY_BATCH_SIZE = 1024
# Number of queries multiplied by a block's dense matrix at a time.
MATMUL_BATCH_SIZE = 256
# Approximate number of multiplications a matrix product performs in the time it takes to scan one posting.
MATMUL_SPEEDUP = 150
# Converting a posting list to a dense row costs as much as multiplying that row by this many queries.
ROW_SETUP_COST = 30
# Number of postings scanned at a time, chosen to fit in the CPU cache.
POSTINGS_IN_STEP = 1 << 16


class SparseRows(NamedTuple):
    """Sparse vectors in a CSR-like layout: the term count of each row, then the concatenated terms and weights."""

    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        """Select rows by index, mask or slice."""
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[:-1][rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.terms[indices], self.weights[indices]
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by ``mask``, keeping all rows."""
        indices = np.flatnonzero(mask)
        lengths = np.diff(np.searchsorted(indices, lengths_to_offsets(self.lengths)))
        return SparseRows(lengths, self.terms.take(indices), self.weights.take(indices))

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the terms and weights of each row."""
        for start, stop in pairwise(lengths_to_offsets(self.lengths).tolist()):
            yield self.terms[start:stop], self.weights[start:stop]

    def matrix(self, n_terms: int) -> np.ndarray:
        """Convert to a dense matrix with one row per vector."""
        dense = np.zeros((len(self.lengths), n_terms), self.weights.dtype)
        for row, (terms, weights) in zip(dense, self.each()):
            row[terms.astype(np.intp)] = weights
        return dense


class Block(NamedTuple):
    """Posting lists for ``size`` vectors: each term has ``lengths`` slots (block-local vector IDs) and weights."""

    size: int
    terms: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows) -> "Block":
        """Build posting lists from at most 65,536 vectors."""
        order = np.argsort(vectors.terms, kind="stable")
        terms, lengths = (
            values.astype(np.int32)
            for values in np.unique(vectors.terms, return_counts=True)
        )
        slots = lengths_to_parent_indices(vectors.lengths)[order].astype(np.uint16)
        return cls(len(vectors.lengths), terms, lengths, slots, vectors.weights[order])

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """Merge blocks holding at most 65,536 vectors in total, preserving vector order."""
        counts = np.bincount(
            np.hstack([b.terms for b in blocks]), np.hstack([b.lengths for b in blocks])
        )
        counts, terms = counts.astype(np.int32), np.flatnonzero(counts).astype(np.int32)
        write_offsets = lengths_to_offsets(counts)
        size = 0
        slots = np.empty(write_offsets[-1], np.uint16)
        weights = np.empty(write_offsets[-1], blocks[0].weights.dtype)
        for block in blocks:
            indices = concat_ranges(write_offsets[block.terms], block.lengths)
            slots[indices], weights[indices] = block.slots + size, block.weights
            write_offsets[block.terms] += block.lengths
            size += block.size
        return cls(size, terms, counts[terms], slots, weights)

    def products(
        self, queries: SparseRows, n_terms: int, top_scores: np.ndarray | None = None
    ) -> np.ndarray | SparseRows:
        """Return inner products indexed by ``[query, slot]``. Long, frequently queried lists use a dense matmul.

        If each query's current ``top_scores`` are given, in descending order, return only the slots that could enter
        the top k, with their scores. The float32 matmul is used only for pruning: all values are non-negative, so
        the relative rounding error of a sum is bounded. The remaining candidates are rescored in float64.
        """
        term_to_list = np.full(n_terms, -1, np.int32)
        term_to_list[self.terms] = np.arange(len(self.terms))
        list_ids = term_to_list.take(queries.terms)
        n_queries = len(queries.lengths)
        postings = _Postings(self)
        scan_cost = (
            np.bincount(list_ids + 1, minlength=len(self.terms) + 1)[1:] * self.lengths
        )
        is_dense = (scan_cost - self.lengths) * MATMUL_SPEEDUP > (
            n_queries + ROW_SETUP_COST
        ) * self.size
        columns = np.append(np.where(is_dense, np.cumsum(is_dense) - 1, -1), -1).take(
            list_ids
        )

        dense_queries = queries._replace(terms=columns).where(columns >= 0)
        sparse_scores = postings.products(
            queries._replace(terms=list_ids).where((list_ids >= 0) & (columns < 0))
        )
        matrix = postings.matrix(np.flatnonzero(is_dense))
        safety_factor = 1 - 2 * (len(matrix) + 4) * float(np.finfo(np.float32).eps)
        thresholds, k = (
            (np.zeros(n_queries), self.size)
            if top_scores is None
            else (top_scores[:, -1], top_scores.shape[1])
        )
        hits, scores = [], []
        for (terms, weights), approx, sparse, threshold in zip(
            dense_queries.each(),
            _iter_approximate_products(dense_queries, matrix),
            sparse_scores,
            thresholds,
        ):
            slots = _find_top_k_candidates(
                approx + sparse.astype(np.float32), float(threshold), k, safety_factor
            )
            exact = sparse.take(slots)
            if len(slots):
                exact = exact + weights @ matrix.take(
                    terms[:, None] * self.size + slots
                ).astype(float)
            top_k = (
                np.argsort(-exact, kind="stable")[:k] if len(slots) > k else slice(k)
            )
            hits.append(slots[top_k])
            scores.append(exact[top_k])
        rows = SparseRows(
            np.array([len(slots) for slots in hits]),
            np.concatenate(hits),
            np.concatenate(scores),
        )
        return rows.matrix(self.size) if top_scores is None else rows


def _iter_approximate_products(
    queries: SparseRows, matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the product of each query with ``matrix``, computed in float32."""
    query_matrix = queries._replace(weights=queries.weights.astype(np.float32)).matrix(
        len(matrix)
    )
    for start in range(0, len(query_matrix), MATMUL_BATCH_SIZE):
        yield from query_matrix[start : start + MATMUL_BATCH_SIZE] @ matrix.astype(
            np.float32, copy=False
        )


def _find_top_k_candidates(
    scores: np.ndarray, threshold: float, k: int, safety_factor: float
) -> np.ndarray:
    """Return indices of positive scores that reach ``safety_factor`` times both ``threshold`` and the k-th largest."""
    is_candidate = scores > threshold * safety_factor
    if np.count_nonzero(is_candidate) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k] * safety_factor
    return is_candidate.nonzero()[0]


class _Postings:
    """A view of a block's posting lists as Arrow binary values, so each list is copied in one operation."""

    def __init__(self, block: Block):
        self.block = block
        self.offsets = lengths_to_offsets(block.lengths)
        self.fields = [
            (to_binary_array(values, self.offsets * values.itemsize), values.dtype)
            for values in (block.slots, block.weights)
        ]

    def take(self, list_ids: np.ndarray) -> SparseRows:
        """Return the slots and weights of the given posting lists."""
        fields = (
            get_string_buffers(values.take(list_ids))[0].view(dtype)
            for values, dtype in self.fields
        )
        return SparseRows(self.block.lengths.take(list_ids), *fields)

    def matrix(self, list_ids: np.ndarray) -> np.ndarray:
        """Convert the given posting lists to rows of a dense matrix without an intermediate copy."""
        dense = np.zeros((len(list_ids), self.block.size), self.block.weights.dtype)
        for row, start, stop in zip(
            dense, self.offsets[list_ids].tolist(), self.offsets[list_ids + 1].tolist()
        ):
            row[self.block.slots[start:stop].astype(np.intp)] = self.block.weights[
                start:stop
            ]
        return dense

    def products(self, queries: SparseRows) -> Iterator[np.ndarray]:
        """Yield each query's per-slot scores by scanning its posting lists. ``queries.terms`` holds the list IDs."""
        term_offsets = lengths_to_offsets(queries.lengths)
        posting_offsets = lengths_to_offsets(self.block.lengths.take(queries.terms))[
            term_offsets
        ]
        for chunk in iter_chunk_slices(np.diff(posting_offsets), POSTINGS_IN_STEP):
            term_slice = slice(term_offsets[chunk.start], term_offsets[chunk.stop])
            lengths, slots, weights = self.take(queries.terms[term_slice])
            slots = slots.astype(np.intp)
            values = np.repeat(queries.weights[term_slice], lengths)
            values *= weights
            boundaries = (
                posting_offsets[chunk.start : chunk.stop + 1]
                - posting_offsets[chunk.start]
            ).tolist()
            for start, stop in pairwise(boundaries):
                yield np.bincount(
                    slots[start:stop], values[start:stop], self.block.size
                )


class BlockMaxIndex:
    """Posting lists partitioned at shared block boundaries, with the maximum weight of each term in each block."""

    def __init__(self, blocks: list[Block], n_terms: int):
        self.blocks, self.n_terms = blocks, n_terms
        self.maxima = [
            np.maximum.reduceat(block.weights, lengths_to_offsets(block.lengths)[:-1])
            for block in blocks
        ]

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and inner products of each query's top ``k`` vectors, breaking ties by lowest index.

        Only vectors that share a term with the query can match. Unfilled results have a score of zero.
        """
        top_ids = np.zeros((len(queries.lengths), k), np.int64)
        top_scores = np.zeros(top_ids.shape)
        for start in range(0, len(top_ids) if self.blocks else 0, QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            self._search_in_step(queries.take(batch), top_ids[batch], top_scores[batch])
        return top_ids, top_scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        rows = lengths_to_parent_indices(queries.lengths)
        bounds = []
        for block, block_maxima in zip(self.blocks, self.maxima):
            maxima = np.zeros(self.n_terms, np.float32)
            maxima[block.terms] = block_maxima
            bounds.append(
                np.bincount(
                    rows, maxima[queries.terms] * queries.weights, len(queries.lengths)
                )
            )
        return np.array(bounds)

    def _search_in_step(
        self, queries: SparseRows, top_ids: np.ndarray, top_scores: np.ndarray
    ) -> None:
        """Score the block with each query's highest upper bound, then any whose bound still reaches its k-th score."""
        bounds = self._bounds(queries)
        block_offsets = lengths_to_offsets([block.size for block in self.blocks])
        is_top_block = bounds.argmax(axis=0) == np.arange(len(bounds))[:, None]
        for pass_mask in (is_top_block, ~is_top_block):
            for block, offset, bound, query_mask in zip(
                self.blocks, block_offsets, bounds, pass_mask
            ):
                active = np.flatnonzero(
                    query_mask & (bound > 0) & (bound >= top_scores[:, -1])
                )
                if len(active):
                    candidates = block.products(
                        queries.take(active), self.n_terms, top_scores[active]
                    )
                    top_ids[active], top_scores[active] = _merged(
                        top_ids[active], top_scores[active], candidates, offset
                    )


def _merged(
    top_ids: np.ndarray, top_scores: np.ndarray, candidates: SparseRows, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``candidates`` from the block starting at vector index ``offset`` into each query's current top k."""
    n_queries, k = top_ids.shape
    ids = np.append(top_ids, offset + candidates.terms)
    scores = np.append(top_scores, candidates.weights)
    rows = np.append(
        np.repeat(np.arange(n_queries), k),
        lengths_to_parent_indices(candidates.lengths),
    )
    top_k = np.lexsort((ids, -scores, rows))[
        lengths_to_offsets(np.bincount(rows))[:-1, None] + np.arange(k)
    ]
    return ids[top_k], scores[top_k]
