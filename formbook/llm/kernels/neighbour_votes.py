"""TF-IDF vectorisation, distance-weighted k-nearest-neighbour voting, and probability calibration."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.kernels.arrays import lengths_to_parent_indices
from formbook.llm.kernels.inverted_index import (
    BLOCK_MERGE_FACTOR,
    Block,
    BlockMaxIndex,
    SparseRows,
)

# Truncation is a language-independent stemmer, which lets unseen inflections of a known word match.
STEM_LENGTH = 4
# Added to each cosine distance so that a very close neighbour gets a large but bounded weight.
DISTANCE_FLOOR = 0.02
# Vectors closer than this differ only by rounding error.
DISTANCE_TOLERANCE = 1e-12
# Components are quantised to multiples of this, so they fit in float32 and cosines sum exactly in float64 in any order.
RESOLUTION = 2.0**-24


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return the terms with the row index of each.

    Terms are lower-cased runs of letters and digits, plus the stems of those longer than ``STEM_LENGTH``.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.flatten()
    rows = lengths_to_parent_indices(word_lists.value_lengths().to_numpy())
    lengths = pc.utf8_length(words).to_numpy()
    non_empty = lengths > 0
    has_stem = lengths > STEM_LENGTH
    stems = pc.utf8_slice_codeunits(words.filter(has_stem), 0, STEM_LENGTH)
    return pa.concat_arrays([words.filter(non_empty), stems]), np.concatenate(
        [rows[non_empty], rows[has_stem]]
    )


def count_terms(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return the distinct terms in ``texts`` and the sparse document-term count matrix."""
    terms, rows = extract_terms(texts)
    terms = terms.dictionary_encode()
    row_term_keys, counts = np.unique(
        rows << 32 | terms.indices.to_numpy(), return_counts=True
    )
    lengths = np.bincount(row_term_keys >> 32, minlength=len(texts))
    return terms.dictionary, SparseRows(lengths, row_term_keys & 0xFFFFFFFF, counts)


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency, ``1 + log(count)``."""
    return 1 + np.log(counts, dtype=float)


def lookup_term_ids(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Map distinct ``terms`` to their indices in ``vocabulary``. Out-of-vocabulary terms map to ``len(vocabulary)``."""
    positions = pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()
    term_ids = np.full(len(terms), len(vocabulary))
    term_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
    return term_ids


def _l2_normalize(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (
        np.ceil(weights / np.sqrt(np.bincount(rows, weights**2))[rows] / RESOLUTION)
        * RESOLUTION
    )


def build_unit_vectors(
    texts: pa.Array, vocabulary: pa.Array, term_weights: np.ndarray
) -> SparseRows:
    """Return L2-normalised TF-IDF vectors for ``texts``, with one dimension per term.

    Out-of-vocabulary terms use the last entry of ``term_weights``. They contribute to the norm but are dropped
    from the output because they cannot match anything.
    """
    terms, counts = count_terms(texts)
    term_ids = lookup_term_ids(terms, vocabulary)[counts.terms]
    rows = lengths_to_parent_indices(counts.lengths)
    weights = _l2_normalize(sublinear_tf(counts.weights) * term_weights[term_ids], rows)
    in_vocab = term_ids < len(vocabulary)
    return SparseRows(
        np.bincount(rows[in_vocab], minlength=len(texts)),
        term_ids[in_vocab],
        weights[in_vocab],
    )


def build_vector_index(
    count_blocks: Iterable[Block], term_weights: np.ndarray, row_mask: np.ndarray
) -> BlockMaxIndex:
    """Build an index of unit vectors from blocks of term counts, zeroing the vectors excluded by ``row_mask``.

    The blocks are streamed in a single pass, so they need not all be in memory.
    """

    def apply_tfidf(block: Block, offset: int) -> Block:
        weights = sublinear_tf(block.weights) * np.repeat(
            term_weights[block.terms], block.lengths
        )
        weights = _l2_normalize(weights, block.slots) * row_mask[offset:][block.slots]
        return block._replace(weights=weights.astype(np.float32))

    def iter_tfidf_blocks() -> Iterator[Block]:
        offset = 0
        for block in count_blocks:
            yield apply_tfidf(block, offset)
            offset += block.size

    return BlockMaxIndex(
        list(map(Block.joined, batched(iter_tfidf_blocks(), BLOCK_MERGE_FACTOR))),
        len(term_weights),
    )


def distance_weighted_vote(
    cosines: np.ndarray, neighbour_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each row's mean neighbour label, weighted by inverse squared distance. Zero cosines are ignored.

    If any neighbours match the query vector exactly, only those vote, so a duplicate of a labelled example cannot
    be outvoted.
    """
    is_exact = 1 - cosines < DISTANCE_TOLERANCE
    weights = (
        np.where(is_exact[:, :1], is_exact, cosines > 0)
        / (1 - cosines.clip(max=1) + DISTANCE_FLOOR) ** 2
    )
    return (weights * np.append(labels, 0)[neighbour_ids]).sum(axis=1) / weights.sum(
        axis=1
    ).clip(min=1e-12)


def apply_calibration(votes: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Convert votes to probabilities using a logistic function with ``coefficients`` (intercept, slope)."""
    return np.exp(-np.logaddexp(0, -(coefficients[0] + coefficients[1] * votes)))


def fit_calibration(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling from votes to labels using Newton's method with step halving.

    Platt's smoothed targets keep the coefficients finite when the votes perfectly separate the labels.
    """
    positives = weights[labels == 1].sum()
    negatives = weights[labels == 0].sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([np.ones(len(votes)), votes])

    def log_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefficients = np.zeros(2)
    while True:
        probs = apply_calibration(votes, coefficients)
        hessian = features.T @ (features * (weights * probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - probs)))[0]
        while np.abs(step).max() > 1e-8 and log_loss(coefficients + step) >= log_loss(
            coefficients
        ):
            step /= 2
        if np.abs(step).max() <= 1e-8:
            return coefficients
        coefficients += step
