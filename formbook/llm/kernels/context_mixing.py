"""Online logistic mixing of hashed-context bit predictors, based on Mahoney's PAQ compressors.

Symbols use a prefix-free code, so the product of a symbol's bit probabilities is the probability of the symbol.
Predictor ``k`` hashes the last ``k`` symbols and counts how often the current bit prefix was followed by a zero or a
one in that context. A mixer weights the predictors' log odds, an adaptive probability map (APM) refines the result,
and both are trained online.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from formbook.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

CLASS_BITS = 4
# Pseudo-count used to smooth each predictor towards the probabilities of the next lower order.
PRIOR_COUNT = 1.5
MIN_PROBABILITY = 1e-9
# A predictor's gate combines the bit length of its count with whether all observed bits were identical.
CONFIDENCE_LEVELS = 16
# The APM has two buckets per unit of mixed log odds.
MAP_CELLS = 24
MAX_LOG_ODDS = 15
LEARNING_RATE = 0.1
# Mini-batch sizes in bits: start at the first value and double up to the second.
FIRST_UPDATE, LARGEST_UPDATE = 64, 8192
# The XOR of keys from different contexts is at least as large as the XOR of any two code words.
_OTHER_CONTEXT = 1 << 31


class SymbolCode(NamedTuple):
    """A prefix code that encodes a symbol as one of 16 classes followed by ``widths[class]`` extra bits."""

    widths: tuple[int, ...]

    @property
    def size(self) -> int:
        """The number of symbols."""
        return sum(1 << width for width in self.widths)

    @property
    def max_bits(self) -> int:
        """The length of the longest code word."""
        return CLASS_BITS + max(self.widths)

    @property
    def symbol_type(self) -> np.dtype:
        """The dtype used to store symbols."""
        return np.min_scalar_type(self.size - 1)

    def branch_sizes(self, bits: int) -> np.ndarray:
        """Return the number of symbols under each code prefix of length ``bits``, in prefix order."""
        widths = np.array(self.widths)
        if bits < CLASS_BITS:
            return (1 << widths).reshape(1 << bits, -1).sum(axis=1)
        fixed_bits = np.minimum(widths, bits - CLASS_BITS)
        return np.repeat(1 << (widths - fixed_bits), 1 << fixed_bits)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code words, right-padded with zeros to ``max_bits`` so they are sorted, and their lengths."""
        widths = np.array(self.widths)
        classes = lengths_to_parent_indices(1 << widths)
        suffixes = concat_ranges(np.zeros_like(widths), 1 << widths)
        lengths = CLASS_BITS + widths[classes]
        return (
            (classes << widths[classes] | suffixes) << (self.max_bits - lengths)
        ).view(np.uint64), lengths


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend each hash with one more value. The empty context hashes to zero."""
    mixed = values.astype(np.uint64)
    mixed += hashes
    mixed += np.uint64(1)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def _unique_index_and_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in ascending value order, and the dense rank of every value."""
    order = np.argsort(values)
    sorted_values = values[order]
    ranks = np.empty(len(values), np.intp)
    is_new = np.append(True, sorted_values[1:] != sorted_values[:-1])
    ranks[order] = np.cumsum(is_new) - 1
    return order[is_new], ranks


class _ContextCounter:
    """Counts for one predictor, keyed by sorted ``cells`` (context hash, then code word).

    ``places`` holds each sample's index into ``cells``.
    """

    def __init__(self, cells: np.ndarray, counts: np.ndarray, places: np.ndarray):
        self._cells = cells
        self._counts = counts
        self._places = places
        self._index()

    def _index(self) -> None:
        adjacent_xor = np.minimum(
            self._cells[1:] ^ self._cells[:-1], _OTHER_CONTEXT
        ).astype(np.uint32)
        self._differences = np.pad(adjacent_xor, 1, constant_values=_OTHER_CONTEXT)
        self._running = np.append(0, np.cumsum(self._counts, dtype=np.int64))

    def alike(self, suffix_bits: int) -> np.ndarray:
        """Return, per sample, the total count with the same context and code, ignoring the last ``suffix_bits``."""
        is_boundary = self._differences >= 1 << suffix_bits
        totals = np.diff(
            self._running.take(np.flatnonzero(is_boundary), mode="clip"), prepend=0
        ).astype(np.float32)
        return totals.take(
            np.cumsum(is_boundary).take(self._places, mode="clip"), mode="clip"
        )

    def keep(self, sample_indices: np.ndarray) -> None:
        """Keep only the given samples (those with bits left), and drop unused cells once it is worth the cost."""
        self._places = self._places.take(sample_indices, mode="clip")
        if 2 * len(sample_indices) < len(self._cells):
            used = np.zeros(len(self._cells), bool)
            used[self._places] = True
            self._places, used = (np.cumsum(used) - 1).take(
                self._places
            ), np.flatnonzero(used)
            self._cells, self._counts = self._cells.take(used), self._counts.take(used)
            self._index()


class _SharedContextCounter:
    """Like ``_ContextCounter``, for samples that share one context, given its ``observed_symbols`` and ``counts``."""

    def __init__(
        self,
        code: SymbolCode,
        observed_symbols: np.ndarray,
        counts: np.ndarray,
        symbols: np.ndarray,
    ):
        self._code = code
        self._symbols = symbols.astype(np.intp)
        self._running = np.append(
            0, np.cumsum(np.bincount(observed_symbols, counts, code.size))
        )

    def alike(self, suffix_bits: int) -> np.ndarray:
        sizes = self._code.branch_sizes(self._code.max_bits - suffix_bits)
        totals = np.diff(self._running[lengths_to_offsets(sizes)]).astype(np.float32)
        return np.repeat(totals, sizes).take(self._symbols, mode="clip")

    def keep(self, sample_indices: np.ndarray) -> None:
        self._symbols = self._symbols.take(sample_indices, mode="clip")


class Mixer:
    """Logistic mixer with an APM stage, both trained online with AdaGrad on the bits being scored.

    The first input is the first predictor's log odds; each later input is the difference from the previous
    predictor. Log odds are those of the observed bit, and the model is symmetric in zero and one, so the two
    probabilities sum to one.
    """

    def __init__(self, n_predictors: int):
        self.weights = np.ones((n_predictors, 2 * CONFIDENCE_LEVELS), np.float32)
        self.corrections = np.zeros(MAP_CELLS, np.float32)

    def price(
        self, seen: np.ndarray, matches: np.ndarray, train_weights: np.ndarray
    ) -> np.ndarray:
        """Return the cost of each bit in a stream, computed before training on it with its ``train_weights`` entry.

        For each predictor, ``seen`` counts the bits observed in the same context and ``matches`` counts those
        equal to the actual bit.
        """
        squares = np.ones(self.weights.shape), np.ones(self.corrections.shape)
        batches = (
            slice(*bounds)
            for bounds in pairwise(_compute_update_boundaries(train_weights))
        )
        return np.concatenate(
            [
                self._step(seen[:, b], matches[:, b], train_weights[b], *squares)
                for b in batches
            ]
        )

    def _step(
        self,
        seen: np.ndarray,
        matches: np.ndarray,
        train_weights: np.ndarray,
        squares: np.ndarray,
        apm_squares: np.ndarray,
    ) -> np.ndarray:
        features = list(_iter_predictor_inputs(seen, matches))
        weighted = (
            row.take(gates, mode="clip") * inputs
            for row, (gates, inputs) in zip(self.weights, features)
        )
        logits = reduce(np.add, weighted).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        magnitude = np.abs(logits)
        buckets = np.minimum(2 * magnitude, MAP_CELLS - 1).astype(np.intp)
        sign = logits / (magnitude + MIN_PROBABILITY)
        odds_against = np.exp(
            -logits - sign * self.corrections.take(buckets, mode="clip")
        )

        errors = train_weights / (1 + np.exp(logits))
        for weights, weight_squares, (gates, inputs) in zip(
            self.weights, squares, features
        ):
            _apply_adagrad_step(weights, weight_squares, gates, errors * inputs)
        _apply_adagrad_step(
            self.corrections,
            apm_squares,
            buckets,
            train_weights * sign * odds_against / (1 + odds_against),
        )
        return np.log1p(odds_against) / math.log(2)


def _iter_predictor_inputs(
    seen: np.ndarray, matches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each predictor's gate indices and mixer inputs."""
    p_match, p_mismatch, log_odds = 0.5, 0.5, 0
    for total, n_match in zip(seen, matches):
        n_mismatch = total - n_match
        scale = 1 / (total + PRIOR_COUNT)
        p_match = (n_match + PRIOR_COUNT * p_match) * scale + MIN_PROBABILITY
        p_mismatch = (n_mismatch + PRIOR_COUNT * p_mismatch) * scale + MIN_PROBABILITY
        prev_log_odds = log_odds
        log_odds = np.log(p_match / p_mismatch)
        # Read the count's bit length from its float32 exponent.
        confidence = (
            total.clip(0.5, 2 ** (CONFIDENCE_LEVELS - 2)).view(np.int32) >> 23
        ) - 126
        yield (2 * confidence + (n_match * n_mismatch == 0)).astype(
            np.intp
        ), log_odds - prev_log_odds


def _compute_update_boundaries(train_weights: np.ndarray) -> list[int]:
    """Return mini-batch boundaries, counting only training bits so that other bits cannot shift an update."""
    train_indices = np.flatnonzero(train_weights > 0)
    boundaries = [0]
    offset = 0
    batch_size = FIRST_UPDATE
    while (offset := offset + batch_size) < len(train_indices):
        boundaries.append(train_indices[offset])
        batch_size = min(2 * batch_size, LARGEST_UPDATE)
    return [*boundaries, len(train_weights)]


def _apply_adagrad_step(
    params: np.ndarray,
    squares: np.ndarray,
    places: np.ndarray,
    sample_grads: np.ndarray,
) -> None:
    gradient = np.bincount(places, sample_grads, len(params))
    squares += gradient**2
    params += LEARNING_RATE * gradient / np.sqrt(squares)


def compute_symbol_costs(
    code: SymbolCode,
    symbols: np.ndarray,
    history: Sequence[np.ndarray],
    is_learnt: np.ndarray,
    shared_counts: Sequence[Sequence[np.ndarray]],
) -> np.ndarray:
    """Return the cost in bits of each symbol given its ``history``, which lists the most recent symbols first.

    All symbols share the lowest-order contexts, and ``shared_counts`` holds the symbols and counts for each of
    those. Higher-order contexts must occur only in this input. Training symbols (``is_learnt``) are counted in their
    contexts, but left out when computing their own cost.

    Samples are deduplicated and scored in hash order: all first bits, then all second bits, and so on.
    """
    contexts = [np.zeros(len(symbols), np.uint64)]
    for prev_symbols in history:
        contexts.append(extend_hashes(contexts[-1], prev_symbols))
    samples, inverse = _unique_index_and_inverse(
        extend_hashes(contexts[-1], 2 * symbols.astype(np.int64) + is_learnt)
    )
    train_weights = np.bincount(inverse, is_learnt)
    all_words, all_lengths = code.words()
    words = all_words[symbols[samples]]
    lengths = all_lengths[symbols[samples]].astype(np.uint8)

    counters = [
        _SharedContextCounter(code, observed, counts, symbols[samples])
        for observed, counts in shared_counts
    ]
    for context in contexts[len(shared_counts) :]:
        unique_idx, ranks = _unique_index_and_inverse(
            keys := context[samples] >> code.max_bits << code.max_bits | words
        )
        counters.append(
            _ContextCounter(
                keys[unique_idx],
                np.bincount(ranks, train_weights).astype(np.int64),
                ranks,
            )
        )
    return _compute_bitwise_costs(
        code, counters, lengths, train_weights.astype(np.float32)
    )[inverse]


def _compute_bitwise_costs(
    code: SymbolCode, counters: Sequence, lengths: np.ndarray, train_weights: np.ndarray
) -> np.ndarray:
    def get_prefix_counts(prefix_bits: int) -> np.ndarray:
        counts = np.stack(
            [counter.alike(code.max_bits - prefix_bits) for counter in counters]
        )
        # Skip leave-one-out for order 0: adjacent codes are about equally frequent, so it would leak the bit.
        counts[1:] -= np.minimum(train_weights, 1)
        return counts

    mixer, costs, active = (
        Mixer(len(counters)),
        np.zeros(len(lengths)),
        np.arange(len(lengths)),
    )
    seen, partial_costs = get_prefix_counts(0), np.zeros(len(lengths), np.float32)
    for prefix_bits in range(1, int(lengths.max()) + 1):
        matches = get_prefix_counts(prefix_bits)
        partial_costs += mixer.price(seen, matches, train_weights)
        seen, finished = matches, np.flatnonzero(lengths == prefix_bits)
        if len(finished):
            costs[active[finished]], remaining = partial_costs[
                finished
            ], np.flatnonzero(lengths > prefix_bits)
            active, lengths, train_weights, partial_costs, seen = (
                values.take(remaining, axis=-1, mode="clip")
                for values in (active, lengths, train_weights, partial_costs, seen)
            )
            for counter in counters:
                counter.keep(remaining)
    return costs
