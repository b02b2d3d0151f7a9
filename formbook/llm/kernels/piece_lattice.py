"""Tokenize text by composing it with a weighted byte-to-piece transducer and taking the shortest path."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from formbook.llm.kernels.arrays import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from formbook.llm.kernels.merge_filter import MergeFilter

# Delimits the inputs within one lattice. This byte never occurs in valid UTF-8, so no arc consumes it.
SEPARATOR = 0xFF
LATTICE_BYTES = 1 << 17
NO_PIECE = -1


class PieceTransducer:
    """Weighted finite-state transducer from UTF-8 bytes to piece ids, over the tropical (min, +) semiring.

    States are piece prefixes. When a piece is complete, an arc emits its id, adds its cost and returns to the
    start state. Out-of-vocabulary characters get byte-fallback arcs that emit one id per byte. An optional
    merge filter, composed on the output side, gives disallowed adjacent pieces infinite cost.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        byte_ids: Sequence[int],
        costs: np.ndarray,
        merge_filter: MergeFilter | None,
    ):
        self._byte_ids = np.array(byte_ids)
        self._costs = costs
        self._filter = merge_filter
        self._widths = np.ones(len(costs), np.int64)
        self._widths[list(ids.values())] = list(map(len, ids))
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        child_labels: dict[bytes, list[int]] = {b"": []}
        for prefix in sorted(
            {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        ):
            child_labels[prefix] = []
            child_labels[prefix[:-1]].append(prefix[-1])
            if len(prefix) > 1:
                self._spanned[prefix[-2], prefix[-1]] = True

        # Double-array trie: a byte transitions to state ``base + byte`` if that state's source is the current state.
        states, bases, next_free = {b"": 0}, {}, 256
        for prefix, labels in child_labels.items():
            if labels:
                bases[states[prefix]] = base = next_free - labels[0]
                states |= {prefix + bytes([label]): base + label for label in labels}
                next_free = base + labels[-1] + 1
        self._base, self._source, self._piece = np.zeros(
            next_free + 256, np.int64
        ), *np.full((2, next_free + 256), NO_PIECE)
        self._base[list(bases)] = list(bases.values())
        self._source[list(states.values())[1:]] = [
            states[prefix[:-1]] for prefix in states if prefix
        ]
        self._piece[[states[piece] for piece in ids]] = list(ids.values())

    def transduce(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids on the shortest path for each text. Texts must be non-null.

        Between two adjacent bytes that no piece spans, every path is in the start state, so the lattice splits
        into independent segments. Segments are deduplicated so that each is solved only once.
        """
        data, offsets = get_string_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        path_chunks = [
            self._solve(segments.dictionary[chunk])
            for chunk in iter_text_slices(segments.dictionary, LATTICE_BYTES)
        ]
        paths = (
            pa.chunked_array(path_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(boundaries, offsets)), paths.values
        )

    def _solve(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(segments)
        sizes = np.diff(offsets)
        return self._shortest_paths(
            sizes,
            *self._compose(np.insert(data, offsets[1:], SEPARATOR).astype(np.int64))
        )

    def _compose(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build the lattice over input positions and return the source position and piece id of each arc."""
        is_lead_byte = data & 0xC0 != 0x80
        char_index = np.cumsum(is_lead_byte) - 1
        starts = np.flatnonzero(is_lead_byte)
        is_covered = data[starts] == SEPARATOR
        sources = []
        pieces = []
        states = np.zeros(len(starts), np.int64)
        depth = 0
        while len(starts):
            next_states = self._base[states] + data[starts + depth]
            active = np.flatnonzero(self._source[next_states] == states)
            starts = starts[active]
            states = next_states[active]
            depth = depth + 1
            complete = np.flatnonzero(self._piece[states] != NO_PIECE)
            sources.append(starts[complete])
            pieces.append(self._piece[states[complete]])
            if depth <= 4:
                start_chars = char_index[sources[-1]]
                is_covered[
                    start_chars[char_index[sources[-1] + depth] == start_chars + 1]
                ] = True
        fallback = np.flatnonzero(~is_covered[char_index])
        return np.concatenate([*sources, fallback]), np.concatenate(
            [*pieces, self._byte_ids[data[fallback]]]
        )

    def _shortest_paths(
        self, sizes: np.ndarray, sources: np.ndarray, pieces: np.ndarray
    ) -> pa.ListArray:
        """Run Viterbi on all segments at once: relax arcs in position order, then backtrack from the segment ends."""
        starts = lengths_to_offsets(sizes + 1)[:-1]
        local_positions = concat_ranges(np.zeros_like(sizes), sizes + 1)
        distance = np.full(len(local_positions), np.inf)
        last_piece = np.full(len(local_positions), self._byte_ids[0])
        distance[starts] = 0
        steps = local_positions.astype(np.min_scalar_type(sizes.max()))[sources]
        order = np.argsort(steps, kind="stable")
        bounds = np.unique(lengths_to_offsets(np.bincount(steps))).tolist()
        sources, pieces = sources[order], pieces[order]
        targets = sources + self._widths[pieces]
        costs = self._costs[pieces]
        for step in map(slice, bounds, bounds[1:]):
            source = sources[step]
            target = targets[step]
            piece = pieces[step]
            new_distance = distance[source] + costs[step]
            improved = np.flatnonzero(new_distance < distance[target])
            # The filter allows only one path to each position, so the last piece fully determines its state there.
            if self._filter:
                improved = improved[
                    self._filter.allows(last_piece[source[improved]], piece[improved])
                ]
            distance[target[improved]], last_piece[target[improved]] = (
                new_distance[improved],
                piece[improved],
            )

        on_path = np.zeros(len(local_positions), bool)
        positions = starts + sizes
        while len(positions):
            on_path[positions] = True
            positions = positions - self._widths[last_piece[positions]]
            positions = positions[local_positions[positions] > 0]
        return to_list_array(
            last_piece[on_path].astype(np.int32), np.add.reduceat(on_path, starts)
        )
