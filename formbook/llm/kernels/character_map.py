"""Apply a normaliser's rewrite rules as a deterministic transducer, using the longest match at each position."""

import numpy as np
import pyarrow as pa

from formbook.llm.kernels.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
)


class CharacterMap:
    """Rewrite rules parsed from a model's blob: the trie size, a double-array trie, and null-terminated outputs."""

    def __init__(self, blob: bytes):
        trie_size = int.from_bytes(blob[:4], "little")
        units = np.frombuffer(blob, "<u4", trie_size // 4, offset=4).astype(np.int64)
        self._outputs = np.frombuffer(blob, np.uint8, offset=4 + trie_size)
        # Each unit packs an arc's label, an end-of-rule flag, and the offset to its target state.
        self._labels = units & 0x800000FF
        self._final = units >> 8 & 1 == 1
        self._targets = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._values = units & 0x7FFFFFFF

    def _longest_rules(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> dict[int, tuple[int, int]]:
        """Map each match start position to the end position and output offset of its longest matching rule."""
        root = self._targets[0]
        starts = np.flatnonzero(
            (self._labels[root ^ np.arange(256)] == np.arange(256))[data]
        )
        text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
        matches = {}
        states = np.full(len(starts), root)
        depth = 0
        while len(starts):
            arcs = states ^ data[starts + depth]
            is_active = self._labels[arcs] == data[starts + depth]
            depth = depth + 1
            states = self._targets[arcs]
            is_match = is_active & self._final[arcs]
            rules = zip(
                (starts[is_match] + depth).tolist(),
                self._values[states[is_match]].tolist(),
            )
            matches.update(zip(starts[is_match].tolist(), rules))
            is_active &= starts + depth < text_ends
            starts = starts[is_active]
            text_ends = text_ends[is_active]
            states = states[is_active]
        return matches

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the rules to non-null texts from left to right, copying unmatched bytes unchanged."""
        data, offsets = get_string_buffers(texts)
        replacements, last_end = [], 0
        for start, (end, output_offset) in sorted(
            self._longest_rules(data, offsets).items()
        ):
            if start >= last_end:
                replacements.append((start, last_end := end, output_offset))
        starts, ends, output_offsets = np.array(replacements, np.int64).reshape(-1, 3).T
        terminators = np.flatnonzero(self._outputs == 0)
        output_lengths = (
            terminators[np.searchsorted(terminators, output_offsets)] - output_offsets
        )
        match_lengths = ends - starts
        insert_positions = np.repeat(
            starts - lengths_to_offsets(match_lengths)[:-1], output_lengths
        )
        data = np.insert(
            np.delete(data, concat_ranges(starts, match_lengths)),
            insert_positions,
            self._outputs[concat_ranges(output_offsets, output_lengths)],
        )
        shifts = lengths_to_offsets(output_lengths - match_lengths)[
            np.searchsorted(starts, offsets)
        ]
        return to_binary_array(data, offsets + shifts).cast(pa.string())
