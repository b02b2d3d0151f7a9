"""Rolling hashes of word windows in normalized text, and a compact hash set for membership tests."""

from collections.abc import Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formbook.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_WORD_BYTES = {*(ascii_letters + digits).encode(), *range(128, 256)}
# Lowercases word bytes and maps every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
# A ``HashSet`` bitmap has between one and two times this many slots per member.
_SLOTS_PER_MEMBER = 16


class NormalizedTexts:
    """Non-null texts split into words: runs of ASCII letters, digits and non-ASCII bytes, with A-Z lowercased.

    Words are stored contiguously, each followed by a space. A window's hash is a polynomial hash of its bytes,
    computed from the difference of two prefix sums regardless of the window's length.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = get_string_buffers(texts)
        delimited = np.insert(data, offsets[1:], _SPACE)
        normalized = np.frombuffer(
            delimited.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != _SPACE
        after_word = np.roll(in_word, 1)
        word_ends = np.flatnonzero(after_word & ~in_word)
        self.first_words = np.searchsorted(word_ends, offsets + np.arange(len(offsets)))
        self._bytes = normalized[in_word | after_word]
        self._starts = np.append(0, np.flatnonzero(self._bytes == _SPACE) + 1)

        terms = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(self._bytes)))
        terms *= self._bytes
        self._sums = np.append(
            np.uint64(0), np.cumsum(terms, out=terms)[self._starts[1:] - 1]
        )
        self._scales = np.append(
            np.uint64(1),
            np.cumprod(_GOLDEN_RATIO_INVERSE ** np.diff(self._starts).view(np.uint64)),
        )

    def hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash the word windows ``[start, end)``. Word indices are global across all texts."""
        values = (self._sums[ends] - self._sums[starts]) * self._scales[starts]
        return (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each window ``[start, end)`` as space-separated words."""
        sizes = self._starts[ends] - self._starts[starts] - 1
        return to_binary_array(
            self._bytes[concat_ranges(self._starts[starts], sizes)],
            lengths_to_offsets(sizes),
        ).cast(pa.binary())

    def windows_in(
        self, hash_set: "HashSet", widths: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """For each width, yield the text index, start and end of all single-text windows whose hash is in the set."""
        for width in widths:
            starts = hash_set.find(self.hashes(slice(-width), slice(width, None)))
            text_indices = np.searchsorted(self.first_words, starts, side="right") - 1
            yield np.stack([text_indices, starts, starts + width])[
                :, starts + width <= self.first_words[text_indices + 1]
            ]


class HashSet(NamedTuple):
    """A set of 64-bit hashes using at most 12 bytes each. A bitmap prefilter quickly rejects most non-members."""

    members: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashSet":
        """Build a set from an array of hashes."""
        slot_bits = (_SLOTS_PER_MEMBER * (len(hashes) + 1)).bit_length()
        hash_set = cls(np.sort(hashes), np.zeros(1 << (slot_bits - 3), np.uint8))
        np.bitwise_or.at(hash_set.occupied, *hash_set.slots(hashes))
        return hash_set

    def slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask of each hash's bitmap slot, which is derived from its high bits."""
        slots = (hashes >> 64 - (8 * len(self.occupied) - 1).bit_length()).view(
            np.int64
        )
        return slots >> 3, np.uint8(1) << (slots.astype(np.uint8) & 7)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that are in the set."""
        byte_indices, bit_masks = self.slots(hashes)
        candidates = np.flatnonzero(self.occupied[byte_indices] & bit_masks)
        nearest = self.members.take(
            np.searchsorted(self.members, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]
