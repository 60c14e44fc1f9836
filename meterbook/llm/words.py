"""Vectorised word splitting, rolling hashes and word span removal for batches of texts."""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
from xxhash import xxh64_intdigest

WHITESPACE = b" \t\n\x0b\x0c\r"

# Half-open [start, end) intervals of 0-based word offsets.
INTERVALS_SCHEMA = "array<struct<start: int, end: int>>"

_SPACE = ord(" ")
_LANE_BYTES = 8
_LANES_PER_WORD = 4
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def build_translation_table(
    separators: Iterable[int], *, fold_case: bool = False
) -> bytes:
    """Build a ``bytes.translate`` table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    separators = bytes(separators)
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


WHITESPACE_TRANSLATION_TABLE = build_translation_table(WHITESPACE)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(
    symbols: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window of ``width`` symbols, as a polynomial in ``base`` modulo 2**64.

    An odd base has a modular inverse, so all window hashes can be derived from a single prefix sum.
    """
    num_windows = max(len(symbols) - width + 1, 0)
    prefix_sums = np.cumulative_sum(
        symbols * np.cumprod(np.full(len(symbols), base, np.uint64)),
        include_initial=True,
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * np.cumprod(
        np.full(num_windows, pow(base, -1, 2**64), np.uint64)
    )


class WordIndex:
    """Index of word boundaries in a batch of texts. Words are numbered consecutively across the batch.

    Attributes:
        counts: The number of words in each text.
        firsts: The index of each text's first word.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        translation_table: bytes = WHITESPACE_TRANSLATION_TABLE,
    ) -> None:
        self._data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(
            translation_table
        )
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(self._data, np.uint8) != _SPACE)) + 1
        )
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each normalised word to 64 bits, eight bytes at a time. Different seeds give different collisions."""
        lanes = np.ndarray(
            len(self._data) - _LANE_BYTES + 1, "<u8", self._data, strides=(1,)
        )
        lengths = self._ends - self._starts
        hashes = splitmix64(lengths.astype(np.uint64) ^ np.uint64(seed))
        pending = np.arange(len(lengths))
        for offset in range(0, _LANE_BYTES * _LANES_PER_WORD, _LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self._starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE_BYTES]
        for word_index in pending:
            hashes[word_index] = xxh64_intdigest(
                self._data[self._starts[word_index] : self._ends[word_index]], seed
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that lies within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(end_text_indices == self.owners[: len(end_text_indices)])

    def phrase(self, start: int, width: int) -> bytes:
        """Return ``width`` consecutive normalised words from index ``start``, joined by single spaces."""
        return b" ".join(
            self._data[self._starts[start] : self._ends[start + width - 1]].split()
        )

    def without(
        self, text_index: int, text: bytes, intervals: Iterable[tuple[int, int]]
    ) -> bytes:
        """Remove sorted, disjoint word intervals from the text at ``text_index``, preserving all other bytes."""
        first_word = self.firsts[text_index]
        offset = self._text_starts[text_index]
        segments, position = [], 0
        for start, end in intervals:
            segments.append(text[position : self._starts[first_word + start] - offset])
            position = self._ends[first_word + end - 1] - offset
        return b"".join([*segments, text[position:]])


def merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
