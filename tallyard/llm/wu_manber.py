"""Wu-Manber multi-pattern search over word sequences.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. Here each symbol is a word.
A cursor marks the end of a potential match. The block of words ending there is looked up in a shift
table to determine how far the cursor can advance. Patterns with that suffix are fetched and
compared with the text only when the shift is zero. Each batch is split into segments with one
cursor each, so the shifts can be vectorized with NumPy.

Benchmarks repeat their instructions across thousands of items. Identical windows are deduplicated
into one pattern with a posting list of items, so each occurrence is compared only once.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import eq
from typing import NamedTuple

import numpy as np

from tallyard.llm import arrays
from tallyard.llm.words import ALPHANUMERIC, TokenizedTexts

_MAX_BLOCK_WORDS = 3
_SEGMENT_WORDS = 128
# Shift table slots per stored block, chosen to keep hash collisions with text blocks rare.
_TABLE_SIZE_FACTOR = 16


class Matches(NamedTuple):
    """Start positions of ``length``-word matches in one text, and the distinct items matched."""

    text: int
    length: int
    starts: np.ndarray
    items: np.ndarray


class WindowMatcher:
    """Searches for the items' sliding windows of ``width`` words. A shorter item is one window."""

    def __init__(self, items: Sequence[bytes], width: int):
        self.items = TokenizedTexts(items, ALPHANUMERIC)
        word_counts = self.items.counts()
        window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = arrays.concat_ranges(self.items.bounds[:-1], window_counts)
        lengths = np.repeat(np.minimum(word_counts, width), window_counts)
        # The shortest pattern limits a table's maximum shift, so build one table per length.
        self.tables = [
            _PatternTable(self.items, starts[lengths == n], n)
            for n in set(lengths.tolist())
        ]

    def search(self, words: TokenizedTexts) -> Iterator[Matches]:
        """Yield all window matches, grouped by text and window length."""
        hasher = _BlockHasher(words)
        for table in self.tables:
            positions, pattern_ids = table.candidates(hasher, words.bounds)
            is_match = _phrases_equal(
                words, positions, self.items, table.starts[pattern_ids], table.length
            )
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
            text_ids = np.searchsorted(words.bounds, positions, "right") - 1
            for lo, hi in pairwise([*arrays.run_starts(text_ids), len(positions)]):
                text_id = int(text_ids[lo])
                starts = positions[lo:hi] - words.bounds[text_id]
                yield Matches(
                    text_id, table.length, starts, table.items_with(pattern_ids[lo:hi])
                )


def _phrases_equal(left, left_starts, right, right_starts, length):
    left_phrases = left.phrases(left_starts, left_starts + length)
    return np.fromiter(
        map(eq, left_phrases, right.phrases(right_starts, right_starts + length)), bool
    )


class _BlockHasher:
    """Hashes blocks of words on demand, using each word's length and first eight bytes."""

    def __init__(self, words):
        self.offsets = words.offsets
        self.eights = np.ndarray(
            len(words.data) + 1, "<u8", words.data + bytes(8), strides=1
        )

    def __call__(self, last_indices, size):
        hashes = np.zeros(len(last_indices), np.uint64)
        for lag in range(size):
            start = self.offsets[last_indices - lag]
            length = (self.offsets[last_indices - lag + 1] - start).astype(np.uint64)
            prefix = self.eights[start] << 64 - 8 * np.minimum(length, 8)
            hashes = arrays.mix_hash64(hashes + prefix + length)
        return hashes


class _PatternTable:
    """Shift table and suffix buckets for patterns of a single length.

    Pattern ``p`` starts at word ``starts[p]`` of the items. Its posting list of item IDs is
    ``holders[bounds[p]:bounds[p + 1]]``.
    """

    def __init__(self, items, starts, length):
        hasher = _BlockHasher(items)
        self.length = length
        self.block = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        keys = self._keys(hasher, starts)
        hashes = arrays.rolling_hashes(arrays.mix_hash64(items.ids()), length)[starts]
        order = np.lexsort((hashes, keys))
        keys = keys[order]
        hashes = hashes[order]
        starts = starts[order]
        duplicates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        duplicates = duplicates[
            _phrases_equal(
                items, starts[duplicates], items, starts[duplicates - 1], length
            )
        ]
        self.bounds = np.delete(np.arange(len(starts) + 1, dtype=np.int32), duplicates)
        self.holders = (np.searchsorted(items.bounds, starts, "right") - 1).astype(
            np.int32
        )
        self.keys, self.starts = keys[self.bounds[:-1]], starts[self.bounds[:-1]]

        max_shift = length - self.block + 1
        num_slots = _TABLE_SIZE_FACTOR * min(len(items), len(self.starts) * max_shift)
        self.shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[
                hasher(self.starts + length - 1 - shift, self.block) % num_slots
            ] = shift

    def _keys(self, hasher, starts):
        """Pack the suffix hash (bucket) and prefix hash (order within it) into 64-bit keys."""
        prefix_length = self.length - self.block
        suffix_hash = hasher(starts + self.length - 1, self.block)
        return (
            suffix_hash << 32 | hasher(starts + prefix_length - 1, prefix_length) >> 32
        )

    def items_with(self, pattern_ids):
        """Return the distinct IDs of items that contain any of the given patterns."""
        pattern_ids = np.unique(pattern_ids)
        starts = self.bounds[pattern_ids]
        ends = self.bounds[pattern_ids + 1]
        return np.unique(self.holders[arrays.concat_ranges(starts, ends - starts)])

    def candidates(self, hasher, bounds):
        """Return text positions and the IDs of patterns with the same key, sorted by position."""
        cursors = np.arange(self.length - 1, bounds[-1], _SEGMENT_WORDS)
        ends = np.minimum(cursors + _SEGMENT_WORDS, bounds[-1])
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[hasher(cursors, self.block) % len(self.shifts)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]

        positions = np.sort(np.concatenate(candidate_ends)) - self.length + 1
        positions = positions[
            positions + self.length
            <= bounds[np.searchsorted(bounds, positions, "right")]
        ]
        keys = self._keys(hasher, positions)
        first_ids = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - first_ids
        return np.repeat(positions, counts), arrays.concat_ranges(first_ids, counts)
