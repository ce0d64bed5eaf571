"""Enhanced suffix array for finding maximal repeats in a batch of strings via LCP intervals.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tallyard.llm import arrays
from tallyard.llm.words import slices

# Sentinel for suffixes that are not all preceded by the same byte.
_LEFT_DIVERSE = -1


class EnhancedSuffixArray:
    """Sorted suffixes of ``strings``, where ``copies`` gives each string's count in the corpus.

    Suffix ``i`` runs from offset ``starts[i]`` in the concatenated strings to the end of string
    ``owner[i]``. ``lcp[i]`` is the length of its longest common prefix with the previous suffix,
    and ``left[i]`` is its preceding byte. Only suffixes that can start a maximal repeat of at least
    ``min_length`` bytes are stored.
    """

    def __init__(self, strings: Sequence[bytes], copies: np.ndarray, min_length: int):
        data = b"".join(strings)
        byte_values = np.frombuffer(data, np.uint8)
        self.min_length = min_length
        self.bounds = arrays.sizes_to_offsets(list(map(len, strings)))
        left_bytes = np.roll(byte_values, 1).astype(np.int16)
        left_bytes[self.bounds[:-1]] = _LEFT_DIVERSE

        starts = _find_candidate_starts(
            byte_values, left_bytes, self.bounds, min_length
        )
        string_ids = np.searchsorted(self.bounds, starts, "right") - 1
        suffixes = list(slices(data, starts, self.bounds[string_ids + 1]))
        order = np.array(
            sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64
        )
        # Two entries are enough to detect a repeat, however many duplicates a string has.
        order = np.repeat(order, np.minimum(copies[string_ids[order]], 2))
        self.starts = starts[order]
        self.owner = string_ids[order]
        self.left = left_bytes[starts[order]]
        adjacent_pairs = pairwise(suffixes[i] for i in order.tolist())
        self.lcp = [0, *(_common_prefix_length(a, b) for a, b in adjacent_pairs)]

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(length, first, stop)`` per repeat; suffixes ``first:stop`` are its occurrences.

        A single stack-based pass traverses the LCP interval tree bottom-up. Every interval is
        right-maximal. It is a maximal repeat if it is also left-maximal, meaning its suffixes are
        not all preceded by the same byte.
        """
        stack = [[0, 0, _LEFT_DIVERSE]]
        for i, (left_byte, next_lcp) in enumerate(
            zip(self.left.tolist(), [*self.lcp[1:], 0])
        ):
            first = i
            next_lcp = next_lcp if next_lcp >= self.min_length else 0
            while stack[-1][0] > next_lcp:
                length, first, interval_left_byte = stack.pop()
                left_byte = (
                    left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
                )
                if left_byte == _LEFT_DIVERSE:
                    yield length, first, i + 1
            if stack[-1][0] < next_lcp:
                stack.append([next_lcp, first, left_byte])
            elif stack[-1][2] != left_byte:
                stack[-1][2] = _LEFT_DIVERSE


def _find_candidate_starts(byte_values, left_bytes, bounds, min_length):
    """Bucket suffixes by prefix hash and drop buckets whose suffixes share one preceding byte.

    No interval in such a bucket is left-diverse. Hash collisions only add extra candidates.
    """
    starts = arrays.window_starts(bounds, min_length)
    prefix_hashes = arrays.rolling_hashes(byte_values, min_length)[starts]
    order = np.argsort(prefix_hashes)
    starts = starts[order]
    bucket_starts = arrays.run_starts(prefix_hashes[order])
    min_left = np.minimum.reduceat(left_bytes[starts], bucket_starts)
    is_left_diverse = (min_left == _LEFT_DIVERSE) | (
        min_left != np.maximum.reduceat(left_bytes[starts], bucket_starts)
    )
    return starts[
        np.repeat(is_left_diverse, np.diff(bucket_starts, append=len(starts)))
    ]


def _common_prefix_length(a, b):
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (difference.bit_length() + 7) // 8
