"""Build a sequence packing plan from a histogram of piece lengths.

Pieces of equal length are interchangeable, so the plan is a list of patterns, each repeated as
often as the counts allow. Its size and cost depend on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A sequence layout as ``(length, copies)`` pairs, and the number of sequences that use it."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the pieces in a ``{length: count}`` histogram.

    In descending order of length, each piece is combined with up to three others that fill the
    sequence exactly, while any are available. The rest are packed with best-fit decreasing.
    """
    remaining_counts = Counter(histogram)
    index = _SumIndex(remaining_counts)
    exact_patterns = []
    for length in sorted(remaining_counts, reverse=True):
        while (
            remaining_counts[length]
            and (complement := index.complement(length, capacity)) is not None
        ):
            required_counts = Counter((length, *complement))
            num_sequences = min(
                remaining_counts[piece] // copies
                for piece, copies in required_counts.items()
            )
            remaining_counts.subtract(
                {
                    piece: copies * num_sequences
                    for piece, copies in required_counts.items()
                }
            )
            exact_patterns.append(
                PackingPattern(tuple(required_counts.items()), num_sequences)
            )
    return exact_patterns + _best_fit_decreasing(+remaining_counts, capacity)


class _SumIndex:
    """Lookup tables from a target sum to the one, two or three available lengths that add up to it.

    Entries are built lazily, and combinations are pruned as their lengths are exhausted. Balanced
    combinations are tried first, which saves short pieces for small gaps. A triple is stored as
    its longest length; the other two are looked up in the pair table.
    """

    def __init__(self, length_counts):
        self.singles = length_counts
        self.pairs = {}
        self.triples = {}

    def complement(self, length, capacity):
        """Return available lengths that sum to ``capacity - length``, or None if none are found."""
        gap = capacity - length
        if gap == 0:
            return ()
        if self._in_stock(length, gap):
            return (gap,)
        return self._pair(gap, length) or self._triple(gap, length)

    def _in_stock(self, *lengths):
        return all(self.singles[length] >= lengths.count(length) for length in lengths)

    def _pair(self, total, *reserved):
        if total not in self.pairs:
            self.pairs[total] = [n for n in range(1, total // 2 + 1) if self.singles[n]]
        shorter_lengths = self.pairs[total]
        for i in reversed(range(len(shorter_lengths))):
            pair = (total - shorter_lengths[i], shorter_lengths[i])
            if not (self.singles[pair[0]] and self.singles[pair[1]]):
                del shorter_lengths[i]
            elif self._in_stock(*reserved, *pair):
                return pair
        return None

    def _triple(self, total, *reserved):
        if total not in self.triples:
            self.triples[total] = range(-(-total // 3), total - 1)
        self.triples[total] = [n for n in self.triples[total] if self.singles[n]]
        for longest in self.triples[total]:
            if pair := self._pair(total - longest, *reserved, longest):
                return (longest, *pair)
        return None


def _best_fit_decreasing(length_counts, capacity):
    """Pack with best-fit decreasing, processing sequences with identical contents as a group."""
    # Sorted (free space, pieces, sequence count) tuples. There are always enough empty sequences.
    groups = [(capacity, (), length_counts.total())]
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            free_space, pieces, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            insort(
                groups,
                (free_space - copies * length, (*pieces, (length, copies)), num_filled),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, pieces, num_sequences - num_filled))
            remaining -= num_filled * copies
    return [
        PackingPattern(pieces, num_sequences)
        for _, pieces, num_sequences in groups
        if pieces
    ]
