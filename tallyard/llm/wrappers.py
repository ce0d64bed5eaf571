"""Wrapper induction: infer a site's page template as a union-free regular expression.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner", 2001. Each page starts as an expression that
matches only its own structure. Aligning two expressions produces one that matches both:

- differing text becomes a variable slot, while identical text is part of the template;
- a tag with differing occurrence counts turns its span into a repeated group;
- any other tag present on only one side becomes optional.
"""

import json
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, pairwise
from operator import add

from tallyard.llm.markup import TEXT_LABEL, Element, TextBlock

GROUP = "+"

# Unnamed layout tags are matched by position, unless more than _MAX_POSITIONS siblings share a tag.
_LAYOUT_TAGS = ("div", "section", "table", "td", "tr")
_MAX_POSITIONS = 6


@dataclass(frozen=True)
class SlotStats:
    """Statistics for one text slot, aggregated across pages.

    ``digest`` is None if any two texts in the slot differ. Inside a repeated group a page has
    multiple texts, so ``page_digest`` sums their digests, and is None if any two pages differ.
    """

    pages: int
    chars: int
    link_chars: int
    digest: int | None
    page_digest: int | None


@dataclass(frozen=True, eq=False)
class Part:
    """An expression node: a tag or repeated ``GROUP`` with child ``parts``, or a text ``slot``."""

    label: str
    parts: tuple["Part", ...] = ()
    slot: SlotStats | None = None
    optional: bool = False
    # Whether this group member has occurred more than once within a single match of the group.
    recurs: bool = False

    def __str__(self) -> str:
        inner = " ".join(map(str, self.parts))
        if self.label == GROUP:
            return f"({inner}){'*' if self.optional else '+'}"
        return (
            TEXT_LABEL if self.slot else f"{self.label}[{inner}]"
        ) + "?" * self.optional

    @cached_property
    def size(self) -> int:
        return 1 + sum(part.size for part in self.parts)

    @property
    def members(self) -> tuple["Part", ...]:
        return self.parts if self.label == GROUP else (self,)

    @cached_property
    def labels(self) -> frozenset[str]:
        return frozenset(member.label for member in self.members)

    @cached_property
    def vocabulary(self) -> frozenset[str]:
        """All labels in this subtree."""
        parts = [self]
        for part in parts:
            parts += part.parts
        return frozenset(part.label for part in parts)

    def match(self, element: Element) -> list["Part"] | None:
        """Return the matching part for each child of ``element``, or None if the match fails."""
        symbols, pattern, member_maps = self._compiled
        labels = [child.label for child in element.children]
        regex_match = pattern.fullmatch(
            "".join(symbols.get(label, "!") for label in labels)
        )
        return regex_match and [
            member_map[label]
            for group_index, member_map in enumerate(member_maps, 1)
            for label in labels[slice(*regex_match.span(group_index))]
        ]

    @cached_property
    def _compiled(self):
        """Compile the direct children to a regex, encoding each label as a single character."""
        member_maps = [
            {member.label: member for member in part.members} for part in self.parts
        ]
        symbols = {
            label: chr(0x10000 + i) for i, label in enumerate(set().union(*member_maps))
        }
        terms = []
        for part, member_map in zip(self.parts, member_maps):
            quantifier = f"{int(not part.optional)},{'' if part.label == GROUP else 1}"
            terms.append(f"([{''.join(map(symbols.get, member_map))}]{{{quantifier}}})")
        return symbols, re.compile("".join(terms)), member_maps

    def to_json(self) -> str:
        return json.dumps(self._plain(), separators=(",", ":"))

    def _plain(self):
        slot = self.slot and list(vars(self.slot).values())
        parts = [part._plain() for part in self.parts]
        return [self.label, parts, slot, self.optional, self.recurs]


def from_json(serialized: str) -> Part:
    """Deserialize the output of ``Part.to_json``."""

    def build(label, parts, slot, *flags):
        return Part(
            label,
            tuple(build(*part) for part in parts),
            slot and SlotStats(*slot),
            *flags,
        )

    return build(*json.loads(serialized))


def expression_of(node: Element | TextBlock) -> Part:
    """Build the expression for a single page, collapsing obvious lists into repeated groups."""
    if node.label == TEXT_LABEL:
        digest = zlib.crc32(node.text.encode())
        return Part(
            TEXT_LABEL,
            slot=SlotStats(1, len(node.text), node.link_chars, digest, digest),
        )
    parts = tuple(map(expression_of, node.children))
    if len(parts) > 1:
        counts = Counter(part.label for part in parts)
        limits = {
            label: _MAX_POSITIONS if label in _LAYOUT_TAGS else 1 for label in counts
        }
        parts = _fold_repeats(
            parts, {label for label in counts if counts[label] > limits[label]}
        )
    return Part(node.label, parts)


def generalise(
    ours: Part, theirs: Part, pages: Callable[[int, int], int] = add
) -> Part:
    """Merge two expressions with the same label into one that matches anything either matches.

    ``pages`` combines their page counts: ``add``, or ``max`` if they describe the same pages.
    """
    slot, parts = None, ()
    if ours.slot:
        slot = _merge_slots(ours.slot, theirs.slot, pages)
    elif ours.label == GROUP:
        parts = _merge_repetitions([ours.parts, theirs.parts], pages)
    else:
        parts = _align(ours.parts, theirs.parts, pages)
    return Part(
        ours.label,
        parts,
        slot,
        ours.optional or theirs.optional,
        ours.recurs or theirs.recurs,
    )


def _merge_slots(a, b, pages):
    digest = a.digest if a.digest == b.digest else None
    page_digest = a.page_digest if a.page_digest == b.page_digest else None
    if pages is max and None not in (a.page_digest, b.page_digest):
        page_digest = a.page_digest + b.page_digest
    chars = a.chars + b.chars
    link_chars = a.link_chars + b.link_chars
    return SlotStats(pages(a.pages, b.pages), chars, link_chars, digest, page_digest)


def _align(ours, theirs, pages):
    if [(p.label, p.labels) for p in ours] == [(p.label, p.labels) for p in theirs]:
        return tuple(generalise(a, b, pages) for a, b in zip(ours, theirs))

    our_counts, their_counts = (
        Counter(part.label for part in parts) for parts in (ours, theirs)
    )
    repeated_labels = {
        label
        for label, n in (our_counts | their_counts).items()
        if n > 1 and our_counts[label] != their_counts[label]
    }
    while True:
        ours, theirs = _fold_repeats(ours, repeated_labels), _fold_repeats(
            theirs, repeated_labels
        )
        # A label that is grouped on one side must also be grouped on the other.
        grouped_labels = set().union(
            *(part.labels for part in ours + theirs if part.label == GROUP)
        )
        if grouped_labels <= repeated_labels:
            break
        repeated_labels |= grouped_labels

    our_positions = _positions_by_label(ours)
    their_positions = _positions_by_label(theirs)
    merged, i, j = [], 0, 0
    while i < len(ours) and j < len(theirs):
        if ours[i].labels & theirs[j].labels:
            merged.append(generalise(ours[i], theirs[j], pages))
            i, j = i + 1, j + 1
        elif _distance_to_match(ours[i], their_positions, j) < _distance_to_match(
            theirs[j], our_positions, i
        ):
            merged.append(_make_optional(theirs[j]))
            j += 1
        else:
            merged.append(_make_optional(ours[i]))
            i += 1
    merged += map(_make_optional, ours[i:] + theirs[j:])
    # A label at multiple positions is ambiguous if one of them is optional, so group it too.
    counts = Counter(part.label for part in merged if part.label != GROUP)
    return _fold_repeats(
        merged,
        repeated_labels
        | {p.label for p in merged if p.optional and counts[p.label] > 1},
    )


def _positions_by_label(parts):
    positions = defaultdict(list)
    for position, part in enumerate(parts):
        for label in part.labels:
            positions[label].append(position)
    return positions


def _distance_to_match(part, positions, start):
    """Return the distance from ``start`` to the next match for ``part``, or infinity if none."""
    candidates = (
        indices
        for indices in map(positions.get, part.labels)
        if indices and indices[-1] >= start
    )
    return min(
        (indices[bisect_left(indices, start)] - start for indices in candidates),
        default=float("inf"),
    )


def _make_optional(part):
    return part if part.optional else replace(part, optional=True)


def _fold_repeats(parts, repeated_labels):
    """Collapse the span from the first to the last occurrence of a repeated label into a group."""
    last_index = {
        label: i
        for i, part in enumerate(parts)
        for label in part.labels & repeated_labels
    }
    in_group, span_end = [], -1
    for i, part in enumerate(parts):
        span_end = max(
            [span_end, *(last_index[label] for label in part.labels & repeated_labels)]
        )
        in_group.append(i <= span_end)
    folded = []
    for is_repeated, pairs in groupby(zip(in_group, parts), lambda pair: pair[0]):
        span = [part for _, part in pairs]
        folded += [_build_repeat_group(span)] if is_repeated else span
    return tuple(folded)


def _build_repeat_group(span):
    """Split a span wherever its label order restarts and merge the repetitions into one group."""
    if len(span) == 1 and span[0].label == GROUP:
        return span[0]
    members = [member for part in span for member in part.members]
    counts = Counter(member.label for member in members)
    rank = {label: i for i, label in enumerate(counts)}
    repetitions = [[members[0]]]
    for previous, member in pairwise(members):
        if rank[member.label] <= rank[previous.label]:
            repetitions.append([])
        repetitions[-1].append(member)
    body = _merge_repetitions(repetitions, max)
    if len(body) > 1 and any(part.label == GROUP for part in span):
        body = map(_make_optional, body)
    body = tuple(replace(m, recurs=True) if counts[m.label] > 1 else m for m in body)
    return Part(GROUP, body, optional=all(part.optional for part in span))


def _merge_repetitions(repetitions, pages):
    """Merge repetitions into one member per label.

    A member is optional unless it appears in every repetition and the label order is consistent.
    """
    parts_by_label = defaultdict(list)
    for rep in repetitions:
        for part in rep:
            parts_by_label[part.label].append(part)
    rank = {label: i for i, label in enumerate(parts_by_label)}
    is_ordered = all(
        rank[a.label] < rank[b.label] for rep in repetitions for a, b in pairwise(rep)
    )
    members = (
        (_generalise_all(parts, pages), len(parts)) for parts in parts_by_label.values()
    )
    return tuple(
        m if is_ordered and count == len(repetitions) else _make_optional(m)
        for m, count in members
    )


def _generalise_all(parts, pages):
    """Merge parts by tree reduction, since a sequential accumulator would grow with every part."""
    if len(parts) == 1:
        return parts[0]
    mid = len(parts) // 2
    left = _generalise_all(parts[:mid], pages)
    right = _generalise_all(parts[mid:], pages)
    return generalise(left, right, pages)
