"""Parse possibly malformed HTML into a well-formed tree of block elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html import unescape
from typing import NamedTuple

# Deeper trees have their middle levels flattened so that they can be traversed recursively.
MAX_DEPTH = 64
TEXT_LABEL = "#text"

# Tag categories from the HTML standard that are relevant to text block extraction.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html link meta param track".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_INVISIBLE_TAGS = (
    "script|style|title|textarea|noscript|template|svg|iframe|select|button"
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TOKEN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | svg\b[^<>]*/>
        | (?P<unseen>{_INVISIBLE_TAGS})(?=[\s/>]){_ATTRIBUTES}>? (?P<raw>.*?) (?:</(?P=unseen)\s*>|\Z)
        | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
        | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integers with thousands of digits, and they are not valid code points anyway.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{4000,};?")


class TextBlock(NamedTuple):
    """A whitespace-normalized text block and the number of its characters inside links."""

    text: str
    link_chars: int
    label = TEXT_LABEL


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its class, id and role, plus "hidden" if not displayed."""

    tag: str
    names: str = ""
    children: list["Element | Text"] = field(default_factory=list)
    # The original parent, if it was removed to limit the tree depth.
    outer: "Element | None" = field(default=None, repr=False)

    @cached_property
    def label(self) -> str:
        """The key used to match elements: the tag and its first stable name."""
        return _build_label(self.tag, self.names)

    @property
    def general_label(self) -> str:
        """The label with site-specific names and custom tags replaced by ``*``.

        Named elements remain distinct from unnamed ones, which are identified by position.
        """
        if self.tag not in _BLOCK_TAGS:
            return "*"
        return self.tag if self.label == self.tag else f"{self.tag}.*"

    def descendants(self) -> list["Element"]:
        """Return all descendant elements in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += [
                child for child in element.children if isinstance(child, Element)
            ]
        return elements[1:]


class Page(NamedTuple):
    """A parsed page. ``blocks`` holds all visible text blocks in document order."""

    root: Element
    blocks: list[str]
    title: str
    links: list[str]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    builder, position, title = _TreeBuilder(), 0, ""
    for token in _TOKEN.finditer(html):
        start, end = token.span()
        if start > position:
            builder.add_text(html[position:start])
        position = end
        invisible_tag, raw_text, closing, tag, attributes = token.groups()
        if tag:
            builder.add_tag(tag.lower(), bool(closing), attributes)
        elif invisible_tag and not title and invisible_tag.lower() == "title":
            title = " ".join(_decode_entities(raw_text).split())
    builder.add_text(html[position:])
    builder.end_block()
    root = builder.open[0][1]
    if builder.is_deep:
        _limit_depth(root)
    return Page(root, builder.blocks, title, builder.links)


def extract_labels(html: str) -> set[str]:
    """Return the labels of a page's block elements without the cost of a full parse."""
    start_tags = {
        (tag.lower(), attrs)
        for _, _, closing, tag, attrs in _TOKEN.findall(html)
        if tag and not closing
    }
    return {
        _build_label(tag, attributes and _extract_names(attributes))
        for tag, attributes in start_tags
        if tag not in _INLINE_TAGS and tag not in _NO_CONTENT_TAGS
    }


@lru_cache(maxsize=1024)
def _build_label(tag, names):
    stable_names = (name for name in names.split() if not re.search("[0-9]{3}", name))
    return f"{tag}.{next(stable_names, '')}".rstrip(".")


def _decode_entities(text):
    return unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text


def _parse_attributes(raw_attributes):
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }


def _extract_names(raw_attributes):
    attributes = _parse_attributes(raw_attributes)
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    names = [attributes.get(name, "") for name in ("class", "id", "role")]
    return " ".join([*names, "hidden" * is_hidden]).strip()


def _limit_depth(root):
    """Replace elements far from both the root and their deepest text with their children.

    These come from long chains of unclosed tags. Nesting above and below them is preserved, and
    the removed elements remain reachable through ``outer``.
    """
    heights, level = {}, [root]
    for element in reversed(root.descendants()):
        heights[element] = 1 + max(
            (heights.get(child, 0) for child in element.children), default=0
        )
    for _ in range(MAX_DEPTH // 2):
        level = [
            child for element in level for child in element.children if child in heights
        ]
    for parent in level:
        stack = [(child, None) for child in reversed(parent.children)]
        parent.children = []
        while stack:
            node, outer = stack.pop()
            if isinstance(node, Element):
                node.outer = outer
            elif outer:
                # A form nested in one that wraps the page would be treated as boilerplate.
                node = Element(
                    "div" if outer.tag == "form" else outer.tag, "", [node], outer
                )
            # Flatten a chain to its end so that pages of different depths still align.
            continues_chain = (
                outer and len(node.children) == 1 and node.children[0] in heights
            )
            if continues_chain or heights.get(node, 0) > MAX_DEPTH // 2:
                stack += [(child, node) for child in reversed(node.children)]
                node.children = []
            else:
                parent.children.append(node)


class _TreeBuilder:
    def __init__(self):
        self.open = [("", Element("page"))]
        self.open_tags = Counter()
        self.pieces, self.link_chars = [], 0
        self.link_depth, self.is_deep = 0, False
        self.blocks, self.links = [], []

    def add_text(self, raw_text):
        self.pieces.append(_decode_entities(raw_text))
        if self.link_depth:
            self.link_chars += len(self.pieces[-1].strip())

    def end_block(self):
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(text)
            self.open[-1][1].children.append(
                TextBlock(text, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars = [], 0

    def add_tag(self, tag, is_closing, attributes):
        if tag == "a":
            href = None if is_closing else _parse_attributes(attributes).get("href")
            self.link_depth = 0 if href is None else len(self.open)
            if href:
                self.links.append(_decode_entities(href))
        if tag in _INLINE_TAGS:
            return
        if self.pieces:
            self.end_block()
        if is_closing:
            while self.open_tags[tag] and self._close() != tag:
                pass
        elif tag not in _NO_CONTENT_TAGS:
            while self.open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
            element = Element(tag, attributes and _extract_names(attributes))
            self.open[-1][1].children.append(element)
            self.is_deep |= len(self.open) > MAX_DEPTH
            self.open.append((tag, element))
            self.open_tags[tag] += 1

    def _close(self):
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag
