"""Extracting a page's article text using the wrapper induced for its site.

The wrapper aggregates statistics over all the site's pages, showing which slots hold template text
or links and which hold most of the page-specific text. Tag and class names that indicate menus,
adverts or comments are also used to detect boilerplate.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from tallyard.llm.markup import TEXT_LABEL, Element
from tallyard.llm.wrappers import Part, expression_of

# Template text must be identical on at least this number, and this fraction, of a site's pages.
_MIN_TEMPLATE_PAGES = 2
_MIN_TEMPLATE_RATIO = 0.6
# Weights for locating the main content, relative to ordinary page-specific text.
_TEMPLATE_WEIGHT = 0.02
_RECORD_WEIGHT = 0.25
_HEADLINE_WEIGHT = 3

_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre", "blockquote"}
_CONTAINER_TAGS = ("div", "")
_BOILERPLATE_TAGS = frozenset(("aside", "dialog", "footer", "header", "menu", "nav"))
# Keywords in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer header hidden masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAME = re.compile("article|entry|post|story", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")


class _Block(NamedTuple):
    text: str
    link_chars: int
    part: Part
    # Ancestor elements, outermost first, each paired with the wrapper part it matched.
    path: tuple[tuple[Element, Part], ...]

    @property
    def tag(self):
        return self.path[-1][0].tag if self.path else ""

    @property
    def is_mostly_link(self):
        return 2 * self.link_chars > len(self.text)

    def is_inside(self, *tags):
        return any(element.tag in tags for element, _ in self.path)


def extract_article_text(root: Element, wrapper: Part | None = None) -> str:
    """Return the article's text blocks joined by newlines.

    Elements that the wrapper does not cover are evaluated using this page alone.
    """
    blocks = list(_match_blocks(root, wrapper or expression_of(root), ()))
    site_pages = max((block.part.slot.pages for block in blocks), default=0)
    min_pages = max(_MIN_TEMPLATE_PAGES, _MIN_TEMPLATE_RATIO * site_pages)
    template = {
        b.part
        for b in blocks
        if b.part.slot.digest is not None and b.part.slot.pages >= min_pages
    }

    blocks = _remove_boilerplate(
        blocks, _ignore_template_if_duplicates(template, blocks)
    )
    blocks = [block for block in blocks if not _is_link_block(block)]
    template = _ignore_template_if_duplicates(template, blocks)
    article = _remove_template_text(
        _trim_edge_blocks(_narrow_to_main_content(blocks, template), template), template
    )
    selected_ids = set(map(id, article))
    if selected_ids and not any(block.tag == "h1" for block in article):
        preceding = blocks[
            : next(i for i, block in enumerate(blocks) if id(block) in selected_ids)
        ]
        selected_ids.update(
            [id(b) for b in preceding if b.tag == "h1" and b.part not in template][-1:]
        )
    return "\n".join(block.text for block in blocks if id(block) in selected_ids)


def _ignore_template_if_duplicates(template, blocks):
    """Return an empty template if all pages are duplicates, as they add no evidence for one."""
    return (
        template
        if any(block.part.slot.page_digest is None for block in blocks)
        else set()
    )


def _match_blocks(element, part, path) -> Iterator[_Block]:
    child_parts = part.match(element) or expression_of(element).match(element)
    marker_cache = {None: {}}
    for child, child_part in zip(element.children, child_parts):
        if child.label == TEXT_LABEL:
            yield _Block(*child, child_part, path)
        else:
            markers = (
                (outer, part) for outer in _get_marker_tags(child.outer, marker_cache)
            )
            yield from _match_blocks(
                child, child_part, (*path, *markers, (child, child_part))
            )


def _get_marker_tags(element, cache):
    """Return the boilerplate and article markers among ``element`` and its ``outer`` ancestors.

    Equivalent markers, such as unclosed comment containers, are deduplicated to the innermost.
    """
    uncached = []
    while element not in cache:
        uncached.append(element)
        element = element.outer
    markers = cache[element]
    for inner in reversed(uncached):
        keywords = _get_boilerplate_keywords(inner)
        if keywords or inner.tag in ("article", "main"):
            markers = markers | {
                (inner.tag, keywords, bool(_ARTICLE_NAME.search(inner.names))): inner
            }
        cache[inner] = markers
    return markers.values()


def _get_boilerplate_keywords(element):
    words = _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", element.names))
    keywords = _BOILERPLATE_NAMES.intersection(map(str.lower, words))
    return (
        keywords | {element.tag}
        if element.tag in (*_BOILERPLATE_TAGS, "form")
        else keywords
    )


def _remove_boilerplate(blocks, template):
    elements = {element for block in blocks for element, _ in block.path}
    candidates = (
        e for e in elements if e.names or e.tag == "form" or e.tag in _BOILERPLATE_TAGS
    )
    boilerplate = {
        element: keywords
        for element in candidates
        if (keywords := _get_boilerplate_keywords(element))
    }

    def marks_as_boilerplate(element, block):
        if boilerplate[element] != {"header"} or block.tag not in _HEADING_TAGS:
            return True
        return not (
            block.is_inside("article", "main") or _ARTICLE_NAME.search(element.names)
        )

    ancestor_chains = [
        tuple(e for e, _ in b.path if e in boilerplate and marks_as_boilerplate(e, b))
        for b in blocks
    ]
    blocks_by_chain = defaultdict(list)
    for block, chain in zip(blocks, ancestor_chains):
        blocks_by_chain[chain].append(block)
    article_chain = _find_article_ancestors(blocks_by_chain, template)
    return [
        block
        for block, chain in zip(blocks, ancestor_chains)
        if chain == article_chain[: len(chain)]
    ]


def _find_article_ancestors(blocks_by_chain, template):
    """Return the chain of elements, if any, that look like boilerplate but contain the article.

    A form may wrap a whole page, and classes such as "sidebar-left" or "comments-open" describe a
    layout. Such an element has its own headline and more body text than all non-boilerplate blocks.
    """

    def get_content_blocks(chain):
        return [
            block
            for block in blocks_by_chain.get(chain, ())
            if block.part not in template
        ]

    def has_tag(chain, *tags):
        return any(block.tag in tags for block in get_content_blocks(chain))

    def count_body_chars(chain):
        body = (
            b
            for b in get_content_blocks(chain)
            if b.tag not in _HEADING_TAGS and not b.is_mostly_link
        )
        return sum(len(block.text) for block in body)

    def has_headline(chain):
        is_container = chain[-1].tag == "form" or chain in parent_chains
        has_title = any(block.tag in ("h1", "h2") for block in blocks_by_chain[chain])
        return has_tag(chain, "h1") or (
            is_container and has_title and not has_tag((), "h1", "h2")
        )

    parent_chains = {
        chain[:depth] for chain in blocks_by_chain for depth in range(len(chain))
    }
    ambiguous = (
        c
        for c in blocks_by_chain
        if c and not any(e.tag in _BOILERPLATE_TAGS for e in c)
    )
    candidates = [
        chain
        for chain in ambiguous
        if has_headline(chain) and count_body_chars(chain) > count_body_chars(())
    ]
    return max(
        candidates,
        key=lambda chain: (has_tag(chain, "h1"), count_body_chars(chain)),
        default=(),
    )


def _is_link_block(block):
    slot = block.part.slot
    is_link_dense = block.is_mostly_link and 2 * slot.link_chars > slot.chars
    return is_link_dense and not (
        block.tag in _HEADING_TAGS and block.is_inside("article")
    )


@lru_cache
def _is_record(part):
    """Return whether a part is a repeated multi-field record, such as a comment or teaser."""
    field_tags = {
        label.partition(".")[0] for child in part.parts for label in child.labels
    }
    has_multiple_fields = sum(len(child.members) for child in part.parts) > 1
    is_container = (
        part.label.partition(".")[0] in ("div", "article") or "div" in field_tags
    )
    return (
        part.recurs
        and has_multiple_fields
        and is_container
        and not field_tags & {"h1", "h2", "h3"}
    )


def _in_record(block):
    return any(part.recurs and _is_record(part) for _, part in block.path)


def _narrow_to_main_content(blocks, template):
    """Descend into the part with most of the site's body text, stopping at its paragraphs."""
    block_counts = Counter(block.part for block in blocks)
    weights = {}
    for part, block in {block.part: block for block in blocks}.items():
        weight = (
            (part.slot.chars - part.slot.link_chars)
            / part.slot.pages
            / block_counts[part]
        )
        weight *= _TEMPLATE_WEIGHT if part in template else 1
        weights[part] = weight * (_RECORD_WEIGHT if _in_record(block) else 1)

    def score(group):
        has_headline = any(b.tag == "h1" and b.part not in template for b in group)
        return sum(weights[b.part] for b in group) * (
            _HEADLINE_WEIGHT if has_headline else 1
        )

    for tag in ("main", "article"):
        candidates = [block for block in blocks if block.is_inside(tag)]
        if any(block.tag == "h1" for block in candidates) or 4 * score(
            candidates
        ) > score(blocks):
            blocks = candidates
    depth = 0
    while blocks:
        branches = defaultdict(list)
        for block in blocks:
            is_paragraph = (
                len(block.path) <= depth or block.path[depth][0].tag in _PARAGRAPH_TAGS
            )
            branches[None if is_paragraph else block.path[depth][1]].append(block)
        paragraphs = [
            block for block in branches.pop(None, []) if block.part not in template
        ]
        best_branch = max(branches.values(), key=score, default=[])
        total_score = sum(map(score, [paragraphs, *branches.values()]))
        if (paragraphs and depth) or 2 * score(best_branch) <= total_score:
            break
        blocks = best_branch
        if blocks[0].path[depth][0].tag == "article":
            break
        depth += 1
    return blocks


def _trim_edge_blocks(blocks, template):
    """Trim unmarked boilerplate from both ends: records such as comments, links and containers.

    Containers are kept inside an ``<article>`` and on pages that have no paragraph tags.
    """
    body_indices = [
        i
        for i, block in enumerate(blocks)
        if (
            block.is_inside("article")
            or not (block.tag in _CONTAINER_TAGS or block.is_mostly_link)
        )
        and block.part not in template
        and not _in_record(block)
    ]
    body_chars = sum(
        len(blocks[i].text) for i in body_indices if blocks[i].tag not in _HEADING_TAGS
    )
    container_chars = sum(
        len(b.text) for b in blocks if b.tag in _CONTAINER_TAGS and not _in_record(b)
    )
    if not body_chars or (
        container_chars > body_chars and not blocks[0].is_inside("article")
    ):
        return blocks
    return [
        b
        for i, b in enumerate(blocks[: body_indices[-1] + 1])
        if i >= body_indices[0] or b.tag in _HEADING_TAGS
    ]


def _remove_template_text(blocks, template):
    """Drop template text, except for the headline and headings that precede page-specific text."""
    content_mask = [block.part not in template for block in blocks]
    if not any(content_mask):
        # All of the site's pages are duplicates of one article.
        return blocks
    return [
        block
        for block, is_content, next_is_content in zip(
            blocks, content_mask, [*content_mask[1:], False]
        )
        if is_content
        or block.tag == "h1"
        or (block.tag in _HEADING_TAGS and next_is_content)
    ]
