"""Leaf block features for the extraction model, based on ancestors, text statistics and position on the page.

Apart from a few section headings, the features are vocabulary-independent, so a model generalises to other languages.
"""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

from upswell.llm.html_blocks import TextBlock, Element

# Tags and class/id/role keywords that identify each type of page section.
SECTION_TAGS = {
    "menu": ("nav", "menu"),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "notice": ("dialog",),
    "form": ("form", "button"),
    "content": ("article", "main"),
}
SECTION_KEYWORDS = {
    "menu": "nav navbar navigation menu topnav breadcrumb breadcrumbs crumbs pagination pager toolbar skip".split(),
    "header": "header masthead banner topbar logo".split(),
    "footer": "footer foot copyright legal contentinfo colophon".split(),
    "sidebar": "sidebar side aside widget rail complementary related recommended popular trending teaser".split(),
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer paywall".split(),
    "advert": "ad ads advert adverts advertisement advertising adsense adslot sponsor sponsored promo".split(),
    "form": "form newsletter subscribe signup login search".split(),
    "comment": "comment comments commentlist reply replies respond responses discussion".split(),
    "social": "share sharing social tags byline meta".split(),
    "content": "article content main post entry story prose".split(),
}
NUM_EDGE_TYPES = 3

_SECTION_BY_TAG = {
    tag: section for section, tags in SECTION_TAGS.items() for tag in tags
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords
}
_TRACKED_TAGS = frozenset(
    [*_SECTION_BY_TAG, "blockquote", "figure", "ol", "section", "table", "ul"]
)
# Qualifiers such as "has-sidebar" and "category-social" do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
# Headings that identify a section as reliably as a class name.
_SECTION_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?P<comments>comments?|replies|kommentare|commentaires|comentarios)|(?P<ad>advertisement))[\d\W]*",
    re.IGNORECASE,
)
_LENGTH_BINS = (12, 30, 60, 120, 250, 500)
_LINK_DENSITY_BINS = (0.01, 0.4, 0.8)
_TITLE_BONUS = 3
_MIN_ARTICLE_CHARS = 200
_SENTENCE_TERMINATORS = '.!?"”…。！？'


class _Context(NamedTuple):
    """Tags, section labels and boilerplate flag (``furniture``) that an element inherits from its ancestors."""

    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    nearest: str = ""
    furniture: bool = False


def extract_page_features(
    blocks: list[TextBlock], elements: list[Element]
) -> tuple[list[list[str]], list[int]]:
    """Return each block's feature names and its tree distance (0, 1 or 2) from the previous block."""
    block_counts = _sum_subtrees(((block.element, 1) for block in blocks), elements)
    containers = {
        block: _find_container(block.element.box, block_counts) for block in blocks
    }
    contexts = _build_contexts(
        elements,
        _find_page_wrappers(blocks, elements, block_counts),
        _infer_heading_labels(containers),
    )
    candidate_blocks = [
        block for block in blocks if not contexts[block.element].furniture
    ]
    density = _compute_text_density(
        {block: containers[block] for block in candidate_blocks}
    )
    title = max(
        filter(_is_headline, candidate_blocks),
        key=lambda block: density[containers[block]],
        default=None,
    )
    if title:
        density[containers[title]] *= _TITLE_BONUS
    densest_subtree = _inside(max(density, key=density.get, default=None), elements)
    title_subtree = _inside(containers.get(title), elements)
    max_markup_level = max(
        (
            _get_content_markup_level(contexts[block.element])
            for block in candidate_blocks
        ),
        default=0,
    )

    features = []
    position = "before_title" if title else "no_title"
    for block in blocks:
        context, box = contexts[block.element], block.element.box
        position = (
            "title"
            if block is title
            else "after_title" if position == "title" else position
        )
        # Cross features with the zone to learn separate weights for text inside a marked-up article, outside one,
        # in boilerplate, and on pages without content markup.
        zone = (
            "furniture"
            if context.furniture
            else f"marked{_get_content_markup_level(context)}of{max_markup_level}"
        )
        base_features = (
            "",
            position,
            f"tag={box.tag}",
            f"length={bisect(_LENGTH_BINS, len(block.text))}",
            f"links={bisect(_LINK_DENSITY_BINS, block.link_share)}",
            f"sentence={block.text[-1] in _SENTENCE_TERMINATORS}",
            f"prose={_count_non_link_chars(block) > _LENGTH_BINS[2]},densest={block.element in densest_subtree}",
            f"copyright={'©' in block.text}",
            f"densest={block.element in densest_subtree},near_title={block.element in title_subtree},{position}",
        )
        features.append(
            [
                f"nearest={context.nearest}",
                *(f"under={tag}" for tag in context.tags),
                *(f"part={section}" for section in context.parts),
                *(f"{zone}:{feature}" for feature in base_features),
            ]
        )
    ordered_containers = list(containers.values())
    return features, [
        _get_tree_distance(*pair)
        for pair in zip(ordered_containers[:1] + ordered_containers, ordered_containers)
    ]


@lru_cache(maxsize=4096)
def _inherit_context(outer: _Context, tag: str, names: str) -> _Context:
    keywords = re.findall("[a-z]+", _QUALIFIER_PATTERN.sub("", names))
    sections = {_SECTION_BY_TAG.get(tag), *map(_SECTION_BY_KEYWORD.get, keywords)} - {
        None
    }
    if "header" in sections and (
        outer.tags & {"article", "main"} or "content" in sections
    ):
        sections = sections - {"header"} | {"headline"}
    boilerplate_sections = sorted(sections - {"content", "headline"})
    nearest_section = (
        boilerplate_sections[0]
        if boilerplate_sections
        else max(sections, default=outer.nearest)
    )
    tags = outer.tags | (_TRACKED_TAGS & {tag})
    return _Context(
        tags,
        outer.parts | sections,
        nearest_section,
        outer.furniture or bool(boilerplate_sections),
    )


def _sum_subtrees(
    values: Iterable[tuple[Element, float]], elements: list[Element]
) -> dict[Element, float]:
    """Sum the values over each element and its descendants."""
    totals = dict.fromkeys(elements, 0)
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _find_page_wrappers(
    blocks: list[TextBlock], elements: list[Element], block_counts: dict[Element, float]
) -> set[Element]:
    """Find elements that wrap a headline and most of the page. These are not boilerplate, regardless of their names."""
    headline_counts = _sum_subtrees(
        ((block.element, 1) for block in blocks if _is_headline(block)), elements
    )
    char_counts = _sum_subtrees(
        ((block.element, _count_non_link_chars(block)) for block in blocks), elements
    )
    char_threshold = max(char_counts[elements[0]] / 2, _MIN_ARTICLE_CHARS)
    candidates = (
        element
        for element in elements
        if headline_counts[element] and element.tag != "header"
    )
    return {
        element
        for element in candidates
        if char_counts[element] > char_threshold or block_counts[element] == len(blocks)
    }


def _infer_heading_labels(containers: dict[TextBlock, Element]) -> dict[Element, str]:
    """Infer section labels for containers that start with a heading such as "3 comments"."""
    first_blocks = {
        container: block for block, container in reversed(containers.items())
    }
    matches = {
        container: _SECTION_HEADING_PATTERN.fullmatch(block.text)
        for container, block in first_blocks.items()
    }
    return {container: match.lastgroup for container, match in matches.items() if match}


def _build_contexts(
    elements: list[Element], wrappers: set[Element], heading_labels: dict[Element, str]
) -> dict[Element, _Context]:
    contexts = {elements[0]: _Context()}
    for element in elements[1:]:
        parent_context = contexts[element.parent]
        names = f"{element.names} {heading_labels.get(element, '')}"
        context = (
            parent_context
            if element.tag in ("html", "body")
            else _inherit_context(parent_context, element.tag, names)
        )
        if context.furniture and element in wrappers:
            context = (
                _inherit_context(parent_context, element.tag, "")
                if element.tag in SECTION_TAGS["content"]
                else parent_context
            )
        contexts[element] = context
    return contexts


def _get_content_markup_level(context: _Context) -> int:
    """Return 2 inside an ``<article>``, 1 inside any other content section, and 0 otherwise."""
    return 2 if "article" in context.tags else int("content" in context.parts)


def _is_headline(block: TextBlock) -> bool:
    return block.element.box.tag == "h1" and block.link_share < 1


def _count_non_link_chars(block: TextBlock) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_container(box: Element, block_counts: dict[Element, float]) -> Element:
    """Return the element that groups a block with its siblings."""
    return (
        box
        if not box.parent or (block_counts[box] > 1 and box.tag != "p")
        else box.parent
    )


def _compute_text_density(containers: dict[TextBlock, Element]) -> Counter[Element]:
    """Score each container by the non-link characters in its own blocks, plus half of those in its children's."""
    density: Counter[Element] = Counter()
    for block, container in containers.items():
        density[container] += _count_non_link_chars(block)
        density[container.parent or container] += _count_non_link_chars(block) / 2
    return density


def _inside(root: Element | None, elements: list[Element]) -> set[Element]:
    subtree = {root} if root else set()
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _get_tree_distance(first: Element, second: Element) -> int:
    if first is second:
        return 0
    return 1 if first.parent is second or second.parent is first else 2
