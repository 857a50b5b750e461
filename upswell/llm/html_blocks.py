"""Parse HTML into leaf blocks: the runs of text between block-level tags, each linked to its DOM element."""

import re
from dataclasses import dataclass, field
from html import unescape

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
# Raw text elements are not parsed as markup; ignored elements never render their content as text.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Every alternative can terminate at the end of input, so unclosed markup never causes a rescan.
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
         | (?P<raw>{"|".join(_RAW_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
         | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?
         | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``names`` holds its class, id and role attribute values."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    hidden: bool = False
    in_link: bool = False
    # The nearest block-level element: itself or an ancestor.
    box: "Element" = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.box = (
            self if self.tag in _BLOCK_TAGS or not self.parent else self.parent.box
        )


@dataclass(slots=True, eq=False)
class TextBlock:
    """Unescaped text with whitespace collapsed, its containing element, and its link density."""

    text: str
    element: Element
    link_share: float


def parse_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return the visible text blocks and all elements in document order. Malformed HTML is repaired, not rejected."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if tag := markup["tag"]:
            if markup["end"]:
                parser.close(tag.lower())
            else:
                parser.open(tag.lower(), markup["attributes"].lower())
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks, parser.elements


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open: dict[str, int] = {}
        self._texts: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        if text and not self._current.hidden:
            self._texts.append((unescape(text), self._current))

    def end_block(self) -> None:
        text_nodes, self._texts = self._texts, []
        if words := "".join([text for text, _ in text_nodes]).split():
            sizes = [
                (size, parent)
                for text, parent in text_nodes
                if (size := len(text.strip()))
            ]
            parent = sizes[0][1]
            link_density = sum(
                size for size, element in sizes if element.in_link
            ) / sum(size for size, _ in sizes)
            self.blocks.append(
                TextBlock(
                    " ".join(words),
                    parent if len(sizes) == 1 else parent.box,
                    link_density,
                )
            )

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (
                (block_tag := self._current.box.tag) == "p"
                or block_tag in implied_end_tags
            ):
                self._close_through(block_tag)
        elif tag == "a" == self._current.tag:
            self._close_through(tag)
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self._current
        names = ""
        hidden = tag in _IGNORED_TAGS
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        if attributes:
            names = " ".join(
                [
                    attributes[name]
                    for name in ("class", "id", "role")
                    if name in attributes
                ]
            )
            hidden = (
                hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._current = Element(tag, names, parent, parent.hidden or hidden, in_link)
        self._open[tag] = self._open.get(tag, 0) + 1
        self.elements.append(self._current)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open.get(tag):
            self._close_through(tag)

    def _close_through(self, tag: str) -> None:
        """Close open elements up to and including the nearest ``tag``. An inline end tag never closes a block."""
        is_inline = tag not in _BLOCK_TAGS and tag not in _IGNORED_TAGS
        while not (is_inline and self._current.box is self._current):
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return
