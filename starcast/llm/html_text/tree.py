"""A lenient HTML parser that tolerates malformed markup, with helpers for tree traversal and text extraction."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from html import unescape

# Tags that start a new text block, the heading tags among them, and void tags, which never have content.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Any block tag implicitly closes an open <p> or <head>. These tags also close elements whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches comments, declarations, raw text elements and tags. Unterminated constructs extend to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |[!?][^>]*+>?
        |(script|style|title|textarea|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1[^>]*+>?|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Truncates numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_IRREGULAR_WHITESPACE_PATTERN = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")


class Element:
    """An HTML element at index ``number`` in document order.

    ``children`` holds elements and text nodes. ``block`` is the nearest enclosing block, which may be the element itself.
    """

    __slots__ = (
        "attributes",
        "block",
        "children",
        "in_article",
        "in_link",
        "number",
        "parent",
        "tag",
    )

    def __init__(self, number: int, tag: str, attributes: str, parent: Element | None):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.in_link = (tag == "a" and "href" in attributes) or (
            parent is not None and parent.in_link
        )

    def ancestors(self) -> Iterator[Element]:
        """Yield this element's ancestors, nearest first."""
        element = self
        while element := element.parent:
            yield element

    def n_own_chars(self) -> int:
        """Return the total length of this element's direct text nodes."""
        return sum(
            [len(child.strip()) for child in self.children if isinstance(child, str)]
        )


def parse(html: str) -> list[Element]:
    """Parse HTML in linear time and return all elements in document order, starting with a tagless root."""
    root = current = Element(0, "", "", None)
    elements, open_by_tag, parts = (
        [root],
        defaultdict(list),
        _MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)),
    )

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_by_tag[current.tag].pop().tag != tag:
            current = current.parent
        current = current.parent

    root.children.append(unescape(parts[0].removeprefix("\ufeff")))
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = tag and tag.lower()
        if slash:
            # A stray inline end tag such as </b> or </a> must not close the enclosing paragraph.
            open_elements = open_by_tag[tag]
            if open_elements and (
                tag in BLOCK_TAGS
                or current.block.tag != "p"
                or open_elements[-1].block is current.block
            ):
                close_tag(tag)
        elif tag:
            if tag in BLOCK_TAGS and tag != "br":
                while current.block.tag in (
                    "p",
                    "head",
                ) or current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                    close_tag(current.block.tag)
            elements.append(Element(len(elements), tag, attributes, current))
            current.children.append(elements[-1])
            if (
                tag not in _VOID_TAGS
                and not attributes.endswith(("'/", '"/', " /"))
                and attributes != "/"
            ):
                current = elements[-1]
                open_by_tag[tag].append(current)
        if text:
            current.children.append(unescape(text))
    return elements


def with_descendants(elements: list[Element], roots: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants among a page's ``elements``."""
    selected = set(roots)
    for element in elements if selected else ():
        if element.parent in selected:
            selected.add(element)
    return selected


def lowest_common_ancestor(elements: list[Element]) -> Element:
    """Return the deepest element whose subtree, including itself, contains all the given elements."""
    min_index = min(element.number for element in elements)
    ancestor = max(elements, key=lambda element: element.number)
    while ancestor.number > min_index:
        ancestor = ancestor.parent
    return ancestor


def extract_text(roots: list[Element], excluded: Collection[Element]) -> str:
    """Return the text of the subtrees at ``roots``, one line per block, skipping ``excluded`` elements."""
    blocks = [[]]
    stack = [node for root in reversed(roots) for node in (root, None)]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            blocks[-1].append(node)
        elif node is None:
            blocks.append([])
        else:
            separator = [None] if node.tag in BLOCK_TAGS else []
            stack += (
                separator
                if node in excluded
                else [*separator, *reversed(node.children), *separator]
            )
    lines = (
        _IRREGULAR_WHITESPACE_PATTERN.sub(" ", "".join(block)).strip(" ")
        for block in blocks
        if block
    )
    return "\n".join(line for line in lines if line and not line.isspace())
