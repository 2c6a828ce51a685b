"""Fingerprint a page's DOM subtrees and find those that belong to the site template.

Subtrees are matched in two ways. The content hash (``wording``) finds text that a site repeats verbatim. The structure
hash (``shape``) ignores text, so it finds menus, adverts and footers whose text changes between pages. Articles also
share their structure, so structure matches are only removed outside the page's *content container*: the smallest
element enclosing the headline, the declared articles, and the DOM paths (``places``) that hold most of the site's
non-recurring text.
"""

import re
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from starcast.llm.html_text.tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    lowest_common_ancestor,
    with_descendants,
)

# Captures the prefix of the first class name, with the id as a fallback. The remainder is often page-specific.
_CLASS_OR_ID_PATTERN = re.compile(
    r"""\b(class|id)\s*=\s*["']?\s*([A-Za-z_-]*)""", re.IGNORECASE
)

# These elements legitimately repeat across similar articles, e.g. the headings and common ingredients of recipes.
_STRUCTURAL_TAGS = frozenset(
    "caption dd dt h2 h3 h4 h5 h6 li tbody td tfoot th thead tr".split()
)
_CONTAINER_TAGS = frozenset("aside div footer form header nav section".split())


class SubtreeFingerprint(NamedTuple):
    """A text block's content (``wording``), structure (``shape``) and DOM path (``place``) hashes.

    ``n_chars`` is the length of the block's own text, excluding links.
    """

    wording: int
    shape: int
    place: int
    n_chars: int


class Template(NamedTuple):
    """The hashes that make up a site template.

    Attributes:
        wordings: recurring content hashes.
        constant_wordings: content hashes found on nearly every page.
        shapes: recurring structure hashes.
        places: hashes of the DOM paths that hold the main content.
    """

    wordings: set[int]
    constant_wordings: set[int]
    shapes: set[int]
    places: set[int]


def fingerprint_subtrees(elements: list[Element]) -> dict[Element, SubtreeFingerprint]:
    """Return the fingerprint of each block that contains text, in document order.

    ``place`` hashes the path of tags and class or id names leading to an element. ``wording`` is seeded with the tag
    path only, because attributes vary within a template. ``shape`` combines ``place`` with the distinct child shapes,
    so the number of items in a menu does not affect it.
    """
    tag_paths = {None: 0}
    dom_paths = {None: 0}
    subtree_hashes = {}
    n_chars = {}
    fingerprints = []
    for element in elements:
        names = (
            _CLASS_OR_ID_PATTERN.findall(element.attributes)
            if element.attributes and element.tag not in ("html", "body")
            else ()
        )
        tag_paths[element] = xxh3_64_intdigest(
            element.tag.encode(), tag_paths[element.parent]
        )
        selector = f"{element.tag}.{min(names)[1]}" if names else element.tag
        dom_paths[element] = xxh3_64_intdigest(
            selector.encode(), dom_paths[element.parent]
        )
    for element in reversed(elements):
        parts, child_shapes, n_own_chars = [], set(), 0
        for child in element.children:
            if isinstance(child, str):
                if text := child.strip():
                    parts.append(text)
                    n_own_chars += len(text)
            elif child in subtree_hashes:
                parts.append(str(subtree_hashes[child][0]))
                child_shapes.add(subtree_hashes[child][1])
        if parts:
            content_hash = (
                xxh3_64_intdigest("<".join(parts).encode(), tag_paths[element]) >> 1
            )
            subtree_hashes[element] = (
                content_hash,
                xxh3_64_intdigest(b"%d" % sum(child_shapes), dom_paths[element]) >> 1,
            )
            n_chars[element.block] = n_chars.get(element.block, 0) + n_own_chars * (
                not element.in_link
            )
            if element.block is element:
                fingerprints.append(
                    (
                        element,
                        SubtreeFingerprint(
                            *subtree_hashes[element],
                            dom_paths[element] >> 1,
                            n_chars[element],
                        ),
                    )
                )
    return dict(reversed(fingerprints))


def find_template_elements(elements: list[Element], template: Template) -> set[Element]:
    """Return the elements of a page that belong to the site template, including their descendants."""
    subtrees = fingerprint_subtrees(elements)
    recurring = with_descendants(
        elements,
        {
            block
            for block, fingerprint in subtrees.items()
            if fingerprint.wording in template.wordings
        },
    )
    varying = [
        block
        for block, fingerprint in subtrees.items()
        if fingerprint.n_chars and block not in recurring
    ]
    container = _find_content_container(
        elements,
        [block for block in varying if subtrees[block].place in template.places],
        recurring,
    )
    inside = with_descendants(elements, {container})
    ancestors = {*container.ancestors()}

    outside = (
        block for block in subtrees if block not in inside and block not in ancestors
    )
    boilerplate = {
        block
        for block in outside
        if block in recurring or subtrees[block].shape in template.shapes
    }
    content_indices = [block.number for block in varying if block in inside]
    for block in (recurring & inside & subtrees.keys()) - {container}:
        in_template = subtrees[block].wording in (
            template.constant_wordings if block.in_article else template.wordings
        )
        if in_template and block.parent not in recurring and not _is_structural(block):
            if (
                block.tag in _CONTAINER_TAGS
                or not content_indices
                or not content_indices[0] < block.number < content_indices[-1]
            ):
                boilerplate.add(block)
    return with_descendants(elements, boilerplate)


def _find_content_container(
    elements: list[Element], content: list[Element], recurring: set[Element]
) -> Element:
    """Return the element that encloses the ``content`` blocks.

    A page with no such blocks does not follow its site's layout, so the whole page is treated as the container.
    """
    if not content:
        return elements[0]
    candidates = [element for element in elements if element not in recurring]
    anchors = content + [
        element for element in candidates if element.tag in ("article", "main")
    ]
    headings = [
        element
        for element in candidates
        if element.tag in HEADING_TAGS and element.number <= content[-1].number
    ]
    container = lowest_common_ancestor(
        anchors + sorted(headings, key=lambda heading: heading.tag)[:1]
    )
    # For a single paragraph, use the parent: the rest of the article is in its siblings.
    return container.parent if container.tag == "p" else container


def _is_structural(block: Element) -> bool:
    """Return whether a block is a subheading, part of a list or table, or only a wrapper around one of those."""
    while block.tag not in _STRUCTURAL_TAGS:
        children = [
            child
            for child in block.children
            if not isinstance(child, str) or child.strip()
        ]
        if (
            block.tag not in _CONTAINER_TAGS
            or len(children) != 1
            or isinstance(children[0], str)
            or children[0].tag not in BLOCK_TAGS
        ):
            return False
        block = children[0]
    return True
