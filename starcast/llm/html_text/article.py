"""Use a page's own markup to remove boilerplate that site templates did not catch. All other content is kept."""

import re
from collections import Counter
from collections.abc import Collection
from itertools import pairwise

from starcast.llm.html_text.tree import (
    HEADING_TAGS,
    Element,
    lowest_common_ancestor,
    extract_text,
    with_descendants,
)

# Tags, and keywords in a class, id or role attribute, that indicate non-article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer head menu nav noscript object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Keywords that indicate boilerplate only outside an article, and those that distinguish article from site headers.
_OUTSIDE_ARTICLE_KEYWORDS = frozenset({"discussion", "header", "related"})
_ARTICLE_KEYWORDS = frozenset({"article", "entry", "post", "story"})
# Names with one of these prefixes (e.g. "has-sidebar") describe an element's features or topic, not its purpose.
_QUALIFIER_KEYWORDS = frozenset(
    {"category", "has", "no", "tag", "topic", "with", "without"}
)

_CONTAINER_TAGS = frozenset({"div", "ol", "section", "ul"})
_LABEL_TAGS = frozenset({"b", "h2", "h3", "h4", "h5", "h6", "small", "span", "strong"})

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*|\d\w*")
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"\W*(?:(?:\d+ |no |reader |user )?(?:comments?|replies)(?: \(\d+\))?|leave a (?:comment|reply)|advertisements?"
    r"|sponsored(?: content| links)?|newsletter|related(?: articles| links| posts| stories)?)\W*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def main_text(elements: list[Element], removed: Collection[Element] = ()) -> str:
    """Return the article text, one block per line, excluding the ``removed`` subtrees."""
    excluded = with_descendants(
        elements, {*removed, *filter(_is_boilerplate, elements)}
    )
    remaining = [element for element in elements if element not in excluded]
    if candidates := set(filter(_has_boilerplate_name, remaining)):
        excluded = with_descendants(
            elements,
            excluded | candidates - _find_article_wrappers(remaining, candidates),
        )
        remaining = [element for element in remaining if element not in excluded]
    if any(element.in_link for element in remaining):
        excluded = with_descendants(elements, excluded | _find_menus(remaining))
        remaining = [element for element in remaining if element not in excluded]
    return extract_text(_find_article_roots(remaining), excluded)


def _is_boilerplate(element: Element) -> bool:
    """Return whether the element has a boilerplate tag or is a container that starts with a label like "3 comments"."""
    if element.tag in _CONTAINER_TAGS:
        return bool(_BOILERPLATE_LABEL_PATTERN.fullmatch(_get_leading_label(element)))
    return element.tag in _BOILERPLATE_TAGS


def _has_boilerplate_name(element: Element) -> bool:
    if element.tag in ("html", "body", "main"):
        return False
    words = {"header"} if element.tag == "header" else set()
    for attribute, value in _ATTRIBUTE_PATTERN.findall(element.attributes):
        attribute = attribute.lower()
        if attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return True
        if attribute in ("class", "role") or (
            attribute == "id" and not _is_heading_anchor(element, value)
        ):
            words.update(
                *(
                    tokens
                    for tokens in map(_split_name, value.split())
                    if _QUALIFIER_KEYWORDS.isdisjoint(tokens[:1])
                )
            )
    if (
        not element.in_article
        and words & _OUTSIDE_ARTICLE_KEYWORDS
        and words.isdisjoint(_ARTICLE_KEYWORDS)
    ):
        return True
    return element.tag == "form" or not words.isdisjoint(_BOILERPLATE_KEYWORDS)


def _is_heading_anchor(element: Element, name: str) -> bool:
    """Return whether the id is just a link anchor for a heading."""
    return element.tag in HEADING_TAGS or _split_name(name) == _split_name(
        _get_leading_label(element)
    )


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _get_leading_label(container: Element) -> str:
    """Return the text of the container's leading heading or label, or an empty string if it has none."""
    first_child = next(
        (
            child
            for child in container.children
            if not isinstance(child, str) or child.strip()
        ),
        "",
    )
    if isinstance(first_child, str) or first_child.tag not in _LABEL_TAGS:
        return ""
    return " ".join(
        "".join(
            child for child in first_child.children if isinstance(child, str)
        ).split()
    )


def _sizes(elements: list[Element]) -> tuple[Counter, Counter]:
    """Return the total and link-text character counts for each subtree."""
    char_counts, link_chars = Counter(), Counter()
    for element in reversed(elements):
        char_counts[element] += element.n_own_chars()
        char_counts[element.parent] += char_counts[element]
        link_chars[element.parent] += (
            char_counts[element] if element.in_link else link_chars[element]
        )
    return char_counts, link_chars


def _find_article_wrappers(
    elements: list[Element], candidates: set[Element]
) -> set[Element]:
    """Return the elements that contain the article and must be kept even if they have boilerplate names.

    A wrapper contains ``<main>`` or an article's headline, or all top-level headings and most of the page's text, or
    all of the page's text.
    """
    char_counts, _ = _sizes(elements)
    total_chars = char_counts[elements[0]]
    top_headings = _find_top_level_headings(elements)
    wrappers = {
        element
        for element in candidates
        if char_counts[element] == total_chars and element.tag != "form"
    }
    if top_headings:
        ancestor = lowest_common_ancestor(top_headings)
        wrappers.update(
            element
            for element in (ancestor, *ancestor.ancestors())
            if 2 * char_counts[element] > total_chars
        )
    for element in reversed(elements):
        if (
            element in wrappers
            or element.tag == "main"
            or (element.tag == "h1" and element.in_article)
        ):
            wrappers.update((element, element.parent))
    return wrappers


def _find_menus(elements: list[Element]) -> set[Element]:
    """Return the innermost containers that are mostly link text, excluding article content such as reference lists."""
    char_counts, link_chars = _sizes(elements)
    menus = set()
    removed_chars = Counter()
    removed_link_chars = Counter()
    landmarks = _find_article_landmarks(elements)
    for element in reversed(elements):
        is_link_dense = (
            2 * (link_chars[element] - removed_link_chars[element])
            > char_counts[element] - removed_chars[element]
        )
        if (
            is_link_dense
            and (element.tag in _CONTAINER_TAGS or element.tag == "td")
            and not element.in_article
        ):
            menus.add(element)
            removed_chars[element], removed_link_chars[element] = (
                char_counts[element],
                link_chars[element],
            )
        removed_chars[element.parent] += removed_chars[element]
        removed_link_chars[element.parent] += removed_link_chars[element]
    if not landmarks:
        return menus
    article_subtree = with_descendants(elements, {lowest_common_ancestor(landmarks)})
    after_heading = {
        current
        for previous, current in pairwise(elements)
        if previous.block.tag in HEADING_TAGS
    }
    references = {
        menu
        for menu in menus & article_subtree & after_heading
        if menu.number > landmarks[-1].number
    }
    return menus.difference(
        references, *(landmark.ancestors() for landmark in landmarks)
    )


def _find_top_level_headings(elements: list[Element]) -> list[Element]:
    headings = [element for element in elements if element.tag in HEADING_TAGS]
    top_tag = min((heading.tag for heading in headings), default=None)
    return [heading for heading in headings if heading.tag == top_tag]


def _find_article_landmarks(elements: list[Element]) -> list[Element]:
    """Return known article elements: the block with the most non-link text and the last top-level heading before it."""
    char_counts = Counter()
    for element in elements:
        if not element.in_link and (n_chars := element.n_own_chars()):
            char_counts[element.block] += n_chars
    if not char_counts:
        return []
    longest_block = max(char_counts, key=char_counts.get)
    return [
        longest_block,
        *_find_top_level_headings(
            [element for element in elements if element.number < longest_block.number]
        )[-1:],
    ]


def _find_article_roots(elements: list[Element]) -> list[Element]:
    """Return the ``<main>`` element, falling back to all ``<article>`` elements and then to the whole page.

    A match without the headline may be only a teaser, so it is expanded to include the article landmarks.
    """
    for tag in ("main", "article"):
        if matches := [element for element in elements if element.tag == tag]:
            subtree_elements, landmarks = with_descendants(
                elements, matches
            ), _find_article_landmarks(elements)
            if subtree_elements.issuperset(landmarks) or any(
                element.tag == "h1" for element in subtree_elements
            ):
                return [
                    element
                    for element in matches
                    if element.parent not in subtree_elements
                ]
            return [lowest_common_ancestor(matches + landmarks)]
    return elements[:1]
