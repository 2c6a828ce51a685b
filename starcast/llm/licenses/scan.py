"""Scan full documents for license templates in a single pass, without a shuffle."""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    try_element_at,
)

from starcast.llm.licenses import spdx
from starcast.llm.licenses.patience import Pair, align
from starcast.llm.licenses.templates import TEMPLATES, USAGES, Template
from starcast.llm.texts import per_text

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:cannot|never|no longer|nor|not)|n['’]t)(?:[ \t]+\w+){0,4}\s+\Z",
    re.IGNORECASE,
)
_NEGATION_WINDOW_CHARS = 60
_COPYRIGHT_PATTERN = re.compile(r"copyright|\(c\)|©", re.IGNORECASE)

# Maximum distance in characters between a copyright line and a license grant in the same header.
_HEADER_CHARS = 200
_FREE_USAGES = ("public-domain", "permissive")
_SPAN_FIELDS = {"start": pa.int64(), "stop": pa.int64()}
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "usage": pa.string(),
            "coverage": pa.float64(),
            **_SPAN_FIELDS,
        }
    )
)


class LicenseNotice(NamedTuple):
    """A license notice detected in a text."""

    license: str
    usage: str
    coverage: float
    start: int
    stop: int


class _TemplateMatch(NamedTuple):
    n_words: int
    coverage: float
    first: int
    last: int
    template: Template


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add each document's ``notices``, its distinct ``licenses``, and the most restrictive ``usage`` among them.

    A notice has a ``license``, a ``usage``, the fraction of template words matched (``coverage``), and ``start`` and
    ``stop`` offsets in code points. Matching ignores case, punctuation and line breaks, and tolerates a few inserted or
    changed words. Overlapping notices are resolved by most matched words, then highest coverage, then template order.
    A public-domain or permissive license is ignored directly after a negation such as "not" or "isn't". A restrictive
    one still counts, to be safe. "All rights reserved" in a copyright line is superseded by an adjacent license grant.
    Every license in an SPDX expression gets the usage of the whole expression, with unknown licenses treated as
    proprietary.

    Each row is scanned independently and in full, so duplicate rows get the same result and ids are not used. Null or
    empty text has no notices and a null usage. Existing columns with the three output names are replaced. Empty input
    yields empty output.
    """
    if unknown_usages := {template.usage for template in templates} - set(USAGES):
        raise ValueError(f"unknown usages: {sorted(unknown_usages)}")
    scanner = LicenseScanner(templates, min_coverage)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(scanner.notices, texts.to_pylist())), _NOTICES_TYPE)

    row = struct("*").dropFields("notices", "licenses", "usage")
    scanned = docs.select(
        row.alias("row"),
        per_text(scan, _NOTICES_TYPE, make_valid_utf8("text")).alias("notices"),
    )
    licenses = sort_array(array_distinct("notices.license"))
    usage = try_element_at(array_intersect(lit(list(USAGES)), "notices.usage"), lit(-1))
    return scanned.select(
        "row.*", "notices", licenses.alias("licenses"), usage.alias("usage")
    )


class LicenseScanner:
    """Detects license notices in individual texts."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._min_coverage = min_coverage
        self._templates = [
            (template, _words(template.wording), _words(template.key_words))
            for template in templates
        ]
        self._key_words = {
            word for *_, keywords in self._templates for word in keywords
        }

    def notices(self, text: str) -> list[LicenseNotice]:
        """Return the license notices in ``text``, ordered by start offset."""
        notices = self._aligned(text)
        if "SPDX" in text:
            notices = self._with_expressions(text, notices)
        notices.sort(key=lambda notice: notice.start)
        with_neighbors = zip(notices, [None, *notices], [*notices[1:], None])
        return [
            notice
            for notice, *neighbors in with_neighbors
            if not any(_is_superseded_by(notice, other, text) for other in neighbors)
        ]

    def _with_expressions(
        self, text: str, notices: list[LicenseNotice]
    ) -> list[LicenseNotice]:
        """Replace the notices found in compound SPDX expressions with one notice per license in the expression."""
        lookup_license = cache(
            lambda name: self._aligned(f"{spdx.SPDX_TAG} {name}")[:1]
        )
        covered = bytearray(len(text) + 1)
        spdx_notices = []
        for tokens in spdx.find_compound_expressions(text):
            usage = spdx.evaluate_usage(
                tokens,
                lambda name: (
                    lookup_license(name)[0].usage
                    if lookup_license(name)
                    else USAGES[-1]
                ),
            )
            for token in tokens:
                spdx_notices += [
                    LicenseNotice(match.license, usage, match.coverage, *token.span())
                    for match in lookup_license(token[0])
                ]
                covered[token.start() : token.end()] = [True] * len(token[0])
        return [
            notice for notice in notices if not covered[notice.stop - 1]
        ] + spdx_notices

    def _aligned(self, text: str) -> list[LicenseNotice]:
        """Return notices for the non-overlapping spans of ``text`` that align with a template."""
        normalized = _normalize_text(text)
        found_keywords = {word for word in self._key_words if word in normalized}
        candidates = [
            entry for entry in self._templates if found_keywords.issuperset(entry[2])
        ]
        if not candidates:
            return []
        tokens = list(_WORD_PATTERN.finditer(text))
        words = [_normalize_text(token[0]) for token in tokens]
        matches = [
            match
            for candidate in candidates
            for match in self._matches(words, *candidate)
        ]

        covered, notices = bytearray(len(words)), []
        for _, coverage, first, last, template in sorted(
            matches, key=lambda match: match[:2], reverse=True
        ):
            if not any(covered[first : last + 1]) and not _is_negated(
                template, text, tokens[first].start()
            ):
                covered[first : last + 1] = [True] * (last + 1 - first)
                span = tokens[first].start(), tokens[last].end()
                notices.append(
                    LicenseNotice(template.license, template.usage, coverage, *span)
                )
        return notices

    def _matches(
        self,
        words: list[str],
        template: Template,
        template_words: list[str],
        keywords: list[str],
    ) -> Iterator[_TemplateMatch]:
        """Align the template with a window around each occurrence of its rarest keyword in the text.

        The window ends before the keyword occurs more often than it does in the template, so a notice repeated several
        times in a row still has unique words to anchor on.
        """
        rarest = min(keywords, key=words.count)
        positions = [position for position, word in enumerate(words) if word == rarest]
        offset = template_words.index(rarest)
        n_occurrences = template_words.count(rarest)
        max_gap = len(template_words) // 3
        boundaries = [-1, *positions, *[len(words)] * n_occurrences]
        for lower_bound, position, upper_bound in zip(
            boundaries, positions, boundaries[1 + n_occurrences :]
        ):
            start = max(lower_bound + 1, position - offset - 2 * max_gap)
            stop = min(
                upper_bound, position - offset + len(template_words) + 2 * max_gap
            )
            pairs = _longest_dense_run(
                align(template_words, words[start:stop]), max_gap
            )
            coverage = len(pairs) / len(template_words)
            if coverage >= self._min_coverage and {
                template_words[template_pos] for template_pos, _ in pairs
            }.issuperset(keywords):
                yield _TemplateMatch(
                    len(pairs),
                    coverage,
                    start + pairs[0][1],
                    start + pairs[-1][1],
                    template,
                )


def _words(text: str) -> list[str]:
    return list(map(_normalize_text, _WORD_PATTERN.findall(text)))


def _normalize_text(text: str) -> str:
    return text.casefold().replace("licence", "license")


def _is_negated(template: Template, text: str, start: int) -> bool:
    return template.usage in _FREE_USAGES and bool(
        _NEGATION_PATTERN.search(text, max(0, start - _NEGATION_WINDOW_CHARS), start)
    )


def _is_superseded_by(
    notice: LicenseNotice, other: LicenseNotice | None, text: str
) -> bool:
    """Return whether ``notice`` is a proprietary notice in the copyright line of the adjacent license grant ``other``."""
    if notice.usage != "proprietary" or other is None or other.usage == "proprietary":
        return False
    in_copyright_line = _COPYRIGHT_PATTERN.search(
        text, max(0, notice.start - _HEADER_CHARS), notice.start
    )
    return (
        bool(in_copyright_line)
        and max(other.start - notice.stop, notice.start - other.stop) <= _HEADER_CHARS
    )


def _longest_dense_run(pairs: list[Pair], max_gap: int) -> list[Pair]:
    """Return the longest run of an alignment in which the text inserts at most ``max_gap`` words between matches."""
    runs = [pairs[:1]]
    for (template_pos, text_pos), next_pair in pairwise(pairs):
        if (next_pair[1] - text_pos) - (next_pair[0] - template_pos) > max_gap:
            runs.append([])
        runs[-1].append(next_pair)
    return max(runs, key=len)
