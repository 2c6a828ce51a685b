"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(template: Sequence[str], text: Sequence[str]) -> list[Pair]:
    """Return the ``(template, text)`` index pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are anchors, and the longest subsequence of anchors in the same order
    is kept. The gaps between them are aligned the same way, since a repeated word is often unique within a gap.
    """
    matches = []
    gaps = [(range(len(template)), range(len(text)))]
    while gaps:
        template_range, text_range = gaps.pop()
        anchors = _find_anchors(template, text, template_range, text_range)
        matches += anchors
        if anchors:
            boundaries = [
                (template_range.start - 1, text_range.start - 1),
                *anchors,
                (template_range.stop, text_range.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            )
            gaps += filter(all, new_gaps)
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _find_anchors(
    template: Sequence[str],
    text: Sequence[str],
    template_range: range,
    text_range: range,
) -> list[Pair]:
    """Find anchors in a gap: a word that extends a match at either end, else unique words, else the rarest shared word."""
    if not template_range or not text_range:
        return []
    if template_range.start and template[template_range[0]] == text[text_range[0]]:
        return [(template_range[0], text_range[0])]
    if (
        template_range.stop < len(template)
        and template[template_range[-1]] == text[text_range[-1]]
    ):
        return [(template_range[-1], text_range[-1])]
    template_index = _index_word_positions(template, template_range)
    text_index = _index_word_positions(text, text_range)
    common = [
        (positions, text_index[word])
        for word, positions in template_index.items()
        if word in text_index
    ]
    if unique := [
        (template_pos[0], text_pos[0])
        for template_pos, text_pos in common
        if len(template_pos) == len(text_pos) == 1
    ]:
        return longest_increasing_subsequence(unique)
    rarest = sorted(
        common, key=lambda positions: len(positions[0]) * len(positions[1])
    )[:1]
    return [(template_pos[0], text_pos[0]) for template_pos, text_pos in rarest]


def _index_word_positions(
    words: Sequence[str], index_range: range
) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position in index_range:
        positions[words[position]].append(position)
    return positions
