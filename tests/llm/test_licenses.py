"""All documents and copyright lines in these tests are synthetic."""

import random
from itertools import combinations, pairwise

import pytest

from starcast.llm import queries
from starcast.llm.licenses import TEMPLATES, Template, scan_licenses
from starcast.llm.licenses.patience import align, longest_increasing_subsequence
from starcast.llm.licenses.scan import LicenseScanner
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

SCANNER = LicenseScanner(TEMPLATES, 0.8)


def licenses(text):
    return [notice[0] for notice in SCANNER.notices(text)]


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(0)
    for n in range(9):
        values = rng.sample(range(n), n)
        increasing_lengths = [
            size
            for size in range(n + 1)
            for subsequence in combinations(values, size)
            if list(subsequence) == sorted(subsequence)
        ]
        actual = [
            value
            for _, value in longest_increasing_subsequence(list(enumerate(values)))
        ]
        assert actual == sorted(actual) and len(actual) == max(increasing_lengths)


def test_alignment_pairs_equal_words_in_order():
    rng = random.Random(0)
    for _ in range(300):
        template, text = (rng.choices("abcdef", k=rng.randint(0, 15)) for _ in range(2))
        pairs = align(template, text)
        assert all(template[i] == text[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
        assert align(template, template) == [(i, i) for i in range(len(template))]


def reference_patience_alignment(left, right, after_match=False, before_match=False):
    """Recursively compute the patience alignment of two (position, word) lists, trying every anchor sequence."""
    pairs = [
        (i, j)
        for i, (_, word) in enumerate(left)
        for j, (_, other) in enumerate(right)
        if word == other
    ]
    if not pairs:
        return []
    match_counts = {
        pair: sum(left[other[0]][1] == left[pair[0]][1] for other in pairs)
        for pair in pairs
    }
    unique_pairs = [pair for pair in pairs if match_counts[pair] == 1]
    end_pair = (len(left) - 1, len(right) - 1)
    candidates = [
        seq
        for size in range(len(unique_pairs))
        for seq in combinations(unique_pairs, size + 1)
    ]
    increasing = [
        seq for seq in candidates if all(a[1] < b[1] for a, b in pairwise(seq))
    ]
    if after_match and (0, 0) in pairs:
        anchors = [(0, 0)]
    elif before_match and end_pair in pairs:
        anchors = [end_pair]
    else:
        rarest = [min(pairs, key=match_counts.get)]
        anchors = min(
            increasing,
            key=lambda seq: (-len(seq), [j for _, j in reversed(seq)]),
            default=rarest,
        )
    alignment = [(left[i][0], right[j][0]) for i, j in anchors]
    boundaries = [(-1, -1), *anchors, (len(left), len(right))]
    for (a, b), (c, d) in pairwise(boundaries):
        borders_match = after_match or a >= 0, before_match or c < len(left)
        alignment += reference_patience_alignment(
            left[a + 1 : c], right[b + 1 : d], *borders_match
        )
    return sorted(alignment)


def test_alignment_matches_recursive_reference():
    rng = random.Random(1)
    for _ in range(500):
        template, text = (
            rng.choices("abcdefghijkl", k=rng.randint(0, 16)) for _ in range(2)
        )
        assert align(template, text) == reference_patience_alignment(
            list(enumerate(template)), list(enumerate(text))
        )


def test_detects_long_template_despite_edits():
    license_text = f"Imaginary Public License {generate_text('terms', 3000)}"
    scanner = LicenseScanner(
        [Template("Imaginary-1.0", "copyleft", "imaginary", license_text)], 0.8
    )
    [notice] = scanner.notices(
        f"{generate_text(0, 500)} {license_text[:40]}{replace_random_words(license_text[40:], 0, 200)} {generate_text(1, 500)}"
    )
    assert 0.92 < notice.coverage < 0.94


BSD_LICENSE_TEXT = next(
    template.wording for template in TEMPLATES if template.license == "BSD-3-Clause"
)
SPDX_TAG = "SPDX-License-Identifier:"


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            f"Copyright (c) 2020 Jo Doe.\nAll rights reserved.\n\n{BSD_LICENSE_TEXT}",
            {"BSD-3-Clause": "permissive"},
        ),
        (
            f"© Jo Doe. All rights reserved. {generate_text(0, 80)} One figure is CC0 1.0",
            {"All-Rights-Reserved": "proprietary", "CC0-1.0": "public-domain"},
        ),
        (
            f"{SPDX_TAG} MIT AND GPL-3.0-only",
            {"MIT": "copyleft", "GPL-3.0": "copyleft"},
        ),
        (
            f"/* {SPDX_TAG} GPL-2.0 WITH Linux-syscall-note OR MIT */",
            {"GPL-2.0": "permissive", "MIT": "permissive"},
        ),
        (
            f"{SPDX_TAG} (CC0-1.0 OR GPL-3.0+) AND MIT",
            dict.fromkeys(["CC0-1.0", "GPL-3.0", "MIT"], "permissive"),
        ),
        (f"{SPDX_TAG} MIT AND (Foo-1.0", {"MIT": "proprietary"}),
        ("This isn't released under the MIT License", {}),
        ("This work is not licensed under CC BY 4.0", {}),
        ("This work is CC BY-NC 4.0", {"CC-BY-NC-4.0": "non-commercial"}),
        (
            "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007",
            {"LGPL-3.0": "copyleft"},
        ),
        (
            "GNU Free Documentation License\n Version 1.3, 3 November 2008",
            {"GFDL-1.3": "copyleft"},
        ),
    ],
)
def test_classifies_usage_of_headers_spdx_expressions_and_titles(text, expected):
    assert [notice[:2] for notice in SCANNER.notices(text)] == list(expected.items())


def test_aligns_repeated_words_between_anchors():
    pairs = align("a the b the c".split(), "the a x the y b z the z c the".split())
    assert pairs == [(0, 1), (1, 3), (2, 5), (3, 7), (4, 9)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_only_its_own_license(template):
    prefix, notice = f"İß {generate_text(1, 40)}\n", template.wording.upper().replace(
        " ", "\n# "
    ).rstrip(".")
    span = len(prefix), len(prefix + notice)
    assert SCANNER.notices(f"{prefix}{notice} {generate_text(2, 40)}") == [
        (template.license, template.usage, 1.0, *span)
    ]
    assert licenses(f"{template.wording}.\n" * 3) == [template.license] * 3


def test_tolerates_small_edits_but_rejects_other_licenses_and_scattered_words():
    assert licenses("Distributed under the MIT license.") == ["MIT"]
    assert licenses("Licensed under the Apache Software License, version 2.0") == [
        "Apache-2.0"
    ]
    assert licenses("Released under the Foo License, komm mit.") == []
    assert licenses("Licensed under the Apache License, Version 1.1") == []
    assert licenses("All of them know their rights to a table that is reserved") == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("SPDX-License-Identifier: Foo-2.0", []),
        (
            "It is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
            ["CC-BY-SA-3.0"],
        ),
        ("Licenced under the MIT licence", ["MIT"]),
        ("This file is not released under the MIT License.", []),
        ("It is no longer distributed under the MIT License.", []),
        ("Like it or not.\nReleased under the MIT License.", ["MIT"]),
        ("Do not copy All rights reserved", ["All-Rights-Reserved"]),
    ],
)
def test_handles_spdx_tags_older_versions_spelling_variants_and_negation(
    text, expected
):
    assert licenses(text) == expected


def test_scans_edge_case_rows_without_truncation(spark):
    dual_license_text = (
        "Released under the MIT License. Images: licensed under CC BY-NC 4.0."
    )
    rows = [
        *make_edge_case_rows(),
        (1, dual_license_text),
        (1, dual_license_text),
        (2, generate_text(0, 100_000) + "\nAll rights reserved."),
    ]
    actual = scan_licenses(documents(spark, rows, "usage", "notices")).collect()
    assert len(actual) == len(rows) and conflicting_columns_preserved(actual)
    assert sorted(
        (row.doc_id, row.licenses, row.usage)
        for row in actual
        if row.notices or row.usage
    ) == [
        *[(1, ["CC-BY-NC-4.0", "MIT"], "non-commercial")] * 2,
        (2, ["All-Rights-Reserved"], "proprietary"),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_detects_license_notices_in_corpus(spark, data_dir):
    license_phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    actual = {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, data_dir).collect()
    }
    docs = read_table_rows(data_dir)
    assert actual == {
        doc_id: [
            name for name, phrase in license_phrases.items() if phrase in (text or "")
        ]
        for doc_id, text in docs
    }
