import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starcast.llm.alignment import ByteLevelBpe, LinkCensus, SentencePiece, align
from starcast.llm.alignment.aligner import Aligner
from starcast.llm.alignment.galloping import intersect
from starcast.llm.arrays import offsets_of
from starcast.llm.dataset import BYTE_BPE_FILE, PIECE_MODEL_FILE, tokenizer_path
from starcast.llm.queries import token_alignments
from tests.llm.support import documents, make_edge_case_rows, generate_text

# Synthetic fragments that cover every combination of adjacent whitespace, contractions and special tokens.
_TEXT_FRAGMENTS = [*"   \n\t\x00\x1c\x7f\x85  　᠎", "  ", "\r\n"]
_TEXT_FRAGMENTS += [
    "the",
    "ing",
    "Über",
    "'s",
    "'",
    "123",
    ".",
    "--",
    "文字",
    "🙂",
    "«",
    "—",
]
_TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<0x41>", "<unk>"]
EDGE_CASE_TEXTS = [
    "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=1 + seed % 14))
    for seed in range(3000)
]
EDGE_CASE_TEXTS += [
    "",
    " ",
    "a ",
    " a",
    "a ▁b",
    "=" * 700,
    "文字" * 3000,
    "7" * 500 + " " * 300 + "x",
]


@pytest.fixture(scope="module")
def tokenizers():
    return ByteLevelBpe(tokenizer_path(BYTE_BPE_FILE)), SentencePiece(
        tokenizer_path(PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def align_whole():
    """Return a reference aligner that encodes the full text with each library and compares byte ranges."""
    tokenizer_a = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    tokenizer_b = SentencePieceProcessor(tokenizer_path(PIECE_MODEL_FILE))
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        a_ids, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            a_ids = b_ids = []
        a_ends = list(
            accumulate(len(tokenizer_a.id_to_token(token_id)) for token_id in a_ids)
        )
        b_ends = list(accumulate(len(piece_to_bytes(token_id)) for token_id in b_ids))
        common_ends = {*a_ends} & {*b_ends}
        byte_to_b_index = [
            index
            for index, token_id in enumerate(b_ids)
            for _ in piece_to_bytes(token_id)
        ]
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "a_stops": [
                index + 1 for index, end in enumerate(a_ends) if end in common_ends
            ],
            "b_stops": [
                index + 1 for index, end in enumerate(b_ends) if end in common_ends
            ],
            "overlap_starts": [
                byte_to_b_index[start] for start, _ in pairwise([0, *a_ends])
            ],
            "overlap_stops": [byte_to_b_index[end - 1] + 1 for end in a_ends],
        }

    return align_text


def compute_alignment_stats(rows, align_whole):
    """Compute the expected token pair counts and per-document reports."""
    aligned_docs = []
    for doc_id, text in rows:
        alignment = align_whole(text)
        groups_by_side = [
            [
                alignment[f"{side}_ids"][start:stop]
                for start, stop in pairwise([0, *alignment[f"{side}_stops"]])
            ]
            for side in "ab"
        ]
        aligned_docs.append(
            (
                doc_id,
                len(alignment["a_ids"]),
                len(alignment["b_ids"]),
                list(zip(*groups_by_side)),
            )
        )
    pair_counts = Counter(
        (a[-1], b[-1]) for *_, groups in aligned_docs for a, b in groups
    )
    max_counts = defaultdict(int)
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    reports = []
    for *doc_fields, groups in aligned_docs:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_best = sum(pair_counts[link] == max_counts[link[1]] for link in links)
        digest = text and hashlib.sha256(text.encode()).hexdigest()
        reports.append(
            (
                *doc_fields,
                len(groups),
                len(links),
                n_best,
                sum(map(pair_counts.get, links)),
                digest,
            )
        )
    return {
        pair: (count, count == max_counts[pair[1]])
        for pair, count in pair_counts.items()
    }, Counter(reports)


@pytest.mark.parametrize("seed", range(5))
def test_galloping_search_matches_searchsorted(seed):
    rng = np.random.default_rng(seed)
    a_lists = []
    b_lists = []
    for length in rng.choice([0, 1, 2, 9, 40, 3000], 200):
        for lists in (a_lists, b_lists):
            is_end = rng.random(length) < rng.choice([0.002, 0.1, 0.5, 1])
            is_end[-1:] = True
            lists.append(np.flatnonzero(is_end))
    a_offsets, b_offsets = (
        offsets_of(np.array([len(ends) for ends in lists]))
        for lists in (a_lists, b_lists)
    )
    ranks, is_common = intersect(
        np.concatenate(a_lists), a_offsets, np.concatenate(b_lists), b_offsets
    )
    pairs = list(zip(a_lists, b_lists, b_offsets))
    assert ranks.tolist() == [
        rank for a, b, offset in pairs for rank in offset + np.searchsorted(b, a)
    ]
    assert is_common.tolist() == [found for a, b, _ in pairs for found in np.isin(a, b)]


@pytest.mark.parametrize("memory_bytes", [0, 1 << 30], ids=["forgetful", "remembering"])
def test_per_word_alignment_matches_full_text_alignment(
    tokenizers, align_whole, memory_bytes, monkeypatch
):
    monkeypatch.setattr("starcast.llm.alignment.aligner._MEMORY_BYTES", memory_bytes)
    aligner = Aligner(*tokenizers)
    for texts in (
        EDGE_CASE_TEXTS[:1000],
        [""],
        EDGE_CASE_TEXTS[1000:],
        EDGE_CASE_TEXTS[:1000],
    ):
        assert aligner.align(pa.array(texts)).to_pylist() == [
            align_whole(text) for text in texts
        ]


def test_falls_back_to_full_text_when_tokens_may_span_words(
    tokenizers, align_whole, monkeypatch
):
    assert all(tokenizer.keeps_words_apart for tokenizer in tokenizers)
    monkeypatch.setattr(tokenizers[1], "keeps_words_apart", False)
    texts = [*EDGE_CASE_TEXTS[:200], generate_text(0, 2000)]
    assert Aligner(*tokenizers).align(pa.array(texts)).to_pylist() == [
        align_whole(text) for text in texts
    ]


def test_align_returns_no_tokens_for_null_or_invalid_utf8(
    spark, tokenizers, align_whole
):
    texts_df = spark.sql(
        "VALUES ('one two'), (NULL), (string(X'61FF62')) AS texts(text)"
    )
    actual = [
        row[0].asDict() for row in texts_df.select(align("text", *tokenizers)).collect()
    ]
    assert actual == [align_whole("one two"), align_whole(None), align_whole(None)]


def test_link_counts_match_reference_on_edge_cases(spark, tokenizers, align_whole):
    rows = [*make_edge_case_rows(long_words=20_000), *enumerate(EDGE_CASE_TEXTS[-300:])]
    docs = documents(spark, rows).selectExpr(
        "*", "'mine' AS summary", "'mine' AS tallies", "'mine' AS n_a"
    )
    link_stats, (expected_pairs, expected_reports) = LinkCensus(
        docs.repartition(3), *tokenizers
    ), compute_alignment_stats(rows, align_whole)
    assert {row[:2]: row[2:] for row in link_stats.pairs.collect()} == expected_pairs
    assert (
        max(
            Counter(
                b_id for (_, b_id), (_, is_best) in expected_pairs.items() if is_best
            ).values()
        )
        > 1
    )
    assert Counter(map(tuple, link_stats.documents().collect())) == expected_reports


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_link_counts_are_zero_for_empty_input(spark, tokenizers, rows):
    link_stats = LinkCensus(documents(spark, rows), *tokenizers)
    assert link_stats.pairs.count() == 0
    assert sorted(map(tuple, link_stats.documents().collect())) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_query_matches_reference(spark, data_dir, align_whole):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    report = token_alignments(spark, data_dir)
    assert (
        report.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert (
        Counter(map(tuple, report.collect()))
        == compute_alignment_stats(rows, align_whole)[1]
    )
