import random
import struct
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, inline
from sentencepiece import SentencePieceProcessor

from starcast.llm import queries
from starcast.llm.dataset import PIECE_MODEL_FILE, read_vocabulary, tokenizer_path
from starcast.llm.pieces import Vocabulary, count_pieces, decode, encode, segmentations
from starcast.llm.pieces.codec import PieceCodec
from starcast.llm.pieces.vocabulary import SCORE_UNIT
from tests.llm.support import documents, make_edge_case_rows, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """Write a tiny unigram model with synthetic pieces and scores as a protobuf file and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(0)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [
        (piece, rng.uniform(-9, -2), 1)
        for piece in "▁ a b é ▁a ▁b ab ba aa aé ▁ab aba bab a▁b".split()
    ]
    entries = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


def reference_bpe_ids(texts):
    """Encode texts with the BPE model using the SentencePiece library."""
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE)).encode(
        texts
    )


def expand_n_best_paths(encoded):
    for path in encoded["n_best"]:
        ids = list(encoded["ids"])
        for edit in sorted(path["edits"], key=lambda edit: -edit["start"]):
            ids[edit["start"] : edit["start"] + edit["n_replaced"]] = edit["ids"]
        yield path["score"], tuple(ids)


def enumerate_segmentations(data, ids_by_surface):
    if not data:
        yield ()
    for size in range(1, len(data) + 1):
        if data[:size] in ids_by_surface:
            yield from (
                (ids_by_surface[data[:size]], *rest)
                for rest in enumerate_segmentations(data[size:], ids_by_surface)
            )


@pytest.mark.parametrize("n", [1, 2, 12])
@pytest.mark.parametrize("with_merges", [True, False])
def test_n_best_segmentations_match_brute_force(vocabulary, n, with_merges):
    def with_end_offsets(ids):
        return set(zip(ids, accumulate(len(vocabulary.surfaces[i]) for i in ids)))

    vocabulary = vocabulary if with_merges else replace(vocabulary, merge_ranks=None)
    texts = ["the cat sat", "banana", "an an an an", "7", "", "x   y", "größe, no"]
    ids_by_surface = {vocabulary.surfaces[i]: i for i in vocabulary.matchable}
    for text, bpe_ids, encoded in zip(
        texts,
        reference_bpe_ids(texts),
        PieceCodec(vocabulary).encode(pa.array(texts), n).to_pylist(),
    ):
        zero_cost_pieces = with_end_offsets(bpe_ids) if with_merges else set()
        all_segmentations = enumerate_segmentations(
            f" {text}".encode() if text else b"", ids_by_surface
        )
        scores = {
            ids: sum(
                vocabulary.scores[i]
                for i, _ in with_end_offsets(ids) - zero_cost_pieces
            )
            * SCORE_UNIT
            for ids in all_segmentations
        }
        actual = list(expand_n_best_paths(encoded))
        assert [score for score, _ in actual] == sorted(scores.values(), reverse=True)[
            :n
        ]
        assert len(set(actual)) == len(actual) and all(
            scores[ids] == score for score, ids in actual
        )


@pytest.mark.parametrize("short_string", [0, 64, 10_000])
def test_bpe_ids_match_sentencepiece(vocabulary, short_string, monkeypatch):
    monkeypatch.setattr("starcast.llm.pieces.merges._SHORT_STRING", short_string)
    rng = random.Random(2)
    alphabets = ["ab ", "a", "  x", "the nd", "é文🙂𝔘 \n\t=-", ". ", "<s>/"]
    texts = [
        "".join(
            rng.choices(rng.choice(alphabets), k=rng.choice([0, 1, 5, 30, 70, 300]))
        )
        for _ in range(400)
    ]
    codec = PieceCodec(vocabulary)
    for batch in (texts, [""]):
        assert codec.encode(pa.array(batch), 2).field(
            "ids"
        ).to_pylist() == reference_bpe_ids(batch)
        assert codec.count(pa.array(batch)).to_pylist() == list(
            map(len, reference_bpe_ids(batch))
        )


@pytest.mark.parametrize("with_merges", [True, False])
def test_short_and_long_unit_searches_break_ties_identically(
    vocabulary, with_merges, monkeypatch
):
    codec = PieceCodec(
        vocabulary if with_merges else replace(vocabulary, merge_ranks=None)
    )
    results = []
    texts = pa.array(
        [character * n for character in "a=-. o" for n in range(1, 300, 7)]
    )
    for short_unit_threshold in (0, 10_000):
        monkeypatch.setattr(
            "starcast.llm.pieces.codec._SHORT_UNIT", short_unit_threshold
        )
        results.append(codec.encode(texts, 3).to_pylist())
    assert results[0] == results[1]


def test_unigram_encoding_matches_sentencepiece(unigram_model):
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_file=unigram_model)
    texts = [
        " ".join("".join(rng.choices("aabbé", k=rng.randint(1, 7))) for _ in range(5))
        for _ in range(40)
    ]
    texts.append("".join(rng.choices("ab", k=400)))
    codec = PieceCodec(Vocabulary.load(unigram_model))
    for text, encoded in zip(texts, codec.encode(pa.array(texts), 5).to_pylist()):
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode_as_ids(text, 5)
        ]
        assert [score for score, _ in expand_n_best_paths(encoded)] == pytest.approx(
            expected, abs=5e-3
        )
        assert {
            processor.decode(list(ids)) for _, ids in expand_n_best_paths(encoded)
        } == {text}
    [oov_encoded] = codec.encode(pa.array(["a文b"]), 1).to_pylist()
    assert (
        oov_encoded["ids"] == processor.encode("a文b") and not oov_encoded["lossless"]
    )


def test_all_segmentations_of_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        *make_edge_case_rows(20_000),
        *enumerate(
            [" <s> leading and trailing  ", "a" * 50_000, " " * 1000, "𝔘\U0010ffff"]
        ),
    ]
    docs_df = documents(spark, rows)
    encoded_df = docs_df.withColumns(
        {"found": encode("text", vocabulary, 3), "n": count_pieces("text", vocabulary)}
    )
    segmentations_df = encoded_df.select("*", inline(segmentations(col("found"))))
    actual = segmentations_df.select(
        "text", "found.lossless", expr("n = size(found.ids)"), decode("ids", vocabulary)
    ).collect()
    assert {row.text for row in actual} == {text for _, text in rows}
    assert all(tuple(row[1:]) == (True, True, row.text or "") for row in actual)
    assert docs_df.limit(0).select(encode("text", vocabulary)).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([lead_byte_id],), ([None, 10**6],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(decode("ids", vocabulary)).collect()] == [
        None,
        "",
        "",
        "�",
        "⁇  ⁇ ",
    ]


def test_query_encodes_all_documents_losslessly(spark, data_dir):
    encoded_df = queries.document_pieces(spark, data_dir)
    assert encoded_df.agg(bool_and("lossless"), F.max(F.size("n_best"))).first() == (
        True,
        4,
    )


def test_query_ids_match_sentencepiece(spark, data_dir, vocabulary):
    actual = {
        row.doc_id: row.ids
        for row in queries.document_pieces(spark, data_dir)
        .select("doc_id", "ids")
        .collect()
    }
    texts = {doc_id: text or "" for doc_id, text in read_table_rows(data_dir)}
    for (doc_id, text), expected in zip(
        texts.items(), reference_bpe_ids(list(texts.values()))
    ):
        assert (
            b"".join(vocabulary.surfaces[i] for i in actual[doc_id])
            == (f" {text}" if text else "").encode()
        )
        # SentencePiece treats a literal whitespace marker (U+2581) as a space, so it loses that character.
        assert actual[doc_id] == expected or "▁" in text


def test_full_text_score_without_merges_matches_reference_viterbi(data_dir, vocabulary):
    scores = {
        vocabulary.surfaces[i].decode(): int(vocabulary.scores[i])
        for i in vocabulary.matchable
    }
    max_piece_length = max(map(len, scores))
    byte_score = int(vocabulary.scores[vocabulary.byte_ids[0]])
    doc_ids, texts = zip(*read_table_rows(data_dir))
    encoded = PieceCodec(replace(vocabulary, merge_ranks=None)).encode(
        pa.array(texts).fill_null(""), 1
    )
    actual = dict(zip(doc_ids, encoded.field("ids").to_pylist()))
    for doc_id, text in zip(doc_ids, texts):
        text, best_scores = f" {text}" if text else "", [0]
        for stop, last_char in enumerate(text, start=1):
            starts = range(max(0, stop - max_piece_length), stop)
            candidate_scores = [
                best_scores[start] + scores[text[start:stop]]
                for start in starts
                if text[start:stop] in scores
            ]
            best_scores.append(
                max(
                    candidate_scores
                    + [best_scores[-1] + byte_score * len(last_char.encode())]
                )
            )
        assert b"".join(vocabulary.surfaces[i] for i in actual[doc_id]) == text.encode()
        assert vocabulary.scores[actual[doc_id]].sum() == best_scores[-1]
