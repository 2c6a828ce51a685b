"""Queries that run each corpus operator on a full table in a data directory and return a report DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, expr, length, lit, lower

from starcast.llm.alignment import ByteLevelBpe, LinkCensus, SentencePiece
from starcast.llm.chat import format_chats
from starcast.llm.dataset import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read_table,
    read_vocabulary,
    tokenizer_path,
)
from starcast.llm.exact_dedup import DigestIndex
from starcast.llm.html_text import extract_main_text
from starcast.llm.language import identify_language, learn_languages
from starcast.llm.licenses import scan_licenses
from starcast.llm.near_dedup import near_copy_classes
from starcast.llm.packing import pack
from starcast.llm.pieces import count_pieces, encode
from starcast.llm.quality import judge_quality, learn_quality_rules
from starcast.llm.search import SignatureIndex
from starcast.llm.sharding import assign_shards
from starcast.llm.suffix_dedup import find_repeats
from starcast.workspace import create_scratch_dir

N_INDEX_PARTS = 2
N_SHARDS = 16
N_SEGMENTATIONS = 4
N_MATCHES = 50

EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS n, sum(count(*)) OVER () AS total_length,
           count(DISTINCT id) OVER () AS n_documents
    FROM terms WHERE kind = 'document' GROUP BY id, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // total_length))))::BIGINT AS score
    FROM postings JOIN (SELECT DISTINCT id AS item_id, term FROM terms WHERE kind = 'item') USING (term) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, the cluster size, and whether the document is retained."""
    return near_copy_classes(read_table(spark, data_dir, "documents")).drop("key")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents by whitespace-normalized text in two ascending id ranges, and flag which duplicates to keep."""
    index = DigestIndex(spark, create_scratch_dir(spark, "digest-index"))
    results = index.add(
        read_table(spark, data_dir, "documents"),
        batch="documents",
        n_parts=N_INDEX_PARTS,
    )
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row count and return a manifest of size, checksum, shard and slot.

    The size includes a one-byte document terminator. These shards are reassigned from scratch when the shard count
    changes, so ``grown_shard`` is always null.
    """
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(manifest, N_SHARDS).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, the locations of their notices, and the most restrictive usage."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "usage", "notices"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the rules learned from labels."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = judge_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids, its four best segmentations as edits, and whether the encoding is lossless."""
    encoded = encode("text", read_vocabulary(), N_SEGMENTATIONS)
    pieces = read_table(spark, data_dir, "documents").select(
        "doc_id", encoded.alias("encoded")
    )
    return pieces.selectExpr("doc_id", "size(encoded.ids) AS n_pieces", "encoded.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report the removed spans and remaining hash."""
    return find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
        "removed_spans",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML with valid turns, and report its training spans and the repairs applied."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in training sequences of 512 to 8,192 pieces."""
    return pack(
        read_table(spark, data_dir, "documents"),
        count_pieces("text", read_vocabulary()),
    ).drop("key")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, to detect benchmark contamination in the corpus."""
    index = SignatureIndex.build(
        read_table(spark, data_dir, "documents"),
        create_scratch_dir(spark, "signature-index"),
    )
    items = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    return index.search(items, N_MATCHES).withColumnRenamed("query_id", "item_id")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens, and report how common its links are."""
    tokenizers = ByteLevelBpe(tokenizer_path(BYTE_BPE_FILE)), SentencePiece(
        tokenizer_path(PIECE_MODEL_FILE)
    )
    return LinkCensus(read_table(spark, data_dir, "documents"), *tokenizers).documents()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of documents, chosen by id checksum, are ``held_out`` of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    predictions = identify_language(docs, learn_languages(docs.where("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")
