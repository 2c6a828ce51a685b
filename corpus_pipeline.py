"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the data directory. Its result is checkpointed as
Parquet in the shared directory and read back, so losing an executor only recomputes part of one stage.
"""

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starcast.llm.dataset import read_table, read_vocabulary
from starcast.llm.exact_dedup import DigestIndex
from starcast.llm.near_dedup import drop_near_copies
from starcast.llm.packing import pack
from starcast.llm.pieces import count_pieces
from starcast.llm.quality import keep_good, learn_quality_rules
from starcast.llm.staging import stage
from starcast.llm.suffix_dedup import remove_repeats, spill_folder
from starcast.session import build_session
from starcast.workspace import create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null and empty texts) or the rules learned from the labels.

    Each row is evaluated independently on its full text, so duplicates are all kept or all dropped, regardless of
    their other columns. All columns are preserved regardless of name, and empty input returns an empty result.
    """
    return keep_good(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents on their full text, ignoring whitespace differences and treating null as empty.

    Keeps exactly one row per text, the one with the smallest id (nulls last), even if that row is duplicated. All
    columns are preserved regardless of name, and empty input returns an empty result.
    """
    return DigestIndex(spark, create_scratch_dir(spark, "digest-index")).new_documents(
        docs, batch="corpus", n_parts=2
    )


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicates, compared on full text. Texts with no words form one cluster.

    Keeps exactly one row, the one with the smallest id (nulls last), even if that row is duplicated. All columns are
    preserved regardless of name, and empty input returns an empty result.
    """
    return drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller id, and recompute ``n_chars``.

    Documents that lose all their text are dropped. Rows with a null or empty text or a null id are left as is. Rows
    that share an id, including duplicates, are not deduplicated against each other. Texts are searched in full, without
    truncation. Other columns are preserved regardless of name, and empty input returns an empty result.
    """
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every row to a training sequence, splitting very long documents into chunks.

    A null text counts as just the end-of-document token. Duplicate rows and rows with a null id are each assigned, and
    ties are broken by hash. Other columns are ignored, and empty input returns an empty result.
    """
    return pack(docs, count_pieces("text", read_vocabulary())).drop("key")


# Every stage except the last preserves its input columns.
STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_similar),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_stages(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Run the stages in order on the documents in ``data_dir``, yielding each checkpointed result."""
    # Fail fast, before the first stage, if the suffix sort has no spill directory.
    spill_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, data_dir), name)
        yield docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and deduplicate the documents, and return each remaining document's placement in a training sequence."""
    *_, placements = run_stages(spark, data_dir)
    return placements


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and plan its training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder for the cleaned documents and their placements"
    )
    args = parser.parse_args()
    *_, cleaned, placements = run_stages(build_session("starcast-corpus"), args.data)
    cleaned.write.parquet(f"{args.output}/documents.parquet")
    placements.write.parquet(f"{args.output}/placements.parquet")


if __name__ == "__main__":
    main()
