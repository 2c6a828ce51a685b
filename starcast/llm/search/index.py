"""Build and search a persistent signature index of a corpus.

Building reads the texts once and shuffles only each block's vocabulary. Searching never shuffles the index: queries
are sent to the blocks in batches of bounded size, and each task returns at most ``k`` hits per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.search.blocks import BLOCK_SCHEMA, build_block
from starcast.llm.search.scan import HIT_SCHEMA, TopKScan
from starcast.llm.search.scoring import Bm25, tokenize_terms
from starcast.llm.staging import stage, stage_with_metrics
from starcast.llm.texts import per_text, slices

BLOCK_BYTES = 2 << 20

# Number of query terms handled in one pass over the index. These are the only data sent to every task.
BATCH_TERMS = 200_000

# Each block is one row of several megabytes. By default, Parquet buffers 100 rows before checking the size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class SignatureIndex:
    """An index stored at ``path``, consisting of document ``blocks`` and the document frequencies of its ``terms``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, block_bytes: int = BLOCK_BYTES
    ) -> SignatureIndex:
        """Index full texts into a new directory, with about ``block_bytes`` of text per block.

        The block size does not affect search results. Every row is a document, including duplicates and rows with a
        null id. Texts that are null, empty or contain no terms are skipped. Other columns are ignored, and an empty
        DataFrame produces an index that returns no hits.
        """

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offset = 0
                for texts in slices(batch["text"], block_bytes):
                    yield build_block(batch["doc_id"].slice(offset, len(texts)), texts)
                    offset += len(texts)

        index = cls(docs.sparkSession, path)
        input_df = docs.select(col("doc_id").cast("bigint"), "text")
        blocks = input_df.mapInArrow(build_blocks, from_arrow_schema(BLOCK_SCHEMA))
        blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/blocks")
        doc_freqs = index.blocks.select(
            inline(arrays_zip("terms", "n_holding")).alias("term", "n_holding")
        )
        doc_freqs.groupBy("term").agg(
            F.sum("n_holding").alias("n_holding")
        ).write.parquet(f"{path}/terms")
        return index

    @property
    def blocks(self) -> DataFrame:
        """The index blocks, one per row."""
        return self.spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(
            f"{self.path}/blocks"
        )

    @property
    def terms(self) -> DataFrame:
        """The vocabulary: each UTF-8 encoded ``term`` with its document frequency, ``n_holding``."""
        return self.spark.read.schema("term binary, n_holding bigint").parquet(
            f"{self.path}/terms"
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        scoring: Bm25 = Bm25(),
        batch_terms: int = BATCH_TERMS,
    ) -> DataFrame:
        """Return the top ``k`` documents as ``rank, doc_id, score`` for each integer ``query_id`` and its ``text``.

        Results match exhaustive scoring. Only positive scores are returned, with ties broken by ascending ``doc_id``,
        nulls last. Rows with the same ``query_id``, including null, are merged into one query of their distinct
        terms. Queries that are null, empty or contain no indexed term have no hits. Other columns are ignored.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        n_blocks, n_documents, total_length = self.blocks.selectExpr(
            "count(*)",
            "nvl(sum(size(lengths)), 0)",
            "sum(aggregate(lengths, 0L, (total, length) -> total + length))",
        ).first()
        query_terms = _extract_query_terms(queries).join(self.terms, "term")
        query_terms = query_terms.select(
            "query_id",
            "term",
            scoring.weight(col("n_holding"), n_documents).alias("weight"),
        )
        query_terms, metrics = stage_with_metrics(
            query_terms.where("weight > 0"), "query-terms"
        )

        n_batches = max(1, math.ceil(metrics["n"] / batch_terms))
        hits = []
        for batch_id in range(n_batches):
            batch = (
                query_terms.where(f"pmod(xxhash64(query_id), {n_batches}) = {batch_id}")
                .toArrow()
                .sort_by("query_id")
            )
            scan = TopKScan(batch, k, scoring, n_documents, total_length)
            batch_hits = self.blocks.drop("n_holding").mapInArrow(
                scan.hits, from_arrow_schema(HIT_SCHEMA)
            )
            hits.append(stage(batch_hits, "hits"))

        # Every task can return k hits per query, so take the top k per salt bucket before the final ranking.
        salt = pmod(F.hash("doc_id"), lit(math.isqrt(n_blocks) + 1))
        salted_hits = reduce(DataFrame.union, hits).withColumn("heat", salt)
        return _best(_best(salted_hits, k, "query_id", "heat"), k, "query_id").select(
            "query_id", "rank", "doc_id", "score"
        )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        terms = tokenize_terms(texts)
        return pa.ListArray.from_arrays(
            terms.offsets, terms.distinct.cast(pa.binary()).take(terms.codes)
        )

    terms = explode(per_text(tokenize, pa.list_(pa.binary()), "text")).alias("term")
    return queries.select(col("query_id").cast("bigint"), terms).distinct()


def _best(hits: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(f"rank <= {k}")
