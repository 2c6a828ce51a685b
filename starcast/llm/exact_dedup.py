"""Exact deduplication against a persistent index of text digests, using only DataFrame functions.

The index consists of a few identically bucketed Parquet *segments*, each with one file per bucket, sorted by digest.
Incoming digests are sort-merge joined against these files in their stored order, so the index is scanned once and never
shuffled or sorted, regardless of its size. Digests not yet in the index are written as a new segment.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from starcast.llm.staging import (
    document_key,
    filter_kept_documents,
    set_conf_if_unset,
    stage,
    stage_with_metrics,
)
from starcast.sources import files

# Matches any run of whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_ENTRY_SCHEMA = "digest binary, keep_id bigint, batch string"
_MIN_BUCKETS = 16
_DIGESTS_PER_BUCKET = 2_000_000
_MAX_SEGMENTS = 8


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the text after collapsing ASCII whitespace to single spaces. Null is treated as empty."""
    return unhex(
        sha2(
            regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "),
            256,
        )
    )


@dataclass(frozen=True)
class IndexLayout:
    """Metadata for one ``version`` of an index: its ``n_buckets`` and the entry count of each of its ``segments``."""

    version: int
    n_buckets: int
    segments: dict[str, int]


@dataclass(frozen=True)
class DigestIndex:
    """A digest index at ``path`` with at least ``min_buckets``. It adds buckets as it grows and compacts small segments.

    Each entry records the batch and document in which a text first appeared, and segments are committed atomically.
    Retrying a batch after a failure is therefore idempotent. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    min_buckets: int = _MIN_BUCKETS

    def add(self, docs: DataFrame, batch: str, n_parts: int = 1) -> DataFrame:
        """Index a batch of documents. Returns ``doc_id, keep_id, group_size, kept, digest, key`` for each row.

        The batch is processed in ``n_parts`` ascending ``doc_id`` ranges, each deduplicated against everything indexed
        before it. This limits the work lost on failure and does not affect the result.

        One row is kept per ``text_digest``: the row from an earlier batch if there is one, otherwise the row with the
        smallest ID, nulls last. Among identical rows, exactly one is ``kept``. ``group_size`` is the number of rows in
        the batch with that text. The full text is hashed, other columns are ignored, and an empty batch adds nothing.
        """
        digests = docs.select(document_key(), text_digest("text").alias("digest"))
        quantiles = ", ".join(f"{(part + 1) / n_parts}D" for part in range(n_parts))
        digests, metrics = stage_with_metrics(
            digests.withColumn("row", monotonically_increasing_id()),
            "digests",
            last_ids=f"nvl(percentile_approx(key.doc_id, array({quantiles})), array())",
        )
        part = sum(
            (
                expr(f"int(nvl(key.doc_id > {last_id}, true))")
                for last_id in metrics["last_ids"][:-1]
            ),
            lit(0),
        )
        self._make_room(metrics["n"])
        for part_index in range(n_parts):
            self._append(
                self.unseen(
                    digests.where(part == part_index).select("digest", "key.doc_id"),
                    batch,
                )
            )

        groups = digests.groupBy("digest").agg(
            F.min(struct("key", "row")).alias("first"), count("*").alias("size")
        )
        owners = stage(self._with_owners(groups), "digest-owners")
        is_owner = (col("owner.batch") == batch) & col("owner.keep_id").eqNullSafe(
            col("key.doc_id")
        )
        is_kept = is_owner & (col("row") == col("first.row"))
        return digests.join(owners, "digest").select(
            "key.doc_id",
            "owner.keep_id",
            col("size").alias("group_size"),
            is_kept.alias("kept"),
            "digest",
            "key",
        )

    def new_documents(self, docs: DataFrame, batch: str, n_parts: int = 1) -> DataFrame:
        """Index a batch with ``add`` and return its deduplicated rows with all their columns."""
        return filter_kept_documents(docs, self.add(docs, batch, n_parts))

    def unseen(self, digests: DataFrame, batch: str) -> DataFrame:
        """Return index entries for the ``digest, doc_id`` rows not yet indexed, using sort-merge anti-joins."""
        entries = digests.groupBy("digest").agg(
            F.min("doc_id").alias("keep_id"), lit(batch).alias("batch")
        )
        entries = entries.repartition(self.layout().n_buckets, "digest")
        return reduce(
            lambda acc, segment: acc.join(segment, "digest", "left_anti"),
            self.segments(),
            entries,
        )

    def compact(self, n_buckets: int | None = None) -> None:
        """Merge all segments into one, optionally changing the bucket count. The old files are not deleted."""
        layout = self.layout()
        self._merge(list(layout.segments), n_buckets or layout.n_buckets)

    def layout(self) -> IndexLayout:
        """Return the current layout. Directories under ``segments`` that it does not reference are no longer read."""
        if latest_path := files.last_glob_match(
            self.spark, f"{self.path}/layouts/*.json"
        ):
            return IndexLayout(**json.loads(files.read_text(self.spark, latest_path)))
        return IndexLayout(0, self.min_buckets, {})

    def segments(self, names: list[str] | None = None) -> list[DataFrame]:
        """Read the named segments (default: all) as ``digest, keep_id, batch`` rows, ready for a sort-merge join."""
        set_conf_if_unset(
            self.spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"
        )
        layout = self.layout()
        return [
            self._read(name, layout.n_buckets)
            for name in (layout.segments if names is None else names)
        ]

    def _with_owners(self, groups: DataFrame) -> DataFrame:
        """Look up each digest across all segments and add its index entry as the ``owner`` column."""
        result = groups.repartition(self.layout().n_buckets, "digest")
        result = result.withColumn(
            "owner", expr("CAST(NULL AS struct<keep_id: bigint, batch: string>)")
        )
        for segment in self.segments():
            joined = result.join(
                segment.selectExpr("digest", "struct(keep_id, batch) AS entry"),
                "digest",
                "left",
            )
            result = joined.withColumn("owner", coalesce("owner", "entry")).drop(
                "entry"
            )
        return result

    def _make_room(self, n_rows: int) -> None:
        """Rebucket the index to twice the required capacity if adding ``n_rows`` would exceed the target bucket size."""
        layout = self.layout()
        required_buckets = math.ceil(
            (n_rows + sum(layout.segments.values())) / _DIGESTS_PER_BUCKET
        )
        if required_buckets > layout.n_buckets:
            self.compact(2 * required_buckets)

    def _append(self, entries: DataFrame) -> None:
        layout = self._publish(entries, self.layout().n_buckets, replaced=[])
        if len(layout.segments) > _MAX_SEGMENTS:
            self._merge(
                sorted(layout.segments, key=layout.segments.get)[: _MAX_SEGMENTS // 2],
                layout.n_buckets,
            )

    def _merge(self, names: list[str], n_buckets: int) -> None:
        entries = self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *map(self._folder, names)
        )
        self._publish(
            entries.repartition(n_buckets, "digest"), n_buckets, replaced=names
        )

    def _publish(
        self, entries: DataFrame, n_buckets: int, replaced: list[str]
    ) -> IndexLayout:
        """Commit entries, already partitioned by bucket, as a new segment that supersedes the ``replaced`` segments."""
        name = uuid.uuid4().hex
        observation = Observation()
        previous_layout = self.layout()
        writer = (
            entries.observe(observation, count("*").alias("n"))
            .write.bucketBy(n_buckets, "digest")
            .sortBy("digest")
        )
        writer.saveAsTable(f"starcast_{name}", "parquet", path=self._folder(name))
        self.spark.sql(f"DROP TABLE starcast_{name}")

        sizes = (
            previous_layout.segments
            | {name: observation.get["n"]}
            | dict.fromkeys(replaced, 0)
        )
        layout = IndexLayout(
            previous_layout.version + 1,
            n_buckets,
            {segment: n for segment, n in sizes.items() if n},
        )
        path = f"{self.path}/layouts/{layout.version:012d}.json"
        files.write_text_atomically(
            self.spark,
            path,
            json.dumps(asdict(layout)),
            f"{self.path}/layouts/{name}.draft",
        )
        return layout

    def _read(self, name: str, n_buckets: int) -> DataFrame:
        """Read a segment through a short-lived table, because Spark gets bucketing metadata only from its catalog.

        The table is external, so its files and the query plan remain valid after it is dropped.
        """
        table = f"starcast_{uuid.uuid4().hex}"
        location = self._folder(name).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        segment = self.spark.table(table).hint("merge")
        self.spark.sql(f"DROP TABLE {table}")
        return segment

    def _folder(self, name: str) -> str:
        return files.qualify_path(self.spark, f"{self.path}/segments/{name}")
