"""Spark job for substring deduplication: shard the passages, suffix-sort each shard, and remove duplicate spans."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm.staging import stage, stage_with_metrics
from starcast.llm.suffix_dedup.disk import SpillConfig
from starcast.llm.suffix_dedup.passages import WindowRouter
from starcast.llm.suffix_dedup.shards import ORIGINALS_SCHEMA, original_windows
from starcast.llm.texts import slices
from starcast.sources import files
from starcast.workspace import (
    compute_partition_count,
    create_scratch_dir,
    compute_task_count,
)

SPILL_DIR_CONF_KEY = "spark.starcast.spill.dir"

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_TOTAL_BYTES_SQL = "nvl(sum(octet_length(bytes)), 0)"
_MAX_LENGTH = 1000
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"removed_spans": pa.list_(_SPAN_TYPE), "remaining": pa.binary()}
)


@dataclass(frozen=True)
class RepeatSizes:
    """Partitioning settings. None of them affects the result.

    Attributes:
        block_bytes: bytes of text scanned for anchors per block.
        shard_bytes: average bytes of passages sorted per task. Larger shards use more disk, not more memory.
        crowd: skew threshold; an anchor with more occurrences than this is salted across several shards.
        fan_out: maximum number of blocks that one block sends anchors to.
    """

    block_bytes: int = 6 << 20
    shard_bytes: int = 2 << 20
    crowd: int = 4096
    fan_out: int = 10_000


def find_repeats(
    docs_df: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    sizes: RepeatSizes = RepeatSizes(),
) -> DataFrame:
    """Add each document's maximal duplicate UTF-8 byte ranges as ``removed_spans``, and the rest as ``remaining``.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs in a document with a smaller
    ``doc_id``. Windows are matched against the original input and never cross documents. With ``whole_characters``,
    spans are expanded to character boundaries so that the remaining bytes are valid UTF-8.

    Every row is returned. Null text is treated as empty, and texts are never truncated. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from matching.
    Existing ``removed_spans`` and ``remaining`` columns are replaced, and empty input produces empty output.
    """
    if not 1 <= length <= _MAX_LENGTH:
        raise ValueError(f"length must be from 1 to {_MAX_LENGTH}, not {length}")
    keyed_df = docs_df.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        struct("*").dropFields("removed_spans", "remaining").alias("row"),
    )
    content = coalesce("row.text", lit("")).cast("binary")
    segments_df = keyed_df.select(
        *_DOCUMENT_KEY_COLUMNS,
        lit(0).cast("bigint").alias("start"),
        content.alias("bytes"),
    )
    boundaries_df = _find_repeat_boundaries(
        segments_df.where("doc_id IS NOT NULL"), length, sizes
    )
    removal_result = _cut(content, col("borders"), length, whole_characters)
    return (
        keyed_df.join(boundaries_df, _DOCUMENT_KEY_COLUMNS, "left")
        .select("row", removal_result.alias("cut"))
        .select("row.*", "cut.*")
    )


def remove_repeats(
    docs_df: DataFrame, length: int = 50, sizes: RepeatSizes = RepeatSizes()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, dropping documents whose text is removed entirely."""
    input_df = docs_df.select("doc_id", "text", struct("*").alias("document"))
    annotated_df = find_repeats(input_df, length, whole_characters=True, sizes=sizes)
    is_unchanged = size("removed_spans") == 0
    text = when(is_unchanged, col("text")).otherwise(col("remaining").cast("string"))
    retained_df = annotated_df.where(is_unchanged | (F.length("remaining") > 0))
    return retained_df.select(
        col("document").withField("text", text).alias("document")
    ).select("document.*")


def _find_repeat_boundaries(
    segments_df: DataFrame, length: int, sizes: RepeatSizes
) -> DataFrame:
    """Return the boundaries of each document's duplicate windows as sorted sweep-line events in ``borders``.

    An event is encoded as twice its position, plus one if it increments the count. Every routed window is counted as
    a duplicate, then subtracted if its shard has no earlier occurrence. Windows subtracted by a salted shard may
    still have duplicates in other shards. These are few, and a second pass routes them by a hash of the full window.
    """
    doc_stats_df = segments_df.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.count("*").alias("n"), F.max(octet_length("bytes")).alias("size")
    )
    n_bytes, has_duplicates = doc_stats_df.selectExpr(
        "nvl(sum(size), 0)", "max(n) > 1"
    ).first()
    segments_df = segments_df.distinct() if has_duplicates else segments_df
    disk = SpillConfig(spill_folder(segments_df.sparkSession))

    router = WindowRouter(length, max(1, 2 * length // 3 - 1), n_bytes, sizes.crowd)
    routed_df, originals_df, unresolved_bytes = _sort_passages(
        segments_df, router, sizes, disk
    )
    event_dfs = [_edges(routed_df, rising=True), _edges(originals_df, rising=False)]
    if unresolved_bytes:
        unresolved_df = originals_df.where("bytes IS NOT NULL").select(
            segments_df.columns
        )
        routed_df, originals_df, _ = _sort_passages(
            unresolved_df,
            WindowRouter(length, length, unresolved_bytes, sys.maxsize),
            sizes,
            disk,
        )
        event_dfs += [
            _edges(routed_df, rising=True),
            _edges(originals_df, rising=False),
        ]
    boundaries_df = (
        reduce(DataFrame.union, event_dfs)
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list("border")))
    )
    return stage(boundaries_df.toDF(*_DOCUMENT_KEY_COLUMNS, "borders"), "borders")


def _sort_passages(
    segments_df: DataFrame, router: WindowRouter, sizes: RepeatSizes, disk: SpillConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Return the routed window runs, the runs that are first occurrences in their shard, and the unresolved byte count.

    First occurrences from salted shards are unresolved, and only those rows keep their ``bytes``.
    """
    spark = segments_df.sparkSession
    overlap = router.length - 1
    n_blocks = compute_partition_count(
        router.n_bytes, sizes.block_bytes, spark.sparkContext.defaultParallelism
    )
    passages_df = router.passages(segments_df, n_blocks, sizes.fan_out).withColumns(
        {"passage": xxhash64("bytes"), "n_windows": octet_length("bytes") - overlap}
    )
    passages_df = stage(passages_df, "passages")

    # Deduplicate identical passages so that each is sorted only once, under its smallest doc_id.
    distinct_df = passages_df.groupBy("bytes", "passage", "route", "n_salts").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_df, distinct_metrics = stage_with_metrics(
        distinct_df, "distinct-passages", n_bytes=_TOTAL_BYTES_SQL
    )
    n_shards = compute_task_count(spark, distinct_metrics["n_bytes"], sizes.shard_bytes)
    shard_id = pmod(F.hash("route", pmod("passage", "n_salts")), lit(n_shards))
    sort_shard = partial(original_windows, length=router.length, disk=disk)
    runs_df = distinct_df.repartitionById(n_shards, shard_id).mapInArrow(
        sort_shard, ORIGINALS_SCHEMA
    )

    locations_df = passages_df.selectExpr(
        *_DOCUMENT_KEY_COLUMNS,
        "passage",
        "start",
        "if(n_salts > 1, bytes, NULL) AS bytes",
    )
    originals_df = locations_df.join(runs_df, ["passage", "doc_id"]).selectExpr(
        *_DOCUMENT_KEY_COLUMNS,
        "start + skip AS start",
        "n_windows",
        f"substring(bytes, skip + 1, n_windows + {overlap}) AS bytes",
    )
    originals_df, unresolved_metrics = stage_with_metrics(
        originals_df, "original-windows", n_bytes=_TOTAL_BYTES_SQL
    )
    return passages_df, originals_df, unresolved_metrics["n_bytes"]


def _edges(runs_df: DataFrame, rising: bool) -> DataFrame:
    events_sql = (
        f"array(2 * start + {int(rising)}, 2 * (start + n_windows) + {int(not rising)})"
    )
    return runs_df.selectExpr(
        *_DOCUMENT_KEY_COLUMNS, f"explode({events_sql}) AS border"
    )


def spill_folder(spark: SparkSession) -> str:
    """Return the configured spill directory for the shards' queues, defaulting to a shared scratch directory."""
    if configured_dir := spark.conf.get(SPILL_DIR_CONF_KEY, None):
        return configured_dir
    scratch_dir = files.qualify_path(spark, create_scratch_dir(spark, "spill"))
    if not scratch_dir.startswith("file:"):
        raise ValueError(
            f"tasks cannot open {scratch_dir} as a folder; set {SPILL_DIR_CONF_KEY} to one that executors mount"
        )
    return scratch_dir.removeprefix("file:")


def _cut(
    content: Column, boundaries: Column, length: int, whole_characters: bool
) -> Column:
    def remove_spans(text: bytes, doc_boundaries: pa.ListScalar) -> tuple[list, bytes]:
        spans = []
        for start, stop in _iter_repeated_runs(
            doc_boundaries.values.to_numpy().tolist() if doc_boundaries.is_valid else []
        ):
            stop += length - 1
            if whole_characters:
                start, stop = _snap_to_char_boundary(
                    text, start, -1
                ), _snap_to_char_boundary(text, stop, 1)
            if spans and start <= spans[-1][1]:
                start, _ = spans.pop()
            spans.append((start, stop))
        gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
        return spans, b"".join(text[start:stop] for (_, start), (stop, _) in gaps)

    def remove_spans_in_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_boundaries in batches:
            boundaries_iter = iter(batch_boundaries)
            for chunk in slices(texts):
                yield pa.array(
                    list(map(remove_spans, chunk.to_pylist(), boundaries_iter)),
                    _REMOVAL_RESULT_TYPE,
                )

    # Marked as nondeterministic so that Spark does not evaluate the UDF again for a filter on its result.
    return arrow_udf(
        remove_spans_in_batches, from_arrow_type(_REMOVAL_RESULT_TYPE)
    ).asNondeterministic()(content, boundaries)


def _iter_repeated_runs(boundaries: list[int]) -> Iterator[tuple[int, int]]:
    count = 0
    for boundary, next_boundary in pairwise(boundaries):
        count += 1 if boundary % 2 else -1
        if count > 0 and next_boundary // 2 > boundary // 2:
            yield boundary // 2, next_boundary // 2


def _snap_to_char_boundary(text: bytes, position: int, direction: int) -> int:
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += direction
    return position
