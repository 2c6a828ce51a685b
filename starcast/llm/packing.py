"""Pack documents into training sequences of several allowed lengths using best-fit bin packing."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from starcast.llm.staging import document_key, stage_with_metrics
from starcast.operators.blocks import by_block
from starcast.operators.ranking import add_row_numbers

_PLACEMENT_FIELDS = {
    "sequence_id": "bigint",
    "offset": "bigint",
    "capacity": "bigint",
    "sequence_tokens": "bigint",
}


@dataclass(frozen=True)
class SequenceLengths:
    """The allowed sequence ``capacities`` and their training cost model, measured in tokens.

    A sequence costs a fixed ``overhead`` plus its length, including padding. Attention adds a quadratic term, which
    equals the linear term at a length of ``attention_parity``.
    """

    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 128.0
    attention_parity: float = 32_768.0

    def __post_init__(self):
        if min(self.capacities, default=0) < 1:
            raise ValueError(f"capacities must be positive, not {self.capacities}")

    def cost(self, capacity: int) -> float:
        """Return the training cost of one sequence of the given capacity."""
        return self.overhead + capacity * (1 + capacity / self.attention_parity)

    def to_open(self, size: int, n_remaining: int) -> int:
        """Return the capacity that fits ``size`` at the lowest cost per token, with ``n_remaining`` tokens to pack."""
        candidates = (capacity for capacity in self.capacities if capacity >= size)
        return min(
            candidates,
            key=lambda capacity: self.cost(capacity) / min(capacity, n_remaining),
        )

    def to_close(self, size: int) -> int:
        """Return the cheapest capacity that fits ``size`` tokens."""
        return self.to_open(size, size)


def pack(
    docs: DataFrame,
    n_tokens: Column,
    lengths: SequenceLengths = SequenceLengths(),
    pool_size: int = 20_000,
) -> DataFrame:
    """Assign every document, plus an end-of-sequence (EOS) token, to a sequence. Returns one row per chunk.

    Only documents that exceed the largest capacity are split, into full chunks and a remainder. Chunks are shuffled
    into pools of ``pool_size``, each packed by ``pack_best_fit``. Each row has the ``doc_id``, the ``chunk`` index, the
    chunk's ``token_start``, ``n_tokens``, ``sequence_id`` and ``offset``, the sequence's ``capacity`` and
    ``sequence_tokens``, and the document's ``key``.

    Null or negative token counts are treated as zero, so an empty text contributes only its EOS token. Duplicate rows
    and rows with a null id are all packed. Ties are broken by a hash of id and text, so the result is independent of
    partitioning. Other columns are ignored, and empty input returns no rows.
    """
    max_capacity = max(lengths.capacities)
    size = greatest(n_tokens.cast("bigint"), lit(0)) + 1
    doc_sizes = docs.select(
        document_key(), size.alias("size"), monotonically_increasing_id().alias("copy")
    )
    doc_sizes, metrics = stage_with_metrics(
        doc_sizes, "token-counts", n_chunks=f"nvl(sum(ceil(size / {max_capacity})), 1)"
    )
    chunks = doc_sizes.selectExpr(
        "*",
        f"posexplode(sequence(0, size - 1, {max_capacity})) AS (chunk, token_start)",
    )
    chunks = chunks.selectExpr(
        "*",
        f"least(size - token_start, {max_capacity}) AS n_tokens",
        "xxhash64(key, chunk) AS draw",
    )
    chunks = add_row_numbers(chunks, [], ["draw", "n_tokens", "copy"], "nth")
    pools = chunks.selectExpr(
        "key",
        "chunk",
        "token_start",
        "n_tokens",
        "nth",
        f"int((nth - 1) div {pool_size}) block",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), ("nth", "ascending")])
        sequence_ids, offsets, capacities, token_counts = pack_best_fit(
            pool["n_tokens"].to_pylist(), lengths
        )
        placement_cols = (
            pool["block"][0].as_py() * pool_size + sequence_ids,
            offsets,
            capacities[sequence_ids],
            token_counts[sequence_ids],
        )
        return pa.table(
            [*pool.columns, *placement_cols],
            names=[*pool.column_names, *_PLACEMENT_FIELDS],
        )

    schema = pools.withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in _PLACEMENT_FIELDS.items()
        }
    ).schema
    placements = by_block(
        pools, math.ceil(metrics["n_chunks"] / pool_size)
    ).applyInArrow(pack_pool, schema)
    return placements.select(
        "key.doc_id", "chunk", "token_start", "n_tokens", *_PLACEMENT_FIELDS, "key"
    )


def pack_best_fit(
    sizes: Sequence[int], lengths: SequenceLengths
) -> tuple[np.ndarray, ...]:
    """Pack chunks, returning each chunk's sequence id and offset, and each sequence's capacity and token count.

    Each chunk goes to the open sequence, of any capacity, with the least free space that still fits it. If none fits,
    a new sequence is opened with the most cost-efficient capacity. Finally, every sequence shrinks to the cheapest
    capacity that holds its contents. For best results, pass ``sizes`` in descending order.
    """
    sequence_ids, offsets, token_counts = [], [], []
    free_sizes = []
    sequences_by_free_size = defaultdict(list)
    n_remaining = sum(sizes)
    for size in sizes:
        if (best_fit_index := bisect_left(free_sizes, size)) < len(free_sizes):
            free_size = free_sizes[best_fit_index]
            sequence_id = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        else:
            free_size = lengths.to_open(size, n_remaining)
            sequence_id = len(token_counts)
            token_counts.append(0)
        if free_size > size:
            if not sequences_by_free_size[free_size - size]:
                insort(free_sizes, free_size - size)
            sequences_by_free_size[free_size - size].append(sequence_id)
        sequence_ids.append(sequence_id)
        offsets.append(token_counts[sequence_id])
        token_counts[sequence_id] += size
        n_remaining -= size
    capacities = [lengths.to_close(token_count) for token_count in token_counts]
    return tuple(
        np.array(column, np.int64)
        for column in (sequence_ids, offsets, capacities, token_counts)
    )


def build_sequences(
    placements: DataFrame, docs: DataFrame, token_ids: Column, end_id: int, pad_id: int
) -> DataFrame:
    """Build the sequences planned by ``pack``, returning ``sequence_id``, padded ``ids`` and chunk ``offsets``."""
    ids_with_eos = array_append(coalesce(token_ids, array()), end_id)
    tokens = docs.select(document_key(), ids_with_eos.alias("ids")).dropDuplicates(
        ["key"]
    )
    chunk = expr(
        "struct(offset, slice(ids, int(token_start) + 1, int(n_tokens)) AS ids)"
    )
    sequences = placements.join(tokens, "key").groupBy(
        "sequence_id", "capacity", "sequence_tokens"
    )
    return sequences.agg(sort_array(collect_list(chunk)).alias("chunks")).selectExpr(
        "sequence_id",
        f"concat(flatten(chunks.ids), array_repeat({pad_id}, int(capacity - sequence_tokens))) AS ids",
        "chunks.offset AS offsets",
    )
