"""Count the aligned token id pairs of two tokenizers across a corpus.

A *link* connects an A token and a B token that end at the same byte offset. The *count* of an id pair is its number of
links in the whole corpus. One of two linked tokens is always a suffix of the other, so the vocabularies alone bound
the number of pairs, on the order of 100,000. The counts can therefore be sent to every task, whatever the corpus size.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from starcast.functions.matrices import pack_segments, get_segment_offsets, unpack
from starcast.llm.alignment.aligner import align
from starcast.llm.alignment.tokenizer_files import Tokenizer
from starcast.llm.arrays import offsets_of, offsets_to_segment_ids
from starcast.llm.staging import stage
from starcast.llm.texts import slices

_SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, tallies binary"
)
_AGREEMENT_SCHEMA = "n_links bigint, n_best bigint, count_sum bigint"

# Delimiters after an id in a serialized alignment: next id on the same side, start of the B side, next group, or end.
_DELIMITERS = ",", "|", ";", ""

_SLICE_BYTES = 16 << 20


class LinkCensus:
    """Link statistics for a corpus. Texts are encoded once, and only per-document pair counts are stored.

    Every row counts as a document, including duplicates and rows with a null id. Other columns are ignored. A text for
    which ``align`` returns no tokens has no links. Empty input returns empty results.

    Attributes:
        pairs: ``a_id``, ``b_id``, their ``count``, and ``is_best``: whether that count is the maximum for the B id.
    """

    def __init__(self, docs: DataFrame, a: Tokenizer, b: Tokenizer):
        self._coding = codec = _TokenPairCodec(len(a.surfaces), len(b.surfaces))

        @arrow_udf(_SUMMARY_SCHEMA)
        def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_strings = pa.array(
                [
                    f"{token_id}{delimiter}"
                    for token_id in range(codec.n_ids)
                    for delimiter in _DELIMITERS
                ],
                pa.large_binary(),
            )
            yield from (
                _summarize_alignments(alignments, codec, id_strings)
                for alignments in batches
            )

        summaries = docs.select(
            "doc_id", summarize(align("text", a, b)).alias("summary")
        )
        self._documents = stage(summaries.select("doc_id", "summary.*"), "link-tallies")
        partial_counts = self._documents.select("tallies").mapInArrow(
            codec.add_up, "pair bigint, n bigint"
        )
        counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("count"))
        counts = counts.selectExpr(
            f"int(pair div {codec.n_b}) AS a_id",
            f"int(pair % {codec.n_b}) AS b_id",
            "count",
        )
        is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
        self.pairs = stage(counts.withColumn("is_best", is_best), "link-counts")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, its token, group and link counts, and the corpus frequency of its links.

        ``n_best`` is the number of links whose pair ``is_best``, and ``count_sum`` sums the pair counts of all links.
        ``groups_sha256`` hashes the alignment, serialized as ``a1,a2|b1;a3|b2,b3``, and is empty if there are no tokens.
        """
        codec, pairs = self._coding, self.pairs.toArrow()
        pair_codes = codec.code(pairs["a_id"].to_numpy(), pairs["b_id"].to_numpy())
        pair_weights = {
            "n_best": pairs["is_best"].to_numpy(),
            "count_sum": pairs["count"].to_numpy(),
        }

        @arrow_udf(_AGREEMENT_SCHEMA)
        def compute_agreement(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pair_index = pd.Index(pair_codes)
            for packed in (
                chunk for batch in batches for chunk in slices(batch, _SLICE_BYTES)
            ):
                pair_counts, offsets = unpack(packed, codec.tally), get_segment_offsets(
                    packed, codec.tally
                )
                indices, n_links = pair_index.get_indexer(
                    pair_counts["pair"].astype(np.int64)
                ), pair_counts["n"].astype(np.int64)
                terms = {"n_links": n_links} | {
                    name: n_links * weights[indices]
                    for name, weights in pair_weights.items()
                }
                sums = [np.diff(offsets_of(term)[offsets]) for term in terms.values()]
                yield pa.StructArray.from_arrays(sums, list(terms))

        agreement_df = self._documents.withColumn(
            "agreement", compute_agreement("tallies")
        )
        return agreement_df.select(
            "doc_id", "n_a", "n_b", "n_groups", "agreement.*", "groups_sha256"
        )


class _TokenPairCodec:
    """Encodes an id pair as a single integer, and a document's link counts per pair as packed ``tally`` records."""

    def __init__(self, n_a: int, n_b: int):
        self.n_b = n_b
        self.n_ids = max(n_a, n_b)
        self._n_pairs = n_a * n_b
        self.tally = np.dtype(
            [("pair", np.min_scalar_type(self._n_pairs)), ("n", np.uint32)]
        )

    def code(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        """Encode each id pair as a single integer."""
        return a_ids.astype(np.int64) * self.n_b + b_ids

    def tallies(self, pair_codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Pack each document's pair counts into one binary value. ``offsets`` delimits the documents."""
        unique_keys, counts = np.unique(
            offsets_to_segment_ids(offsets) * self._n_pairs + pair_codes,
            return_counts=True,
        )
        records = np.rec.fromarrays(
            [unique_keys % self._n_pairs, counts], dtype=self.tally
        )
        return pack_segments(
            records,
            np.searchsorted(unique_keys, np.arange(len(offsets) - 1) * self._n_pairs),
        )

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate ``tallies`` across documents, so each task emits only a few rows per frequent pair."""
        for packed in (
            chunk
            for batch in batches
            for chunk in slices(batch["tallies"], _SLICE_BYTES)
        ):
            pair_counts = unpack(packed, self.tally)
            table = pa.table(
                {name: pair_counts[name].astype(np.int64) for name in ("pair", "n")}
            )
            sums = table.group_by("pair", use_threads=False).aggregate([("n", "sum")])
            yield from pa.table({"pair": sums["pair"], "n": sums["n_sum"]}).to_batches()


def _summarize_alignments(
    alignments: pa.StructArray, codec: _TokenPairCodec, id_strings: pa.Array
) -> pa.StructArray:
    """Compute the ``_SUMMARY_SCHEMA`` fields. Positions here are relative to the whole batch, not to each alignment."""
    a_ids, b_ids, a_stops, b_stops = (
        alignments.field(name) for name in ("a_ids", "b_ids", "a_stops", "b_stops")
    )
    sizes = [
        lists.value_lengths().to_numpy().astype(np.int64)
        for lists in (a_ids, b_ids, a_stops)
    ]
    a_offsets, b_offsets, group_offsets = map(offsets_of, sizes)
    a_ids, b_ids = a_ids.flatten().to_numpy(), b_ids.flatten().to_numpy()
    a_stops = a_stops.flatten().to_numpy() + np.repeat(a_offsets[:-1], sizes[2])
    b_stops = b_stops.flatten().to_numpy() + np.repeat(b_offsets[:-1], sizes[2])

    pair_counts = codec.tallies(
        codec.code(a_ids[a_stops - 1], b_ids[b_stops - 1]), group_offsets
    )
    digests = _compute_digests(
        _interleave(a_ids, a_stops, b_ids, b_stops), a_offsets + b_offsets, id_strings
    )
    names = [field.split()[0] for field in _SUMMARY_SCHEMA.split(",")]
    return pa.StructArray.from_arrays([*sizes, digests, pair_counts], names)


def _interleave(
    a_ids: np.ndarray, a_stops: np.ndarray, b_ids: np.ndarray, b_stops: np.ndarray
) -> np.ndarray:
    """Return each group's A ids followed by its B ids, encoded as ``4 * id`` plus the trailing delimiter's index."""
    group_stops = a_stops + b_stops
    side_stops = group_stops - np.diff(b_stops, prepend=0)
    is_side_switch = np.zeros(len(a_ids) + len(b_ids) + 1, bool)
    is_side_switch[side_stops] = is_side_switch[group_stops] = True
    is_b = np.logical_xor.accumulate(is_side_switch[:-1])
    tagged_ids = np.empty(len(is_b), np.int32)
    tagged_ids[np.flatnonzero(~is_b)], tagged_ids[np.flatnonzero(is_b)] = (
        len(_DELIMITERS) * a_ids,
        len(_DELIMITERS) * b_ids,
    )
    tagged_ids[side_stops - 1] += _DELIMITERS.index("|")
    tagged_ids[group_stops - 1] += _DELIMITERS.index(";")
    return tagged_ids


def _compute_digests(
    tagged_ids: np.ndarray, offsets: np.ndarray, id_strings: pa.Array
) -> pa.Array:
    """Return the SHA-256 of each document's serialized ``tagged_ids``, omitting the final delimiter."""
    tagged_ids[offsets[1:][np.diff(offsets) > 0] - 1] += _DELIMITERS.index(
        ""
    ) - _DELIMITERS.index(";")
    _, starts, text = id_strings.take(tagged_ids).buffers()
    starts, text = np.frombuffer(starts, np.int64)[offsets].tolist(), memoryview(
        text or b""
    )
    digests = [
        hashlib.sha256(text[start:stop]).hexdigest() if start < stop else ""
        for start, stop in pairwise(starts)
    ]
    return pa.array(digests, pa.string())
