"""Index blocks: a few thousand documents each, with their signatures and exact term frequencies for rescoring."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    changes,
    offsets_of,
    offsets_to_segment_ids,
    concat_ranges,
    flags_to_offsets,
    stable_argsort,
)
from starcast.llm.search.scoring import tokenize_terms
from starcast.llm.search.signatures import (
    BitSlicedSignatures,
    count_levels_reached,
    signature_bits,
)
from starcast.llm.texts import TextBuffer, hash_spans

# Each document has ``n_terms`` entries in the packed ``codes``: its distinct terms, as ascending indices into ``terms``.
BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "slices": pa.list_(
            pa.struct({"packed": pa.binary(), "n_documents": pa.int32()})
        ),
        "terms": pa.list_(pa.binary()),
        "n_holding": pa.list_(pa.int32()),
        "n_terms": pa.list_(pa.int64()),
        "codes": pa.binary(),
        "counts": pa.binary(),
    }
)


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return the hash that identifies each term in the signatures."""
    term_buffer = TextBuffer.of(terms, ending=b"")
    return hash_spans(
        term_buffer.data, term_buffer.offsets[:-1], term_buffer.offsets[1:]
    )


def build_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build one ``BLOCK_SCHEMA`` row from the documents that contain a term, or an empty batch if none do."""
    terms = tokenize_terms(texts)
    if not len(terms.codes):
        return pa.RecordBatch.from_pylist([], BLOCK_SCHEMA)
    postings, counts = np.unique(
        offsets_to_segment_ids(terms.offsets) << 32 | terms.codes, return_counts=True
    )
    offsets = flags_to_offsets(changes(postings >> 32))
    n_levels = count_levels_reached(counts)
    n_bits = signature_bits(np.add.reduceat(n_levels, offsets[:-1]))

    doc_order = stable_argsort(n_bits)
    doc_indices = postings[offsets[doc_order]] >> 32
    n_terms = np.diff(offsets)[doc_order]
    n_bits = n_bits[doc_order]
    posting_order = concat_ranges(offsets[doc_order], n_terms)
    offsets = offsets_of(n_terms)
    codes = postings[posting_order].astype(np.uint32)
    counts = counts[posting_order]
    n_levels = n_levels[posting_order]

    hashes, slices = hash_terms(terms.distinct), []
    for start, stop in pairwise(flags_to_offsets(changes(n_bits))):
        group = slice(offsets[start], offsets[stop])
        signatures = BitSlicedSignatures.build(
            n_bits[start],
            offsets_to_segment_ids(offsets[start : stop + 1]),
            hashes[codes[group]],
            n_levels[group],
        )
        slices.append((signatures.bits.tobytes(), signatures.n_documents))
    list_columns = {
        "doc_ids": doc_ids.take(doc_indices),
        "lengths": np.diff(terms.offsets)[doc_indices],
        "terms": terms.distinct.cast(pa.binary()),
        "n_holding": np.bincount(codes),
        "n_terms": n_terms,
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    row |= {
        "slices": [slices],
        "codes": [_pack_uints(codes)],
        "counts": [_pack_uints(counts)],
    }
    return pa.record_batch(row, BLOCK_SCHEMA)


class IndexBlock:
    """A stored block, deserialized for searching. Documents are addressed by their index in ``doc_ids``."""

    def __init__(self, row: pa.StructScalar):
        self.doc_ids: pa.Array = row["doc_ids"].values
        self.lengths: np.ndarray = row["lengths"].values.to_numpy()
        self._slices = [
            BitSlicedSignatures.read(**serialized)
            for serialized in row["slices"].as_py()
        ]
        self._terms = row["terms"].values
        doc_indices = offsets_to_segment_ids(
            offsets_of(row["n_terms"].values.to_numpy())
        )
        codes, self._counts = (
            _unpack_uints(row[name].as_buffer(), len(doc_indices))
            for name in ("codes", "counts")
        )
        self._postings = doc_indices << 32 | codes

    def levels(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return ``BitSlicedSignatures.levels`` for all documents in the block."""
        return np.hstack(
            [signatures.levels(term_hashes) for signatures in self._slices]
        )

    def codes_of(self, terms: pa.Array) -> np.ndarray:
        """Return each term's dictionary code in this block. Unknown terms get a code that matches no document."""
        return (
            pc.index_in(terms, value_set=self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
        )

    def counts(self, doc_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the term frequency for each (document, term code) pair."""
        lookup_keys = doc_indices << 32 | codes
        positions = np.searchsorted(self._postings, lookup_keys).clip(
            max=len(self._postings) - 1
        )
        return np.where(
            self._postings[positions] == lookup_keys, self._counts[positions], 0
        ).astype(np.int64)


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialize unsigned integers using the smallest dtype that fits the maximum, usually one or two bytes."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpack_uints(packed: pa.Buffer, n_values: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // n_values}")
