"""Use the suffix array of one shard of passages to find the windows that occur in no earlier document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import changes, flags_to_offsets
from starcast.llm.suffix_dedup.disk import SpillConfig, ExternalSorter, memory_map
from starcast.llm.suffix_dedup.induced_sort import DiskText, iter_sorted_suffixes
from starcast.llm.texts import SEPARATOR, TextBuffer

ORIGINALS_SCHEMA = "passage bigint, doc_id bigint, skip bigint, n_windows bigint"

_WINDOW_DTYPE = np.dtype([("position", np.int64)])


def original_windows(
    passages: Iterator[pa.RecordBatch], length: int, disk: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of ``length``-byte windows that occur in no passage with a smaller ``doc_id``.

    Each input row has a ``passage`` id, a ``doc_id`` and its ``bytes``. The shard is processed in blocks and is never
    fully loaded into memory.
    """
    with disk.new_file() as ids_file, disk.new_file() as offsets_file:

        def iter_text_blocks() -> Iterator[np.ndarray]:
            n_bytes = 0
            for batch in passages:
                texts = TextBuffer.of(batch["bytes"], SEPARATOR)
                ids_file.write(
                    np.column_stack([batch["passage"], batch["doc_id"]]).tobytes()
                )
                offsets_file.write((n_bytes + texts.offsets[1:]).tobytes())
                n_bytes += len(texts.data)
                yield texts.data

        offsets_file.write(np.int64(0).tobytes())
        text = DiskText.of_bytes(iter_text_blocks(), disk, depth=length)
        passage_ids, doc_ids = memory_map(ids_file, np.int64).reshape(-1, 2).T
        offsets = memory_map(offsets_file, np.int64)

    def find_valid_windows(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the positions whose window fits within its passage, and those passages' indices."""
        passage_indices = np.searchsorted(offsets, positions, "right") - 1
        valid = np.flatnonzero(positions + length < offsets[passage_indices + 1])
        return valid, passage_indices[valid]

    # Identical windows are adjacent in the suffix array. In each group, the originals are those with the smallest
    # doc_id. A group may continue in the next block, so its candidates so far, all from one document, are carried over.
    originals = ExternalSorter(_WINDOW_DTYPE, "position", disk)
    pending = np.empty(0, np.int64)
    for suffixes in iter_sorted_suffixes(text):
        positions = np.concatenate([pending, suffixes["position"]])
        is_group_start = np.concatenate(
            [np.zeros(len(pending), bool), suffixes["common"] < length, [False]]
        )
        is_unique = is_group_start[:-1] & is_group_start[1:]
        group_ids = np.cumsum(is_group_start[:-1])
        valid, source_ids = find_valid_windows(
            positions[grouped := np.flatnonzero(~is_unique)]
        )
        grouped = grouped[valid]
        source_ids = doc_ids[source_ids]
        runs = flags_to_offsets(changes(group_ids[grouped]))
        earliest = grouped[
            source_ids
            == np.repeat(np.minimum.reduceat(source_ids, runs[:-1]), np.diff(runs))
        ]
        resolved, pending = np.split(
            positions[earliest], [np.searchsorted(group_ids[earliest], group_ids[-1])]
        )
        originals.add(
            np.concatenate([positions[is_unique], resolved]).view(_WINDOW_DTYPE)
        )
    originals.add(pending.view(_WINDOW_DTYPE))

    for windows in originals.drain():
        valid, passage_indices = find_valid_windows(windows["position"])
        runs = flags_to_offsets(
            changes(windows["position"][valid] - np.arange(len(valid)))
        )
        starts, passage_indices = (
            windows["position"][valid[runs[:-1]]],
            passage_indices[runs[:-1]],
        )
        columns = (
            passage_ids[passage_indices],
            doc_ids[passage_indices],
            starts - offsets[passage_indices],
            np.diff(runs),
        )
        yield pa.record_batch(
            list(columns), names=["passage", "doc_id", "skip", "n_windows"]
        )
