"""External-memory queues and arrays that spill to disk when they exceed a task's memory."""

from __future__ import annotations

import heapq
import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from starcast.llm.arrays import changes, flags_to_offsets, stable_argsort


@dataclass(frozen=True)
class SpillConfig:
    """A task's spill directory, block size in records, and per-queue memory limit in bytes."""

    folder: str
    block: int = 1 << 16
    queue_bytes: int = 32 << 20

    def new_file(self) -> BinaryIO:
        """Create an anonymous temporary file that is deleted when it is closed or its process dies."""
        return tempfile.TemporaryFile(dir=self.folder)

    def array(self, blocks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
        """Concatenate the blocks into a read-only memory-mapped array."""
        with self.new_file() as file:
            file.writelines(
                block.astype(dtype, copy=False).tobytes() for block in blocks
            )
            return memory_map(file, dtype)


def memory_map(file: BinaryIO, dtype: np.dtype) -> np.ndarray:
    """Memory-map a file's contents as an array that stays valid after the file is closed."""
    file.flush()
    return (
        np.asarray(np.memmap(file, dtype, "r")) if file.tell() else np.empty(0, dtype)
    )


class ExternalPriorityQueue:
    """A priority queue of fixed-size records, dequeued in blocks. Records of equal priority are in FIFO order."""

    def __init__(self, dtype: np.dtype, disk: SpillConfig):
        self._dtype, self._disk = np.dtype(dtype), disk
        self._priorities: list[int] = []
        self._spilled: dict[int, deque[range]] = {}
        self._held: dict[int, bytearray] = defaultdict(bytearray)
        self._held_bytes = 0
        self._file: BinaryIO | None = None

    def append(self, priority: int, records: np.ndarray) -> None:
        """Enqueue records that share one priority."""
        if not len(records):
            return
        if priority not in self._spilled:
            self._spilled[priority] = deque()
            heapq.heappush(self._priorities, priority)
        self._held[priority] += records.view(np.uint8).data
        self._held_bytes += records.nbytes
        if self._held_bytes > self._disk.queue_bytes:
            self._spill()

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        """Enqueue records, each with its own priority."""
        if (priorities[1:] < priorities[:-1]).any():
            order = stable_argsort(priorities)
            priorities = priorities[order]
            records = records.take(order)
        for start, stop in pairwise(flags_to_offsets(changes(priorities)).tolist()):
            self.append(int(priorities[start]), records[start:stop])

    def drain(self) -> Iterator[np.ndarray]:
        """Yield blocks, lowest priority value first, until empty. Includes records enqueued during iteration."""
        try:
            while self._priorities:
                yield self._pop()
        finally:
            if self._file:
                self._file.close()

    def _pop(self) -> np.ndarray:
        priority = self._priorities[0]
        block_bytes = self._disk.block * self._dtype.itemsize
        extents = self._spilled[priority]
        buffered = self._held.pop(priority, b"")
        from_disk = bytearray()
        while extents and len(from_disk) < block_bytes:
            extent = extents.popleft()
            read_size = min(len(extent), block_bytes - len(from_disk))
            self._file.seek(extent.start)
            from_disk += self._file.read(read_size)
            if extent[read_size:]:
                extents.appendleft(extent[read_size:])
        if len(buffered) > (remaining_bytes := block_bytes - len(from_disk)):
            self._held[priority], buffered = buffered, buffered[:remaining_bytes]
            del self._held[priority][:remaining_bytes]
        elif not extents:
            del self._spilled[heapq.heappop(self._priorities)]
        self._held_bytes -= len(buffered)
        return np.frombuffer(
            from_disk + buffered if from_disk else buffered, self._dtype
        )

    def _spill(self) -> None:
        self._file = self._file or self._disk.new_file()
        offset = self._file.seek(0, os.SEEK_END)
        for priority, buffered in self._held.items():
            self._spilled[priority].append(range(offset, offset + len(buffered)))
            offset += self._file.write(buffered)
        self._held.clear()
        self._held_bytes = 0


class ExternalSorter:
    """External sort of records by a field of unique non-negative integers."""

    def __init__(self, dtype: np.dtype, key_field: str, disk: SpillConfig):
        self._queue = ExternalPriorityQueue(dtype, disk)
        self._field = key_field
        self._block = disk.block

    def add(self, records: np.ndarray) -> None:
        """Add records in any order."""
        self._queue.push(records[self._field] // self._block, records)

    def drain(self) -> Iterator[np.ndarray]:
        """Yield all records in blocks, in ascending key order."""
        for records in self._queue.drain():
            yield records.take(stable_argsort(records[self._field]))
