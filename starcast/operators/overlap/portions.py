"""Split a task's lookups and packed lists into batches (*portions*), so that only one batch is unpacked at a time.

This runs on executors. A batch holds all lookups of its ids and the lists they reference, so results are unaffected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.narrow import get_record_counts

# An unpacked member uses about 100 bytes.
_MEMBERS_AT_ONCE = 500_000

# Memory overhead of unpacking one list, measured in members. It dominates for users with short rating histories.
_MEMBERS_PER_HEAD = 8


def portions(lookups: pa.Table, lists: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each ``part``'s lookups and lists, bisected by id until they fit the member limit or one id remains."""
    part_ids = np.asarray(lookups["part"])
    ids = np.asarray(lookups["id"])
    list_sizes = get_record_counts(lists["members"]) + _MEMBERS_PER_HEAD

    def split_batch(lookup_mask: np.ndarray) -> Iterator[tuple[pa.Table, pa.Table]]:
        list_mask = np.asarray(
            pc.is_in(lists["list_id"], lookups["list_id"].filter(lookup_mask))
        )
        distinct_ids = np.unique(ids[lookup_mask])
        if list_sizes[list_mask].sum() <= _MEMBERS_AT_ONCE or len(distinct_ids) == 1:
            yield lookups.filter(lookup_mask), lists.filter(list_mask)
        else:
            pivot_id = distinct_ids[len(distinct_ids) // 2]
            yield from split_batch(lookup_mask & (ids < pivot_id))
            yield from split_batch(lookup_mask & (ids >= pivot_id))

    for part_id in np.unique(part_ids):
        yield from split_batch(part_ids == part_id)
