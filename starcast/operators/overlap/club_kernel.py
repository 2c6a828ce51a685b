"""Block kernel for ids that use ``HubSets``. Common hubs are found by binary search."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.matrices import pack_segments, unpack
from starcast.operators.overlap.kernel import (
    BlockKernel,
    Matches,
    find_sorted_positions,
    expand_ranges,
)
from starcast.operators.overlap.slots import HubSlots
from starcast.operators.weighting import Weighting

_HUB_CELL_DTYPE = np.dtype(
    [
        ("neighbor", "<i8"),
        ("their_hub", "<i8"),
        ("their_hub_y", "<f8"),
        ("their_hub_stars", "<f8"),
    ]
)


def pack_hub_sets(members: pa.RecordBatch, starts: np.ndarray) -> pa.BinaryArray:
    """Pack the hub sets of each segment of members into one binary value. ``starts`` holds the segment offsets."""
    parent_idx = pc.list_parent_indices(members["their_hub"]).to_numpy()
    fields = [
        members["neighbor"].take(parent_idx),
        *(members[name].flatten() for name in _HUB_CELL_DTYPE.names[1:]),
    ]
    return pack_segments(
        np.rec.fromarrays(fields, dtype=_HUB_CELL_DTYPE),
        np.searchsorted(parent_idx, starts),
    )


class HubSetKernel(BlockKernel):
    """Kernel whose detailed ``lists`` include their members' packed hub sets in ``clubs``, deduplicated by id."""

    def __init__(
        self,
        lookups: pa.Table,
        lists: pa.Table,
        layouts: Mapping[str, np.dtype],
        weighting: Weighting,
    ):
        super().__init__(
            lookups.drop_columns(["hub", "hub_x"]),
            lists,
            layouts,
            weighting,
            HubSlots(0),
        )
        queries = lookups.take(
            np.unique(lookups["id"], return_index=True)[1]
        ).combine_chunks()
        query_hubs = np.asarray(pc.list_flatten(queries["hub"]))
        records = unpack(lists["clubs"].drop_null(), _HUB_CELL_DTYPE)
        keys = np.unique(
            np.concatenate([self._lookups["key"], query_hubs, records["their_hub"]])
        )
        self._lookups["key_no"] = np.searchsorted(keys, self._lookups["key"])

        # Encode each cell as a sortable composite key: the id index in the high 32 bits, the hub index in the low 32.
        query_cells = np.asarray(
            pc.list_parent_indices(queries["hub"])
        ) << 32 | np.searchsorted(keys, query_hubs)
        self._own_cells, order = np.unique(query_cells, return_index=True)
        self._own_xs = np.asarray(pc.list_flatten(queries["hub_x"]))[order]

        neighbors = np.unique(self._members["neighbor"])
        hub_idx = np.searchsorted(keys, records["their_hub"])
        neighbor_cells = np.searchsorted(neighbors, records["neighbor"]) << 32 | hub_idx
        self._their_cells, order = np.unique(neighbor_cells, return_index=True)
        self._hub_nos = hub_idx[order]
        self._ys = records["their_hub_y"][order]
        self._stars = records["their_hub_stars"][order]
        offsets = np.searchsorted(
            self._their_cells, np.arange(len(neighbors) + 1) << 32
        )
        self._members["club_start"] = offsets[self._members["neighbor_no"]]
        self._members["club_stop"] = offsets[self._members["neighbor_no"] + 1]

    def _loads(self) -> np.ndarray:
        prefix_sums = np.append(
            0, np.cumsum(1 + self._members["club_stop"] - self._members["club_start"])
        )
        return prefix_sums[self._stops] - prefix_sums[self._starts]

    def _hub_sums(self, pairs: Matches) -> dict[str, np.ndarray]:
        pair_idx, neighbor_cell_idx, query_cell_idx = self._followed_among(
            pairs, self._own_cells
        )
        terms = {"n_common": None} | self._weighting.terms(
            self._own_xs[query_cell_idx], self._ys[neighbor_cell_idx]
        )
        return {
            name: np.bincount(pair_idx, term, len(pairs["member"]))
            for name, term in terms.items()
        }

    def _follows_key(self, candidates: Matches) -> np.ndarray:
        return self._cells_at_key(candidates) >= 0

    def _stars_at_key(self, candidates: Matches) -> np.ndarray:
        stars = candidates["stars"]
        cell_idx = self._cells_at_key(candidates)
        stars[cell_idx >= 0] = self._stars[cell_idx[cell_idx >= 0]]
        return stars

    def _followers_asked_about(
        self, pairs: Matches, requests: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        requested_cells = Matches(
            self._lookups, self._members, lookup=requests
        ).id_with("key_no")
        pair_idx, _, request_idx = self._followed_among(pairs, requested_cells)
        yield {"lookup": requests[request_idx], "member": pairs["member"][pair_idx]}

    def _cells_at_key(self, candidates: Matches) -> np.ndarray:
        return find_sorted_positions(
            self._their_cells, candidates["neighbor_no"] << 32 | candidates["key_no"]
        )

    def _followed_among(
        self, pairs: Matches, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match each neighbour's hubs to the query id's ``cells``. Return pair, neighbour and query cell indices."""
        pair_idx, neighbor_cell_idx = expand_ranges(
            pairs["club_start"], pairs["club_stop"]
        )
        query_cell_idx = find_sorted_positions(
            cells, (pairs["id_no"] << 32)[pair_idx] | self._hub_nos[neighbor_cell_idx]
        )
        matched = np.flatnonzero(query_cell_idx >= 0)
        return pair_idx[matched], neighbor_cell_idx[matched], query_cell_idx[matched]
