"""Compute sums over common hubs as matrix products, for all requester-follower pairs in one cross-join partition."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.operators.overlap.kernel import find_sorted_positions
from starcast.operators.weighting import Weighting

# Approximate total hubs per batch of requesters. This bounds every matrix dimension except the number of followers.
_CELLS_AT_ONCE = 1024


def common_sums(
    requesters: pa.Table, followers: pa.Table, weighting: Weighting
) -> Iterator[dict[str, np.ndarray]]:
    """Yield ``n_common`` and the weighting's sums as requester-by-follower matrices, one batch of requesters at a time.

    Both tables have a hub set in ``club``. The corresponding values are ``xs`` for requesters and ``ys`` for followers.
    """
    follower_cells = _cells(followers, "ys")
    batch_ids = (
        np.cumsum(pc.list_value_length(requesters["club"]).to_numpy()) // _CELLS_AT_ONCE
    )
    for start, stop in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(requesters)]
    ):
        requester_cells = _cells(requesters[start:stop], "xs")
        hubs = np.intersect1d(requester_cells["hub"], follower_cells["hub"])
        (x_mask, x), (y_mask, y) = _build_hub_matrices(
            requester_cells, stop - start, hubs
        ), _build_hub_matrices(follower_cells, len(followers), hubs)
        # Each term is a requester factor times a follower factor, and is zero where either lacks the hub.
        left, right = {"n_common": x_mask} | weighting.terms(x, x_mask), {
            "n_common": y_mask
        } | weighting.terms(y_mask, y)
        yield {name: left[name] @ right[name].T for name in left}


def _cells(rows: pa.Table, value_column: str) -> dict[str, np.ndarray]:
    """Flatten hub sets into coordinate (COO) format, as ``row``, ``hub`` and ``value`` arrays."""
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["club"]).to_numpy()
    )
    hubs, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("club", value_column)
    )
    return {"row": row_indices, "hub": hubs, "value": values}


def _build_hub_matrices(
    cells: dict[str, np.ndarray], n_rows: int, hubs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build dense indicator and value matrices over sorted ``hubs``. Other hubs go to an extra, discarded column."""
    indicators, values = np.zeros((2, n_rows, len(hubs) + 1))
    indices = cells["row"], find_sorted_positions(hubs, cells["hub"])
    indicators[indices], values[indices] = 1, cells["value"]
    return indicators[:, :-1], values[:, :-1]
