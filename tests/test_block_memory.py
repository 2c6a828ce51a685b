"""Test that a block's memory usage scales with its candidates and requests, not with input list length."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starcast.functions.narrow import bitpack_columns
from starcast.operators.overlap.kernel import BlockKernel
from starcast.operators.overlap.slots import HubSlots
from starcast.operators.weighting import USER_COSINE

LAYOUTS = {
    "members": np.dtype([("neighbor", "<i8"), ("y", "<f8")]),
    "details": np.dtype([("total", "<f8"), ("divisor", "<f8"), ("stars", "<f8")]),
}


def make_sparse_block(n_lists, length):
    """Build a block where each of 100 ids looks up its own lists and requests list 0. Lists share only member 0."""
    keys = np.arange(n_lists)
    codes = np.arange(n_lists * length)
    members = dict.fromkeys(["y", "total", "divisor", "stars"], np.ones(len(codes)))
    members["neighbor"] = np.where(codes % length, codes, 0)
    packed = {
        name: bitpack_columns(members, layout, keys * length)
        for name, layout in LAYOUTS.items()
    }
    packed["details"] = pa.array(
        [packed["details"][0].as_py(), *[None] * (n_lists - 1)]
    )
    ids = np.append(keys[1:] % 100, np.arange(100))
    lookup_keys = np.append(keys[1:], np.zeros(100, int))
    lookups = {
        "id": ids,
        "key": lookup_keys,
        "list_id": 2 * lookup_keys,
        "x": np.ones(len(ids)),
        "is_request": lookup_keys == 0,
    }
    return pa.table(lookups), pa.table(
        {"list_id": 2 * keys, "detailed": keys == 0, **packed}
    )


@pytest.mark.parametrize(
    "n_lists, length", [(10_000, 200), (50_000, 40)], ids=["raters", "histories"]
)
def test_non_candidate_members_do_not_increase_peak_memory(n_lists, length):
    block = make_sparse_block(n_lists, length)
    tracemalloc.start()
    try:
        neighbors = [
            batch["neighbor"]
            for batch in BlockKernel(
                *block, LAYOUTS, USER_COSINE, HubSlots(0)
            ).neighbors()
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(np.concatenate(neighbors)) == [0] * 100
    assert peak_bytes < 8 * n_lists * length


def test_block_returns_one_row_per_request_regardless_of_neighbor_count():
    members = dict.fromkeys(["y", "total", "divisor", "stars"], np.full(1000, 3.0)) | {
        "neighbor": np.arange(1000)
    }
    packed = {
        name: bitpack_columns(members, layout, np.array([0]))
        for name, layout in LAYOUTS.items()
    }
    lists = pa.table({"list_id": [0], "detailed": [True], **packed})
    lookups = pa.table(
        {
            "id": [7, 7],
            "key": [0, 0],
            "list_id": [0, 0],
            "x": [1.0, 0.0],
            "is_request": [False, True],
        }
    )
    (sums,) = BlockKernel(lookups, lists, LAYOUTS, USER_COSINE, HubSlots(0)).evidence()
    rows = zip(
        *(sums[name] for name in ("id", "n_neighbors", "weight_sum", "deviation_sum"))
    )
    assert list(rows) == [(7, 1000, 1000, 2000)]
