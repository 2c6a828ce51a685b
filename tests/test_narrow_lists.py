"""Tests that the bit-packed lists shuffled to blocks are compact and lossless."""

import numpy as np
import pytest

from starcast.functions.narrow import bitpack_columns, unpack_columns
from starcast.models.neighborhood import predict_user_based
from starcast.operators.overlap import in_blocks

RECORD_DTYPE = np.dtype(
    [("code", "<i8"), ("value", "<f8"), ("step", "<i4"), ("flag", "?")]
)


@pytest.mark.parametrize("run_length", [1, 2, 7, 1000])
def test_bitpacking_is_lossless(run_length, monkeypatch):
    monkeypatch.setattr("starcast.functions.narrow._RECORDS_AT_ONCE", 100)
    choices = {
        "code": [-(2**63), -1, 0, 2**31, 2**32 - 1, 5 << 33, 2**63 - 1],
        "value": [
            0.0,
            -0.0,
            4.5,
            -700.0,
            3.67,
            2.0**30,
            0.5 - 2**30,
            2**30 - 0.5,
            1e308,
            5e-324,
            np.inf,
            np.nan,
        ],
        "step": [-(2**31), 19_783, 2**31 - 1],
        "flag": [False, True],
    }
    rng = np.random.default_rng(0)
    starts = np.arange(0, 1000, run_length)
    columns = {
        name: rng.choice(np.array(choices[name], RECORD_DTYPE[name]), 1000)
        for name in RECORD_DTYPE.names
    }
    packed = bitpack_columns(columns, RECORD_DTYPE, starts)
    unpacked, offsets = unpack_columns(packed, RECORD_DTYPE)
    assert list(offsets) == [*starts, 1000]
    assert [unpacked[name].tobytes() for name in columns] == [
        column.tobytes() for column in columns.values()
    ]
    assert list(unpack_columns(packed[:0], RECORD_DTYPE)[1]) == [0]


def test_shuffled_rater_lists_are_compact_and_include_details_only_for_candidates(
    spark, monkeypatch
):
    shuffled_dfs = []
    original_by_block = in_blocks.by_block
    monkeypatch.setattr(
        in_blocks,
        "by_block",
        lambda df, n_blocks: shuffled_dfs.append(df) or original_by_block(df, n_blocks),
    )
    ratings = spark.range(5_000).selectExpr(
        "id AS seq",
        "string(id div 10) user_id",
        "string(id % 10) business_id",
        "double(1 + pmod(hash(id), 5)) stars",
    )
    predict_user_based(ratings, ratings.where("seq = 0"))
    _, lists_df = shuffled_dfs
    size_expr = "sum(length(members)) + sum(length(details))"
    n_lists, n_with_details, total_bytes = lists_df.selectExpr(
        "count(*)", "count(details)", size_expr
    ).first()
    assert (n_lists, n_with_details) == (10, 1)
    assert total_bytes < 4 * 5_000
