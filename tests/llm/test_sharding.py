import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starcast.llm import queries
from starcast.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_shuffle_is_an_invertible_permutation(n_rows):
    permutation = FeistelPermutation(n_rows, n_shards=7, seed=3)
    shards, slots = permutation.place_of(np.arange(n_rows))
    assert sorted(slots * 7 + shards) == list(range(n_rows))
    assert permutation.row_at(shards, slots).tolist() == list(range(n_rows))


def test_permutation_scales_to_a_trillion_rows_without_lookup_table():
    permutation = FeistelPermutation(10**12, 1000)
    rows = np.array([0, 1, 10**12 - 1])
    assert permutation.row_at(*permutation.place_of(rows)).tolist() == rows.tolist()
    with pytest.raises(ValueError):
        permutation.place_of(np.array([10**12]))


def test_assignments_are_uncorrelated_with_input_order_and_across_seeds():
    rows = np.arange(20_000)
    (shards, slots), (other_shards, _) = (
        FeistelPermutation(len(rows), 16, seed).place_of(rows) for seed in (0, -1)
    )
    assert abs(np.corrcoef(rows, slots)[0, 1]) < 0.03
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 16, abs=0.01)
    assert (shards == other_shards).mean() == pytest.approx(1 / 16, abs=0.01)


def test_edge_case_assignments_are_independent_of_partitioning(spark, tmp_path):
    rows = make_edge_case_rows() + [(7, "hot")] * 30
    docs = documents(spark, rows).withColumn("shard", lit("replaced"))
    sharded_df = assign_shards(docs, 4)
    actual = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert sorted(row.slot * 4 + row.shard for row in actual) == list(range(len(rows)))
    assert Counter(assign_shards(docs.repartition(5), 4).collect()) == Counter(actual)
    assert conflicting_columns_preserved(actual)

    write_shards(sharded_df, str(tmp_path / "shards"))
    parts = sorted(tmp_path.glob("shards/shard=2/*.parquet"))
    assert [
        slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
    ] == list(range(len(rows) // 4))


def test_empty_table_has_no_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def reference_shuffle_index(index, n_rows, seed=0):
    """Apply six Feistel rounds of SplitMix64 using Python integers, cycle-walking until the index is in range."""

    def splitmix64(bits):
        bits = (bits + 0x9E3779B97F4A7C15) % 2**64
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            bits = (bits ^ bits >> shift) * multiplier % 2**64
        return bits

    radix = next(2**bits for bits in range(64) if 4**bits >= n_rows)
    left, right = divmod(index, radix)
    for round_no in range(6):
        left, right = (
            right,
            left ^ splitmix64(right ^ splitmix64(splitmix64(seed) + round_no)) % radix,
        )
    return (
        right * radix + left
        if right * radix + left < n_rows
        else reference_shuffle_index(right * radix + left, n_rows, seed)
    )


def test_document_shards_query_matches_reference_shuffle(spark, data_dir):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in read_table_rows(data_dir)
    )
    expected = [
        (i, len(text) + 1, zlib.crc32(text), reference_shuffle_index(rank, len(texts)))
        for rank, (i, text) in enumerate(texts)
    ]
    actual = queries.document_shards(spark, data_dir).collect()
    assert sorted((*row[:3], row.slot * 16 + row.shard) for row in actual) == expected
    assert sorted(row.slot * 16 + row.shard for row in actual) == list(
        range(len(texts))
    )
