"""Tests for decoding integer codes to IDs within each row's original partition."""

import pytest

from starcast.operators.naming import decode_id_columns
from tests.support import EDGE_CASE_IDS, collect_sorted_rows, table


@pytest.mark.parametrize("n_rows", [0, 100])
def test_decodes_ids_for_all_rows_in_all_partitions(spark, n_rows, monkeypatch):
    monkeypatch.setattr("starcast.operators.naming._BYTES_PER_PART", 800)
    ids_df = table(spark, list(enumerate(EDGE_CASE_IDS)), "code bigint, id string")
    encoded_df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id % 13 AS id", "id % 3 AS other", "id div 50 AS value"
    )
    decoded_df = decode_id_columns(
        encoded_df,
        {"id": "name", "other": "other_name"},
        ids_df,
        id_size=100,
        n_tasks=3,
    )
    assert collect_sorted_rows(decoded_df) == sorted(
        (i // 50, EDGE_CASE_IDS[i % 13], EDGE_CASE_IDS[i % 3]) for i in range(n_rows)
    )
