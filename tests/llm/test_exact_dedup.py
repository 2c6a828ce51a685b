import hashlib
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starcast.llm import queries
from starcast.llm.exact_dedup import DigestIndex, text_digest
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    id_order,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support import assert_matches_sql


def normalized_sha256(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).digest()


def assert_matches_brute_force(actual, rows):
    """Check ``actual`` tuples of (id, canonical id, group size, kept flag, digest) against a brute-force dedup."""
    digests = [normalized_sha256(text) for _, text in rows]
    group_sizes, canonical_ids = Counter(digests), {}
    for (doc_id, _), digest in sorted(
        zip(rows, digests), key=lambda entry: id_order(entry[0][0])
    ):
        canonical_ids.setdefault(digest, doc_id)
    expected = [
        (doc_id, canonical_ids[digest], group_sizes[digest], digest)
        for (doc_id, _), digest in zip(rows, digests)
    ]
    assert Counter((*row[:3], row[4]) for row in actual) == Counter(expected)
    assert Counter((row[4], row[0]) for row in actual if row[3]) == Counter(
        canonical_ids.items()
    )


def read_index_digests(index):
    """Return one list of digests per file in the index's active segments."""
    files = [
        file
        for name in index.layout().segments
        for file in Path(index.path, "segments", name).glob("*.parquet")
    ]
    return [pq.read_table(file)["digest"].to_pylist() for file in files]


@pytest.mark.parametrize("n_parts", [1, 3])
def test_keeps_smallest_id_among_duplicates(spark, tmp_path, n_parts):
    whitespace_variants = [
        (7, "a b"),
        (3, "a \n\x0b b"),
        (5, "a\tb"),
        (4, " a b"),
        (6, "a\u00a0b"),
        (8, "A b"),
        (7, "a  b"),
    ]
    rows = [*make_edge_case_rows(), *whitespace_variants, (2000, "a b")]
    result_df = DigestIndex(spark, str(tmp_path), 3).add(
        documents(spark, rows, "owner", "first"), "first", n_parts
    )
    assert_matches_brute_force(result_df.collect(), rows)


def test_index_persists_and_batch_replay_is_idempotent(spark, tmp_path):
    def add_batch(rows, batch_name):
        new_docs = (
            DigestIndex(spark, str(tmp_path), 2)
            .new_documents(documents(spark, rows), batch_name)
            .collect()
        )
        assert conflicting_columns_preserved(new_docs)
        return sorted(row.doc_id for row in new_docs)

    tuesday_rows = [
        (1, "old\nnews"),
        (10, "old news"),
        (12, "fresh"),
        (12, "fresh"),
        (13, "fresh"),
    ]
    assert add_batch([], "sunday") == []
    assert add_batch([(10, "old news"), (11, "other")], "monday") == [10, 11]
    assert (
        add_batch(tuesday_rows, "tuesday") == add_batch(tuesday_rows, "tuesday") == [12]
    )

    digests_by_file = read_index_digests(DigestIndex(spark, str(tmp_path)))
    assert sum(map(len, digests_by_file)) == 3
    assert all(digests == sorted(digests) for digests in digests_by_file)


def test_growing_index_compacts_and_rebuckets_without_losing_digests(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starcast.llm.exact_dedup._MAX_SEGMENTS", 4)
    monkeypatch.setattr("starcast.llm.exact_dedup._DIGESTS_PER_BUCKET", 30)
    rows = [(i, f"text {i}") for i in range(61)]
    index = DigestIndex(spark, str(tmp_path), 2)
    index.add(documents(spark, rows[:60]), "first", n_parts=5)
    assert (index.layout().n_buckets, sorted(index.layout().segments.values())) == (
        2,
        [12, 12, 12, 24],
    )
    assert [
        row.doc_id
        for row in index.new_documents(documents(spark, rows), "all").collect()
    ] == [60]
    assert (index.layout().n_buckets, list(index.layout().segments.values())) == (
        10,
        [60, 1],
    )

    index.compact(3)
    digests_by_file = read_index_digests(index)
    assert (
        len(digests_by_file) == 3
        and sum(map(len, digests_by_file)) == 61
        and all(digests == sorted(digests) for digests in digests_by_file)
    )


def test_large_first_batch_increases_bucket_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starcast.llm.exact_dedup._DIGESTS_PER_BUCKET", 5)
    index = DigestIndex(spark, str(tmp_path), 2)
    assert (
        index.new_documents(
            documents(spark, [(i, f"text {i % 12}") for i in range(15)]), "first"
        ).count()
        == 12
    )
    assert index.layout().n_buckets == 6


def test_anti_join_scans_each_segment_once_without_shuffle_sort_or_python_udfs(
    spark, tmp_path
):
    docs = documents(spark, [(i, f"text {i}") for i in range(20)])
    index = DigestIndex(spark, str(tmp_path), 4)
    index.add(docs, "first", n_parts=2)
    unseen_df = index.unseen(
        docs.select(text_digest("text").alias("digest"), "doc_id"), "second"
    )
    plan = str(unseen_df._jdf.queryExecution().executedPlan())
    assert (
        len(re.findall(r"SortMergeJoin .*LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert not re.search(r"Exchange|Sort ", plan[plan.index("LocalTableScan") :])
    assert "Python" not in plan


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir).toArrow(),
        data_dir,
        queries.EXACT_COPIES_SQL,
    )


def test_query_matches_brute_force_and_index_rejects_duplicates(
    spark, data_dir, monkeypatch
):
    rejected_counts = []
    original_unseen = DigestIndex.unseen

    def spy_unseen(index, df, batch_name):
        rejected_counts.append(
            df.select("digest").distinct().count()
            - original_unseen(index, df, batch_name).count()
        )
        return original_unseen(index, df, batch_name)

    monkeypatch.setattr(DigestIndex, "unseen", spy_unseen)
    actual = [
        (*row[:4], bytes.fromhex(row.text_sha256))
        for row in queries.exact_copies(spark, data_dir).collect()
    ]
    assert_matches_brute_force(actual, read_table_rows(data_dir))
    assert rejected_counts[0] == 0 < rejected_counts[1]
