import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.near_dedup import (
    NearDedupSettings,
    drop_near_copies,
    near_copy_classes,
)
from starcast.llm.near_dedup import classes as job
from starcast.llm.near_dedup.shingles import (
    Shingles,
    probability_jaccard,
    find_spanning_edges,
)
from starcast.llm.near_dedup.signatures import signatures
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    replace_random_words,
    id_order,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import table


def shingle_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def reference_similarity(x, y):
    """Compute the probability Jaccard similarity directly from its definition."""
    if x.keys().isdisjoint(y):
        return 0.0
    a, b = np.array([(x[shingle], y[shingle]) for shingle in x | y]).T
    return sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in np.flatnonzero(a * b))


def brute_force_clusters(rows):
    shingles = [shingle_counts(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (
            j not in clusters[i]
            and reference_similarity(shingles[i], shingles[j]) >= 0.8 - 1e-12
        ):
            clusters[i] |= clusters[j]
            for member in clusters[i]:
                clusters[member] = clusters[i]
    return [
        (i, min((rows[j][0] for j in cluster), key=id_order), len(cluster))
        for (i, _), cluster in zip(rows, clusters)
    ]


def make_near_duplicate_rows():
    """Build near-duplicates on both sides of the threshold, a transitive chain, and texts that only share a passage."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 100)
    words = generate_text("chain", 200).split()
    near_duplicates = [
        replace_random_words(base, seed, 1 + seed % 5) for seed in range(40)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 100, 7)]
    shared_passage_texts = [
        f"{passage} {generate_text(seed, 2 + seed)}" for seed in range(30)
    ]
    at_threshold = [" ".join(generate_text("edge", 14).split()[:n]) for n in (12, 14)]
    repetitive_texts = [
        f"{'la di da di dum ' * n}{generate_text('verse', 30)}" for n in (2, 30, 33)
    ]
    return list(
        enumerate(
            [
                base,
                *near_duplicates,
                *chain,
                *shared_passage_texts,
                *at_threshold,
                *repetitive_texts,
                "a b",
                "a\nb",
                "b a",
            ]
        )
    )


@pytest.mark.parametrize(
    "other",
    [
        generate_text("x", 40),
        replace_random_words(generate_text("x", 80), 1, 4),
        generate_text("x", 20) + generate_text("x", 80),
    ],
)
def test_exact_similarity_and_signature_estimate_match_reference(other):
    texts = ["\n".join([generate_text("x", 12)] * 4 + [generate_text("x", 80)]), other]
    expected = reference_similarity(*map(shingle_counts, texts))
    shingles = Shingles.of(pa.array(texts), 5)
    _, left_indices, right_indices = np.intersect1d(
        *np.split(shingles.hashes, shingles.offsets[1:2]), return_indices=True
    )
    exact = probability_jaccard(
        shingles.shares[left_indices],
        shingles.shares[shingles.offsets[1] + right_indices],
    )
    assert exact == pytest.approx(expected)
    assert np.equal(*signatures(shingles, 8000, seed=1)).mean() == pytest.approx(
        expected, abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(1, 3000), "short", None]
    batched = signatures(Shingles.of(pa.array(texts), 5), 64, seed=0)
    unbatched = [
        signatures(Shingles.of(pa.array([text], pa.string()), 5), 64, seed=0)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_large_cluster_yields_only_spanning_tree_edges():
    texts = [
        replace_random_words(generate_text("crowd", 300), seed, 1)
        for seed in range(500)
    ]
    assert (
        len(
            list(
                find_spanning_edges(
                    Shingles.of(pa.array(texts), 5), np.arange(500), 0.8
                )
            )
        )
        == 499
    )


@pytest.mark.parametrize("tile_shingles", [300_000, 1_500])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_shingles):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    actual = near_copy_classes(
        documents(spark, rows), NearDedupSettings(tile_shingles=tile_shingles)
    ).collect()
    assert Counter(
        (row.doc_id, row.class_id, row.class_size) for row in actual
    ) == Counter(brute_force_clusters(rows))
    assert sum(row.class_size for row in actual if row.kept) == len(rows)
    assert all(row.doc_id == row.class_id for row in actual if row.kept)


def count_cluster_outliers(spark, clusters):
    """Count the members to recheck per cluster, with all clusters placed in one oversized candidate group."""
    rows = [(root, text) for root, cluster in enumerate(clusters) for text in cluster]
    schema = "pivot bigint, node bigint, root bigint, text string, load bigint, n_tiles bigint"
    members_df = table(
        spark, [(0, node, *row, 500, 7) for node, row in enumerate(rows)], schema
    )
    settings = NearDedupSettings(tile_shingles=5_000)
    outliers_df = job._select_members_to_recheck(
        job._filter_linkable_members(members_df, settings, n_tasks=2),
        settings,
        n_tasks=2,
    )
    return Counter(row.root for row in outliers_df.collect())


def test_skips_comparisons_between_clusters_that_only_share_a_passage(spark):
    texts = [
        f"{generate_text('passage', 150)} {generate_text(seed, 100)}"
        for seed in range(40)
    ]
    assert (
        count_cluster_outliers(
            spark,
            [
                [text, replace_random_words(text, seed, 1)]
                for seed, text in enumerate(texts)
            ],
        )
        == {}
    )


def test_compares_large_clusters_only_where_a_match_is_possible(spark):
    first, second = (
        f"{generate_text('common', 250)} {generate_text(seed, 50)}" for seed in range(2)
    )
    large_clusters = [
        [f"{text} {seed}" for seed in range(n)]
        for text, n in ((first, 60), (second, 40))
    ]
    singletons = [[replace_random_words(text, 0, 10)] for text in (first, second)]
    assert count_cluster_outliers(spark, large_clusters + singletons) == {2: 1, 3: 1}
    assert (
        count_cluster_outliers(spark, [large_clusters[0], [*large_clusters[1], first]])[
            1
        ]
        > 0
    )


def make_templated_documents(n_docs, n_values):
    """Generate 300-word documents that differ only in twelve fields, each with `n_values` possible values."""
    template = generate_text("form", 300).split()
    rng = random.Random(n_values)
    field_positions = range(12, 300, 25)
    substitutions = (
        {
            position: f"field{position}x{rng.randrange(n_values)}"
            for position in field_positions
        }
        for _ in range(n_docs)
    )
    return [
        " ".join(
            field_values.get(position, word) for position, word in enumerate(template)
        )
        for field_values in substitutions
    ]


def expected_template_clusters(texts):
    """Return the expected cluster ID of each templated document.

    No shingle repeats within a document and each field appears in five shingles, so two documents are
    near-duplicates when at least six fields match.
    """
    fields = np.array([text.split()[12::25] for text in texts])
    adjacency = (fields[:, None] == fields).sum(axis=2) >= 6
    cluster_ids = np.arange(len(texts))
    while (
        (min_neighbor_ids := np.where(adjacency, cluster_ids, len(texts)).min(axis=1))
        < cluster_ids
    ).any():
        cluster_ids = min_neighbor_ids
    return cluster_ids.tolist()


def test_templated_documents_cluster_correctly_with_near_linear_replication(
    spark, monkeypatch
):
    tile_dfs, original_fn = [], job._stray_tiles
    monkeypatch.setattr(
        job,
        "_stray_tiles",
        lambda *args: tile_dfs.append(original_fn(*args)) or tile_dfs[-1],
    )
    for n_docs in (400, 800):
        texts = make_templated_documents(n_docs, n_values=10)
        docs_df, settings = documents(spark, list(enumerate(texts))), NearDedupSettings(
            tile_shingles=50_000
        )
        actual = [
            row.class_id
            for row in near_copy_classes(docs_df, settings).orderBy("doc_id").collect()
        ]
        assert actual == expected_template_clusters(texts)
        assert n_docs / 2 < len(set(actual)) < n_docs
    assert tile_dfs[1].count() <= min(2.5 * tile_dfs[0].count(), 12 * 800)


def test_query_matches_brute_force(spark, data_dir):
    actual = [
        (row.doc_id, row.class_id, row.class_size)
        for row in queries.near_copies(spark, data_dir).collect()
    ]
    assert Counter(actual) == Counter(brute_force_clusters(read_table_rows(data_dir)))


def test_keeps_one_row_per_cluster_and_compares_long_texts_in_full(spark):
    long_text = generate_text("long", 80_000)
    rows = [
        (3, long_text),
        (2, replace_random_words(long_text, 0, 50)),
        (4, long_text[:200_000] + generate_text("other", 50_000)),
        (5, "x"),
        (5, "x"),
    ]
    deduplicated = drop_near_copies(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [2, 4, 5]
    assert conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert near_copy_classes(documents(spark, [])).collect() == []
