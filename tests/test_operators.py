import math
import random

import numpy as np
import pytest

from starcast.operators import encoding, requests, statistics
from starcast.operators.components import connected_components
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import add_row_numbers
from starcast.operators.ratings import (
    histories,
    paginate_histories,
    get_latest_ratings,
    preview,
)
from starcast.schema import PAIR_KEYS, Side
from tests.support import (
    EDGE_CASE_IDS,
    INVALID_RATINGS,
    collect_by_key,
    make_pairs_df,
    make_ratings_df,
    collect_sorted_rows,
    session_settings,
    table,
)

RATINGS_WITH_DUPLICATES = [
    ("a", "x", 4.0),
    ("a", "y", 2.0),
    ("c", "x", 1.0),
    ("c", "x", 5.0),
    ("c", "z", 3.0),
    ("c", "x", None),
]


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, -1, id % 40) AS owner", "xxhash64(id) AS place"
    )
    expected = collect_sorted_rows(
        df.selectExpr("*", "row_number() OVER (PARTITION BY owner ORDER BY place)")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(add_row_numbers(df, ["owner"], ["place"], "number"))
            == expected
        )


def test_deduplication_keeps_latest_valid_rating(spark):
    latest = collect_by_key(
        get_latest_ratings(
            make_ratings_df(spark, RATINGS_WITH_DUPLICATES + INVALID_RATINGS)
        ),
        PAIR_KEYS,
        "stars",
        "n_versions",
    )
    assert latest == {
        ("a", "x"): (4, 1),
        ("a", "y"): (2, 1),
        ("c", "x"): (5, 2),
        ("c", "z"): (3, 1),
    }


def test_preview_preserves_input_order_and_invalid_rows(spark):
    assert [
        row.user_id
        for row in preview(
            make_ratings_df(spark, INVALID_RATINGS + RATINGS_WITH_DUPLICATES), n=2
        ).collect()
    ] == [None, "u1"]


def test_means_include_all_valid_rows(spark):
    ratings = make_ratings_df(spark, RATINGS_WITH_DUPLICATES + INVALID_RATINGS)
    assert collect_sorted_rows(statistics.compute_user_means(ratings)) == [
        ("a", 2, 2, 6, 3, 3),
        ("c", 3, 2, 9, 3, 4.5),
    ]
    assert collect_sorted_rows(statistics.business_means(ratings))[0] == (
        "x",
        3,
        2,
        10,
        10 / 3,
    )


def test_histories_preserve_input_order_and_duplicates(spark):
    ratings = make_ratings_df(spark, RATINGS_WITH_DUPLICATES + INVALID_RATINGS)
    assert collect_sorted_rows(histories(ratings, Side.USER))[1] == (
        "c",
        3,
        [("x", 1), ("x", 5), ("z", 3)],
    )
    assert collect_sorted_rows(
        paginate_histories(ratings, Side.BUSINESS, page_size=2)
    ) == [
        ("x", 1, 2, [("a", 4), ("c", 1)]),
        ("x", 2, 1, [("c", 5)]),
        ("y", 1, 1, [("a", 2)]),
        ("z", 1, 1, [("c", 3)]),
    ]


def test_profiling_handles_invalid_rows_and_empty_tables(spark):
    sources = {
        "odd": make_ratings_df(spark, RATINGS_WITH_DUPLICATES + INVALID_RATINGS),
        "empty": make_ratings_df(spark, []),
    }
    assert collect_sorted_rows(statistics.profile_sources(sources)) == [
        ("empty", 0, 0, 0, 0, 0),
        ("odd", 11, 5, 4, 5, 6),
    ]
    estimates = collect_sorted_rows(statistics.approx_profile_sources(sources))
    assert estimates == [
        ("all", 11, 4, 5, 6),
        ("empty", 0, 0, 0, 0),
        ("odd", 11, 4, 5, 6),
    ]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "string(id div 3) AS user_id", "string(id % 50000) AS business_id"
    )
    estimates = collect_sorted_rows(
        statistics.approx_profile_sources(
            {"once": df, "twice": df.union(df).repartition(3)}
        )
    )
    assert len({row[2:] for row in estimates}) == 1
    assert estimates[0][2:] == pytest.approx((100_000, 50_000, 300_000), rel=0.03)


def test_history_length_quantiles(spark):
    rows = [(f"u{user}", "only", 3.0) for user in range(1, 101) for _ in range(user)]
    ratings = make_ratings_df(spark, rows + INVALID_RATINGS)
    assert collect_sorted_rows(
        statistics.history_length_quantiles(ratings, [25, 99])
    ) == [
        ("business", 25, 5050, 1, 5050),
        ("business", 99, 5050, 1, 5050),
        ("user", 25, 25, 100, 100),
        ("user", 99, 99, 100, 100),
    ]


def test_request_classification_uses_only_valid_ratings(spark):
    ratings = make_ratings_df(spark, RATINGS_WITH_DUPLICATES + INVALID_RATINGS)
    requests_df = make_pairs_df(
        spark, ["ax", "ax", "az", ("gone", "x"), ("c", "b2"), ("u1", "b1"), (None, "x")]
    )
    assert collect_sorted_rows(requests.classify_pairs(ratings, requests_df)) == [
        ("a", "x", "warm", 2, True),
        ("a", "z", "warm", 1, False),
        ("c", "b2", "cold_business", 1, False),
        ("gone", "x", "cold_user", 1, False),
        ("u1", "b1", "both_cold", 1, False),
    ]
    assert collect_sorted_rows(requests.filter_known_pairs(ratings, requests_df)) == [
        ("a", "x"),
        ("a", "x"),
        ("a", "z"),
    ]
    assert collect_sorted_rows(requests.predict_cold_start(ratings, requests_df)) == [
        ("c", "b2", 3, "user_mean"),
        ("gone", "x", 10 / 3, "business_mean"),
        ("u1", "b1", 3, "constant"),
    ]


def test_id_dictionaries_use_byte_order_or_first_seen_order(spark):
    ratings = make_ratings_df(
        spark, [(user_id, None, None) for user_id in [*EDGE_CASE_IDS[::-1], "a", "a"]]
    )
    dictionary_rows = collect_sorted_rows(
        encoding.build_id_dictionary(ratings, make_pairs_df(spark, [("new", None)])),
        "idx",
        "id",
        "in_training",
    )
    assert dictionary_rows == [
        (idx, user_id, user_id != "new")
        for idx, user_id in enumerate(sorted([*EDGE_CASE_IDS, "new"], key=str.encode))
    ]
    assert collect_sorted_rows(
        encoding.build_first_seen_dictionary(ratings), "idx", "id"
    ) == list(enumerate(EDGE_CASE_IDS[::-1], start=1))


def test_id_encoding_round_trips(spark):
    ratings = make_ratings_df(
        spark,
        [
            (user, business, 1.0)
            for user in EDGE_CASE_IDS
            for business in EDGE_CASE_IDS[::-3]
        ],
    )
    dictionary = encoding.build_first_seen_dictionary(ratings)
    decoded_df = encoding.decode_ids(
        encoding.encode_ids(ratings, dictionary), dictionary
    )
    assert collect_sorted_rows(decoded_df, *ratings.columns) == collect_sorted_rows(
        ratings
    )


@pytest.mark.parametrize("block_edges", [15, 100_000])
def test_connected_components_match_brute_force(spark, block_edges):
    rng = random.Random(0)
    chain_edges = [
        (f"walker{i}", f"stop{i + step:03d}") for i in range(120) for step in (0, 1)
    ]
    random_edges = [
        (f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(170)
    ]
    edges = [*chain_edges, *random_edges, *random_edges[:9], ("alone", "alone")]
    components = []
    for user, business in edges:
        endpoints = {("user", user), ("business", business)}
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    expected = {}
    for component in components:
        businesses = [node_id for side, node_id in component if side == "business"]
        expected |= dict.fromkeys(
            component,
            (min(businesses), len(component) - len(businesses), len(businesses)),
        )
    ratings = [(*edge, 3.0) for edge in edges] + [("alone", "stop000", None)]
    components_df = connected_components(
        RatingMatrix.from_ratings(make_ratings_df(spark, ratings)), block_edges
    )
    assert (
        collect_by_key(
            components_df, ["side", "id"], "component", "n_users", "n_businesses"
        )
        == expected
    )
