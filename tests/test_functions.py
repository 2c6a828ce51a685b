import math

import numpy as np
from pyspark.sql.functions import col, lit

from starcast.functions.matrices import (
    pack_rows,
    pack_segments,
    get_segment_offsets,
    sum_rows_by_group,
    to_list_array,
    to_matrix,
    unpack_rows,
)
from starcast.functions.stars import (
    clamp_and_round,
    clamp_or_mean,
    cold_start_prediction,
    is_finite,
    parse_stars,
    round_stars,
)
from starcast.functions.vectors import dot, vector_mean
from tests.support import table


def evaluate_column_function(spark, function, values, data_type="double"):
    df = table(spark, list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[0] for row in df.orderBy("place").select(function(col("value"))).collect()
    ]


def test_parse_stars_accepts_only_finite_decimals(spark):
    valid = {
        "4": 4,
        " 4.0 ": 4,
        "+4.00": 4,
        "4.0e0": 4,
        "-1": -1,
        ".5": 0.5,
        "5.": 5,
        "25E-1": 2.5,
        "1e-999": 0,
    }
    invalid = [
        "",
        " ",
        ".",
        "-",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "3/5",
        "4f",
        "4d",
        "0x1p2",
        "\t4",
        "4 ",
        "٤",
        None,
    ]
    assert evaluate_column_function(
        spark, parse_stars, [*valid, *invalid], "string"
    ) == [*valid.values(), *[None] * len(invalid)]


def test_is_finite_is_never_null(spark):
    assert (
        evaluate_column_function(
            spark, is_finite, [0.0, -1e308, None, math.nan, math.inf, -math.inf]
        )
        == [True] * 2 + [False] * 4
    )


def test_round_stars_matches_python_round(spark):
    values = [thousandths / 1000 for thousandths in range(1000, 5001)] + [
        -2.675,
        1234567.125,
    ]
    assert evaluate_column_function(spark, round_stars, values) == [
        round(value, 2) for value in values
    ]


def test_user_estimates_are_clamped_and_rounded(spark):
    assert evaluate_column_function(
        spark, clamp_and_round, [2.675, 3.375, 0.0, 5.01, None]
    ) == [2.67, 3.38, 1, 5, None]


def test_zero_item_estimate_falls_back_to_mean(spark):
    results = evaluate_column_function(
        spark,
        lambda estimate: clamp_or_mean(estimate, lit(2.5)),
        [0.0, 1e-12, -0.01, 0.01, 3.125, 6.0],
    )
    assert results == [2.5, 2.5, 1, 1, 3.125, 5]


def test_cold_start_uses_available_mean_or_default(spark):
    assert evaluate_column_function(
        spark, lambda mean: cold_start_prediction(lit(None), mean), [4.5, None]
    ) == [4.5, 3]


def test_vector_arithmetic(spark):
    df = table(
        spark,
        [([1, 2], [3, 0.5], 1), ([5, 6], None, 3)],
        "p array<double>, q array<float>, w int",
    )
    assert [row[0] for row in df.orderBy("w").select(dot("p", "q", 2)).collect()] == [
        4,
        None,
    ]
    assert tuple(
        df.agg(vector_mean("p", 2), vector_mean("p", 2, weight="w")).first()
    ) == ([3, 4], [4, 5])


def test_matrices_round_trip_through_arrow():
    matrix = np.random.default_rng(0).normal(size=(6, 3))
    assert (to_matrix(to_list_array(matrix).slice(2), 3) == matrix[2:]).all()
    assert (unpack_rows(pack_rows(matrix).slice(2), 3, np.float64) == matrix[2:]).all()
    assert list(
        get_segment_offsets(
            pack_segments(matrix.ravel(), np.array([0, 1, 5])), np.float64
        )
    ) == [0, 1, 5, 18]


def test_rows_are_summed_by_group():
    matrix = np.array([[1.0, 2.0], [10.0, 20.0], [100.0, 200.0]])
    assert sum_rows_by_group(np.array([2, 0, 2]), matrix, 4).tolist() == [
        [10, 20],
        [0, 0],
        [101, 202],
        [0, 0],
    ]
