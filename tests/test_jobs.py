"""End-to-end tests for the file-based jobs and the CLI, using small synthetic files."""

import json

import pytest

from starcast.cli import main
from starcast.models.factors import load_factors, save_factors
from starcast.plans.prediction import predict_files
from starcast.plans.training import read_decoded, write_encoded
from starcast.schema import PAIR_KEYS, REQUEST_EVENT_SCHEMA
from starcast.sources.prediction_csv import read_predictions
from starcast.sources.versioned import VersionedTable
from tests.brute_force import BruteForce
from tests.support import (
    INVALID_RATINGS,
    assert_close,
    at,
    collect_by_key,
    make_factor_model,
    make_ratings_df,
    collect_sorted_rows,
    make_skewed_ratings,
    table,
    collect_vectors,
    write_csv_files,
)

RATINGS = make_skewed_ratings(seed=6, stars=(1, 2, 3, 4, 5))
LINES = [f"{user},{business},{stars}" for user, business, stars in RATINGS]
REQUESTS = [(f"u{i}", f"b{i % 7}") for i in range(30)] + [
    ("new", "b0"),
    ("u0", ' "new"'),
    ("new", "new"),
]


@pytest.fixture
def training(tmp_path):
    return write_csv_files(
        tmp_path / "training",
        a=["user_id, business_id, stars", *LINES[:90], "broken"],
        b=LINES[90:],
    )


@pytest.fixture
def requests(tmp_path):
    return write_csv_files(
        tmp_path / "requests",
        a=[*(f"{u},{b},4.25" for u, b in REQUESTS), "u0,b0", "user_id,x", ",b1"],
    )


@pytest.fixture
def model(spark, tmp_path):
    path = str(tmp_path / "model")
    save_factors(
        make_factor_model(
            spark, {"a": [1, 0], "b": [0, 1]}, {"x": [5, 1], "y": [4, 2], "z": [3, 3]}
        ),
        path,
    )
    return path


def expected_predictions(case):
    if case == 2:
        reference = BruteForce(RATINGS, "user", "directed")
        return {pair: round(reference.estimate(*pair), 2) for pair in REQUESTS}
    reference = BruteForce(RATINGS, "business", "centered")
    return {pair: reference.estimate(*pair) for pair in REQUESTS}


def test_each_predict_case_overwrites_previous_output(
    spark, tmp_path, training, requests
):
    output = str(tmp_path / "out")
    main(["predict", training, requests, "1", output])
    als_predictions = collect_by_key(
        read_predictions(spark, output), PAIR_KEYS, "prediction"
    )
    assert als_predictions.keys() == set(REQUESTS)
    assert [als_predictions[pair] for pair in REQUESTS[-3:]] == [3, 3, 3]
    for case in (2, 3):
        main(["predict", training, requests, str(case), output])
        assert_close(
            collect_by_key(read_predictions(spark, output), PAIR_KEYS, "prediction"),
            expected_predictions(case),
        )
    assert collect_sorted_rows(spark.read.parquet(f"{output}.rejected")) == [
        ("requests", 36, "a.csv", ",b1", "empty_id"),
        ("training", 92, "a.csv", "broken", "short"),
    ]


def test_invalid_arguments_fail_before_writing_output(
    spark, tmp_path, training, requests, capsys
):
    output = str(tmp_path / "out")
    with pytest.raises(ValueError, match="unknown case 4"):
        predict_files(spark, training, requests, 4, output)
    with pytest.raises(FileNotFoundError):
        predict_files(spark, training, str(tmp_path / "absent"), 3, output)
    for overlapping_path in (training, f"{training}/out", str(tmp_path)):
        with pytest.raises(FileExistsError, match="overlaps"):
            predict_files(spark, training, requests, 3, overlapping_path)
    with pytest.raises(SystemExit, match="1"):
        main(["predict", training, requests, "3", output, "--strict"])
    assert "short in a.csv" in capsys.readouterr().err
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "a.csv",
        "a.csv",
        "b.csv",
        "requests",
        "training",
    ]


def test_validate_reports_rmse_for_each_method(spark, training, requests, capsys):
    main(["validate", training, requests])
    report = json.loads(capsys.readouterr().out)
    assert report["n"] == len(REQUESTS)
    assert report["als_rmse"] > 0
    for case, metric in ((2, "user_based_rmse"), (3, "item_based_rmse")):
        squared_errors = [
            (prediction - 4.25) ** 2
            for prediction in expected_predictions(case).values()
        ]
        assert report[metric] == pytest.approx(
            (sum(squared_errors) / len(squared_errors)) ** 0.5
        )


def test_score_loads_embeddings_from_train_output(spark, tmp_path, requests, capsys):
    lines = [
        "stars,user_id,business_id",
        "oops,first,b0",
        *(f'{stars},"{u}",{b}' for u, b, stars in RATINGS),
    ]
    embeddings_dir = tmp_path / "embeddings"
    output = str(tmp_path / "out")
    main(
        [
            "train",
            write_csv_files(tmp_path / "export", a=lines),
            str(embeddings_dir),
            "--dim",
            "4",
            "--epochs",
            "2",
        ]
    )
    history = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(epoch["epoch"], epoch["n"]) for epoch in history] == [
        (1, len(RATINGS)),
        (2, len(RATINGS)),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(embeddings_dir / "rejected")), "line"
    ) == [("oops,first,b0",)]

    vectors = load_factors(spark, str(embeddings_dir / "model")).vectors
    user_ids = [user for user, _, _ in RATINGS]
    first_seen = [
        (idx, user, user_ids.count(user))
        for idx, user in enumerate(dict.fromkeys(user_ids), start=1)
    ]
    assert (
        collect_sorted_rows(vectors.where("side = 'user'"), "idx", "id", "n")
        == first_seen
    )

    main(["score", str(embeddings_dir / "model"), requests, output, "--plain-csv"])
    users, businesses = collect_vectors(vectors)
    expected = {
        (u, b): users[u] @ businesses[b] if u in users and b in businesses else 3
        for u, b in REQUESTS
    }
    assert_close(
        collect_by_key(read_predictions(spark, output), PAIR_KEYS, "prediction"),
        expected,
    )


def test_recommend_excludes_rated_pairs(spark, tmp_path, model):
    output = str(tmp_path / "out")
    main(
        [
            "recommend",
            model,
            write_csv_files(tmp_path / "rated", a=["a,x,5", "b,z,oops"]),
            output,
            "--count",
            "1",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        ("a", "y", 1, 4),
        ("b", "z", 1, 3),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}.rejected"), "line") == [
        ("b,z,oops",)
    ]


def test_serve_rerun_processes_only_new_requests(spark, tmp_path, model):
    input_dir = str(tmp_path / "inbox")
    output = str(tmp_path / "out")
    requests = [(1, "a", "x", None, at(0)), (2, "b", "new", None, at(1))]
    for batch in (requests[:1], requests):
        table(spark, batch, REQUEST_EVENT_SCHEMA).write.mode("append").parquet(
            input_dir
        )
        main(["serve", model, input_dir, output])
    assert collect_sorted_rows(
        VersionedTable(spark, f"{output}/table").read(), "request_id", "prediction"
    ) == [(1, 5), (2, 3)]


def test_query_runs_by_name(spark, tmp_path, capsys):
    data_dir = tmp_path / "data"
    output = str(tmp_path / "out")
    make_ratings_df(
        spark, [("a", "x", 4.0), ("b", "x", 1.0), *INVALID_RATINGS]
    ).write.parquet(str(data_dir / "ratings.parquet"))
    main(["query", "business_means", str(data_dir), "--output", output])
    assert collect_sorted_rows(spark.read.parquet(output)) == [("x", 2, 2, 5, 2.5)]
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert "business_means: Each business's rating count" in capsys.readouterr().out


def test_encoded_ratings_round_trip_through_storage(spark, tmp_path):
    write_encoded(
        make_ratings_df(
            spark, [*INVALID_RATINGS, ("z", "y", 1.0), ("a", "y", 2.0), ("z", "x", 3.0)]
        ),
        str(tmp_path),
    )
    decoded = collect_sorted_rows(
        read_decoded(spark, str(tmp_path)),
        "stars",
        "user_idx",
        "business_idx",
        *PAIR_KEYS,
    )
    assert decoded == [(1, 1, 1, "z", "y"), (2, 2, 1, "a", "y"), (3, 1, 2, "z", "x")]
