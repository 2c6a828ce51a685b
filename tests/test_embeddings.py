from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from starcast.models.embeddings import (
    EmbeddingSettings,
    fit_embeddings,
    init_embeddings,
    train_embeddings,
    train_pass,
    with_optimizer_state,
)
from starcast.models.fine_tuning import fine_tune
from starcast.operators.rating_blocks import RatingBlocks
from tests.support import (
    INVALID_RATINGS,
    assert_close,
    make_factor_model,
    make_low_rank_ratings,
    make_ratings_df,
    collect_sorted_rows,
    make_skewed_ratings,
    table,
    collect_vectors,
)

TRAINING, HELD_OUT = make_low_rank_ratings()
FAST_SETTINGS = EmbeddingSettings(dim=4, epochs=3, batch_size=32)


def test_initial_embeddings_depend_only_on_seed_side_and_id(spark):
    ids = [(side, f"id{i}") for side in ("user", "business") for i in range(200)]
    users, businesses = collect_vectors(
        init_embeddings(table(spark, ids, "side string, id string"))
    )
    weights = np.array([*users.values(), *businesses.values()])
    assert len(np.unique(weights)) == 400 * 30
    assert np.abs(weights).max() <= 0.05
    assert (weights.mean(), weights.std()) == pytest.approx((0, 0.0289), abs=0.001)
    single_id_df = table(spark, ids[7:8], "side string, id string")
    assert init_embeddings(single_id_df).first().features == list(users["id7"])
    assert init_embeddings(single_id_df, seed=1).first().features != list(users["id7"])


def test_first_adam_step_updates_each_weight_by_learning_rate(spark):
    vectors = with_optimizer_state(
        make_factor_model(spark, {"same": [1, 2]}, {"same": [3, 0.5]}).vectors, dim=2
    )
    blocks = RatingBlocks(make_ratings_df(spark, [("same", "same", 5.0)]))
    settings = EmbeddingSettings(dim=2, learning_rate=0.001)
    trained = train_pass(blocks, blocks.state_of(vectors), settings, shuffle_seed=0)
    users, businesses = collect_vectors(trained)
    assert [*users["same"], *businesses["same"]] == pytest.approx(
        [1.001, 2.001, 3.001, 0.501], abs=1e-7
    )


def test_heavy_users_and_duplicate_rows_do_not_skew_blocks(spark):
    rows = (
        [("busy", f"b{i}", 4.0) for i in range(2000)]
        + [("u0", "b0", 5.0)] * 2000
        + TRAINING[:2000]
    )
    blocks = RatingBlocks(make_ratings_df(spark, rows), block_size=500)
    assert blocks.n_ratings == 6000
    sizes_df = blocks.map(
        blocks.ids,
        reads=[],
        function=lambda block: pa.table(
            {"size": [len(block.ratings)], "n": [block.ratings["copies"].sum()]}
        ),
        schema="size bigint, n bigint",
    )
    max_block_size, n_ratings = sizes_df.selectExpr("max(size)", "sum(n)").first()
    assert max_block_size < 1000
    assert n_ratings == 6000


def test_blocks_per_user_are_bounded_by_rating_count(spark):
    rating_counts = {"whole": 50, "just over": 51, "thrice": 150}
    rows = [
        (user, f"b{i}", 4.0) for user, n in rating_counts.items() for i in range(n)
    ] + TRAINING
    blocks = RatingBlocks(make_ratings_df(spark, rows), block_size=500)
    n_blocks = {row.id: len(row.places) for row in blocks.ids.collect()}
    assert blocks.n_blocks > 10 and not blocks.users_whole
    assert (
        n_blocks["whole"] == 1
        and n_blocks["just over"] <= 2
        and n_blocks["thrice"] <= 3
    )


def test_train_pass_runs_one_task_per_block_without_shuffling_ratings(spark):
    blocks = RatingBlocks(make_ratings_df(spark, TRAINING), block_size=500)
    tasks_df = blocks.map(
        blocks.ids,
        [],
        lambda _: pa.table({"task": [TaskContext.get().partitionId()]}),
        "task bigint",
    )
    assert collect_sorted_rows(tasks_df) == [(task,) for task in range(blocks.n_blocks)]

    state = with_optimizer_state(init_embeddings(blocks.ids, dim=4), dim=4)
    plan = str(
        train_pass(blocks, state, FAST_SETTINGS, shuffle_seed=1)
        ._jdf.queryExecution()
        .executedPlan()
    )
    plan_above_scan = plan[: plan.index("Bucketed: true")].rpartition(
        "FlatMapCoGroupsInArrow"
    )[2]
    assert "Exchange" not in plan_above_scan
    assert not spark.catalog.listTables(pattern="starcast_*")


def test_users_in_same_cluster_are_colocated_in_few_blocks(spark):
    rows = [
        (f"u{cluster}-{u}", f"b{cluster}-{b}", 4.0)
        for cluster in range(40)
        for u in range(20)
        for b in range(5)
    ]
    blocks = RatingBlocks(make_ratings_df(spark, rows), block_size=200)
    assert blocks.n_blocks == 20
    assert blocks.ids.selectExpr("max(size(places))").first()[0] <= 2


def test_hot_key_update_is_independent_of_fan_out(spark):
    ratings = make_ratings_df(
        spark,
        [(f"u{i}", b, 1.0 + i % 5) for i in range(200) for b in ("hub", f"b{i // 9}")],
    )

    def train_with_fan_out(fan_out):
        blocks = RatingBlocks(ratings, block_size=40, fan_out=fan_out)
        state = with_optimizer_state(init_embeddings(blocks.ids, dim=4), dim=4)
        return collect_vectors(
            train_pass(blocks, state, EmbeddingSettings(dim=4), shuffle_seed=1)
        )

    for relayed, direct in zip(
        train_with_fan_out(fan_out=3), train_with_fan_out(fan_out=100)
    ):
        assert_close(relayed, direct, tolerance=1e-7)


def test_training_recovers_low_rank_matrix(spark, tmp_path):
    training = train_embeddings(
        make_ratings_df(spark, TRAINING + INVALID_RATINGS), str(tmp_path)
    )
    errors = collect_sorted_rows(training.errors(), "epoch", "n", "mae")
    assert [row[:2] for row in errors] == [
        (epoch, len(TRAINING)) for epoch in range(1, 11)
    ]
    assert errors[-1][2] < errors[0][2]

    held_out = [*HELD_OUT, HELD_OUT[0]]
    (users, businesses), stars = collect_vectors(training.model.vectors), np.array(
        [row[2] for row in held_out]
    )
    mae = np.abs(
        [users[user] @ businesses[business] for user, business, _ in held_out] - stars
    ).mean()
    assert mae < 0.3 * np.abs(stars - np.median(stars)).mean()
    holdout_errors_df = training.errors(
        make_ratings_df(spark, [*held_out, ("stranger", "b1", 1.0)])
    )
    assert collect_sorted_rows(holdout_errors_df)[-1] == pytest.approx(
        (10, 1, len(held_out), mae)
    )


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    ratings = make_ratings_df(spark, TRAINING)
    checkpoint_dir = tmp_path / "stopped"
    train_embeddings(ratings, str(checkpoint_dir), FAST_SETTINGS, stop_after=1)
    # Simulate the partial files left by an interrupted write.
    (checkpoint_dir / "data" / "unfinished").mkdir()
    (checkpoint_dir / "data" / "unfinished" / "part-00000.parquet").write_text("PAR1")
    (checkpoint_dir / "commits" / "unfinished.draft").write_text('{"version": 2, "sch')
    resumed = train_embeddings(
        make_ratings_df(spark, TRAINING[::-1]).repartition(3),
        str(checkpoint_dir),
        FAST_SETTINGS,
    )
    uninterrupted = train_embeddings(ratings, str(tmp_path / "unbroken"), FAST_SETTINGS)
    assert collect_sorted_rows(resumed.errors(), "epoch", "run_no") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    for actual, expected in zip(
        collect_vectors(resumed.model.vectors),
        collect_vectors(uninterrupted.model.vectors),
    ):
        assert_close(actual, expected, tolerance=1e-7)


def test_checkpointing_does_not_change_model(spark, tmp_path):
    ratings = make_ratings_df(spark, TRAINING)
    saved = train_embeddings(ratings, str(tmp_path), FAST_SETTINGS).model
    unsaved = fit_embeddings(ratings, FAST_SETTINGS)
    assert collect_sorted_rows(saved.vectors) == collect_sorted_rows(unsaved.vectors)


def test_changed_ratings_or_settings_restart_training(spark, tmp_path):
    runs = [
        (TRAINING, FAST_SETTINGS),
        (TRAINING[1:], FAST_SETTINGS),
        (TRAINING[1:], replace(FAST_SETTINGS, seed=7)),
    ]
    for last_epoch, (rows, settings) in enumerate(runs, start=1):
        training = train_embeddings(
            make_ratings_df(spark, rows), str(tmp_path), settings, stop_after=last_epoch
        )
        assert [commit.notes["run_no"] for commit in training.epochs] == [
            1
        ] * last_epoch


@pytest.mark.parametrize("block_size", [10_000, 15], ids=["whole-users", "split-users"])
def test_fine_tuning_matches_brute_force(spark, block_size):
    ratings = make_skewed_ratings(seed=5)
    rng = np.random.default_rng(0)
    users = {f"u{i}": rng.normal(size=3) for i in [*range(30), 99]} | {
        "u2": np.zeros(3)
    }
    businesses = {f"b{i}": rng.normal(size=3) for i in range(20)}
    model = make_factor_model(spark, users, businesses)
    tuned = fine_tune(
        model,
        make_ratings_df(spark, ratings + INVALID_RATINGS),
        steps=4,
        block_size=block_size,
    )

    weights = users | businesses
    known_ratings = [row for row in ratings if row[0] in users and row[1] in businesses]
    m = dict.fromkeys(weights, 0.0)
    v = dict.fromkeys(weights, 0.0)
    for step in range(1, 5):
        gradient = {key: np.zeros(3) for key in weights}
        for user, business, stars in known_ratings:
            loss_grad = np.sign(weights[user] @ weights[business] - stars) / len(
                known_ratings
            )
            gradient[user] += loss_grad * weights[business]
            gradient[business] += loss_grad * weights[user]
        for key in weights:
            m[key], v[key] = (
                0.9 * m[key] + 0.1 * gradient[key],
                0.999 * v[key] + 0.001 * gradient[key] ** 2,
            )
            m_hat = m[key] / (1 - 0.9**step)
            v_hat = v[key] / (1 - 0.999**step)
            weights[key] = weights[key] - 0.001 * m_hat / (np.sqrt(v_hat) + 1e-8)
    tuned_users, tuned_businesses = collect_vectors(tuned.vectors)
    assert_close(tuned_users | tuned_businesses, weights)
    assert (tuned_users["u99"] == users["u99"]).all()
