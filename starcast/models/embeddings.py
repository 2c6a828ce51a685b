"""Embeddings whose dot products predict star ratings, trained on mean absolute error with Adam.

MLlib's factorizations minimize squared error, so training is done here by parameter mixing (McDonald et al.,
NAACL 2010). In each epoch, every block of ratings trains a local replica of the vectors it needs. The replicas of
each vector are then averaged, weighted by the number of ratings each was trained on.

The state is checkpointed after every epoch, so training can be stopped and resumed.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform, xxhash64

from starcast.functions.matrices import to_matrix
from starcast.functions.vectors import seeded_uniform_vector
from starcast.models.adam import MINI_BATCH_FLOAT, mini_batch_step, new_optimizer
from starcast.models.factors import FactorModel
from starcast.operators.rating_blocks import BLOCK_SIZE, RatingBlock, RatingBlocks
from starcast.schema import SIDE_ID_KEYS
from starcast.sources.versioned import Commit, VersionedTable
from starcast.workspace import IterationCheckpoint, scratch_scope, store_with_metrics

# Vector components are initialized uniformly between -INIT_BOUND and INIT_BOUND.
INIT_BOUND = 0.05

_EPOCH_ERROR_SCHEMA = pa.schema(
    {"epoch": pa.int32(), "run_no": pa.int32(), "n": pa.int64(), "mae": pa.float64()}
)


@dataclass(frozen=True)
class EmbeddingSettings:
    """Hyperparameters that determine the trained model. The result is independent of cluster size.

    The learning rate is high because most users have one or two ratings, and so get only that many updates per epoch.
    """

    dim: int = 30
    epochs: int = 10
    learning_rate: float = 0.01
    batch_size: int = 256
    seed: int = 42
    block_size: int = BLOCK_SIZE

    def __post_init__(self):
        if (
            min(
                self.dim,
                self.epochs,
                self.learning_rate,
                self.batch_size,
                self.block_size,
            )
            <= 0
        ):
            raise ValueError(f"sizes and the learning rate must be positive: {self}")


@dataclass(frozen=True)
class TrainingRun:
    """The completed epochs of a training run, each committed as a version of ``table``."""

    blocks: RatingBlocks
    settings: EmbeddingSettings
    table: VersionedTable
    epochs: list[Commit]

    @property
    def model(self) -> FactorModel:
        """The model from the latest epoch."""
        return FactorModel(
            self.table.read(self.epochs[-1]).select(*SIDE_ID_KEYS, "features"),
            self.settings.dim,
        )

    def errors(self, ratings: DataFrame | None = None) -> DataFrame:
        """Return the error after each ``epoch`` on ``ratings``, which defaults to the training ratings.

        ``n`` counts the usable rows whose ids both have a vector and ``mae`` is their mean absolute error.
        ``run_no`` is the 1-based number of the run that trained the epoch. Errors not recorded during training are
        computed one epoch at a time, so that only one epoch's per-block vector replicas are on disk at once.
        """
        blocks = self.blocks
        if ratings is not None:
            blocks = RatingBlocks(
                self.model.known_ratings(ratings), self.settings.block_size
            )
        recorded = [
            commit.notes.get("previous_errors", {}).get(blocks.fingerprint)
            for commit in self.epochs[1:]
        ]

        def evaluate(commit: Commit) -> dict:
            state = self.table.read(commit)
            return _compute_mae(
                blocks,
                state if ratings is None else blocks.state_of(state),
                self.settings.dim,
            )

        rows = [
            commit.notes | (error or evaluate(commit))
            for commit, error in zip(self.epochs, [*recorded, None])
        ]
        return self.table.spark.createDataFrame(
            pa.Table.from_pylist(rows, _EPOCH_ERROR_SCHEMA)
        )


def train_embeddings(
    ratings: DataFrame,
    checkpoint_dir: str,
    settings: EmbeddingSettings = EmbeddingSettings(),
    stop_after: int | None = None,
    *,
    keep_weights: bool = True,
    holdout: DataFrame | None = None,
) -> TrainingRun:
    """Train on the usable ratings, saving the state to ``checkpoint_dir`` after each epoch.

    If the directory has checkpoints for the same ratings and settings, training resumes after the last committed
    epoch and produces the same model as an uninterrupted run. Otherwise it starts from scratch.

    If ``keep_weights`` is false, each checkpoint written by this application is deleted once the next is committed.
    Its errors on the ratings and on ``holdout`` are recorded first, and are the only results retained for that epoch.
    """
    blocks = RatingBlocks(ratings, settings.block_size)
    table = VersionedTable(ratings.sparkSession, checkpoint_dir)
    resume_key = asdict(settings) | {"epochs": None, "ratings": blocks.fingerprint}
    latest, commits = table.latest(), []
    if latest and latest.notes.get("identity") == resume_key:
        commits = [
            table.commit(latest.version - offset)
            for offset in reversed(range(latest.notes["epoch"]))
        ]
    metadata = {
        "dim": settings.dim,
        "identity": resume_key,
        "run_no": commits[-1].notes["run_no"] + 1 if commits else 1,
    }
    final_epoch = (
        settings.epochs if stop_after is None else min(stop_after, settings.epochs)
    )

    holdout_blocks = None
    if holdout is not None:
        holdout_blocks = RatingBlocks(
            FactorModel(blocks.ids, settings.dim).known_ratings(holdout),
            settings.block_size,
        )

    state = (
        blocks.state_of(table.read(commits[-1]))
        if commits
        else _build_initial_state(blocks, settings)
    )
    for epoch in range(len(commits) + 1, final_epoch + 1):
        errors = {}
        if commits and not keep_weights:
            errors[blocks.fingerprint] = _compute_mae(blocks, state, settings.dim)
        if commits and holdout_blocks:
            errors[holdout_blocks.fingerprint] = _compute_mae(
                holdout_blocks, holdout_blocks.state_of(state), settings.dim
            )
        next_state = train_pass(blocks, state, settings, shuffle_seed=epoch)
        commits.append(
            table.replace(next_state, epoch=epoch, previous_errors=errors, **metadata)
        )
        state = table.read(commits[-1])
        if not keep_weights:
            table.remove_superseded()
    return TrainingRun(blocks, settings, table, commits[:final_epoch])


def fit_embeddings(
    ratings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> FactorModel:
    """Train the same final model as ``train_embeddings`` without retaining intermediate epochs."""
    blocks = RatingBlocks(ratings, settings.block_size)
    checkpoint = IterationCheckpoint("embeddings")
    state = _build_initial_state(blocks, settings)
    for epoch in range(1, settings.epochs + 1):
        state = checkpoint.advance(
            train_pass(blocks, state, settings, shuffle_seed=epoch)
        )
    return FactorModel(state.select(*SIDE_ID_KEYS, "features"), settings.dim)


def train_pass(
    blocks: RatingBlocks,
    state: DataFrame,
    settings: EmbeddingSettings,
    shuffle_seed: int,
    local_epochs: int = 1,
) -> DataFrame:
    """Train each block on its ratings for ``local_epochs`` passes and return the updated state."""
    seed = [settings.seed, shuffle_seed]
    step = mini_batch_step(
        settings.dim, settings.learning_rate, settings.batch_size, local_epochs, seed
    )
    return blocks.update(state, step)


def init_embeddings(
    ids: DataFrame, dim: int = EmbeddingSettings.dim, seed: int = EmbeddingSettings.seed
) -> DataFrame:
    """Add small pseudo-random ``features`` that depend only on ``side``, ``id`` and the seed."""
    keyed = ids.withColumn("key", xxhash64("side", "id", lit(seed)))
    return keyed.select(
        *ids.columns, seeded_uniform_vector("key", dim, INIT_BOUND).alias("features")
    )


def with_optimizer_state(
    vectors: DataFrame, dim: int, dtype: DTypeLike = MINI_BATCH_FLOAT
) -> DataFrame:
    """Prepare vectors for training by adding an ``optimizer`` column with the initial Adam state."""
    features = col("features").cast("array<double>")
    return vectors.withColumns(
        {"features": features, "optimizer": lit(new_optimizer(dim, dtype))}
    )


def _build_initial_state(
    blocks: RatingBlocks, settings: EmbeddingSettings
) -> DataFrame:
    """Build seeded vectors with a constant offset, so dot products start near the typical rating instead of zero."""
    offset = math.sqrt(blocks.typical_stars / settings.dim)
    vectors = init_embeddings(blocks.ids.drop("n"), settings.dim, settings.seed)
    return with_optimizer_state(
        vectors.withColumn("features", transform("features", lambda x: x + offset)),
        settings.dim,
    )


def _compute_mae(blocks: RatingBlocks, state: DataFrame, dim: int) -> dict:
    """Return the rating count ``n`` and the mean absolute error ``mae`` of ``state`` on the blocks' ratings."""

    def compute_block_error(block: RatingBlock) -> pa.Table:
        features = to_matrix(block.state["features"], dim)
        ratings = block.ratings
        predictions = np.vecdot(
            *features.take([ratings["user"], ratings["business"]], axis=0)
        )
        total_error = ratings["copies"] @ np.abs(predictions - ratings["stars"])
        return pa.table({"n": [ratings["copies"].sum()], "error": [total_error]})

    block_errors = blocks.map(
        state, ["features"], compute_block_error, "n bigint, error double"
    )
    with scratch_scope(state.sparkSession):
        return store_with_metrics(
            block_errors, "block-errors", n="nvl(sum(n), 0)", mae="sum(error) / sum(n)"
        )[1]
