"""Train embeddings incrementally on a stream of ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, zip_with

from starcast.functions.vectors import vector_mean
from starcast.models.embeddings import (
    EmbeddingSettings,
    init_embeddings,
    train_pass,
    with_optimizer_state,
)
from starcast.models.factors import FactorModel, model_table
from starcast.operators.rating_blocks import RatingBlocks
from starcast.operators.ratings import filter_usable
from starcast.schema import SIDE_ID_KEYS, Side
from starcast.sources.versioned import VersionedTable
from starcast.streaming.runner import (
    StreamJob,
    start_foreach_batch,
    idempotent_upsert,
    deduplicate_events,
)
from starcast.workspace import store


def update_embeddings(
    events: DataFrame,
    initial_model: FactorModel,
    job_dir: str,
    interval: str | None = None,
    settings: EmbeddingSettings = EmbeddingSettings(),
    n_epochs: int = 4,
) -> StreamJob:
    """Train on each micro-batch for ``n_epochs`` epochs and upsert the updated vectors.

    ``initial_model`` is used on the first run only. The job's ``table`` is a saved model that ``load_factors`` can read
    at any time; it also records which ids are new (``is_new``) and how many events (``n``) each has been trained on.
    """
    table = model_table(events.sparkSession, f"{job_dir}/table")
    if table.latest() is None:
        mean_vectors = dict(
            initial_model.vectors.groupBy("side")
            .agg(vector_mean("features", initial_model.dim))
            .collect()
        )
        state = with_optimizer_state(
            initial_model.vectors.selectExpr(
                *SIDE_ID_KEYS, "features", "false AS is_new", "0L AS n"
            ),
            initial_model.dim,
        )
        table.replace(
            state,
            dim=initial_model.dim,
            averages={
                side: mean_vectors.get(side, [0.0] * initial_model.dim) for side in Side
            },
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        idempotent_upsert(
            table,
            batch_id,
            lambda: _train_on_batch(batch, batch_id, table, settings, n_epochs),
        )

    query = start_foreach_batch(
        deduplicate_events(filter_usable(events), "event_id"),
        job_dir,
        process_batch,
        interval,
    )
    return StreamJob(
        [query], lambda: table.read().select("side", "id", "is_new", "n", "features")
    )


def _train_on_batch(
    batch: DataFrame,
    batch_id: int,
    table: VersionedTable,
    settings: EmbeddingSettings,
    n_epochs: int,
) -> DataFrame:
    """Return the trained rows for the batch's ids. New ids are initialized near their side's mean initial vector."""
    commit = table.latest()
    blocks = RatingBlocks(batch, settings.block_size)
    settings = replace(settings, dim=commit.notes["dim"])
    mean_vectors = {
        side: lit(vector) for side, vector in commit.notes["averages"].items()
    }
    side_mean = when(col("side") == Side.USER.value, mean_vectors[Side.USER]).otherwise(
        mean_vectors[Side.BUSINESS]
    )

    batch_counts = blocks.ids.withColumnRenamed("n", "n_added")
    existing_df = table.read(commit).join(batch_counts, SIDE_ID_KEYS)
    new_df = init_embeddings(
        batch_counts.join(existing_df, SIDE_ID_KEYS, "left_anti"),
        settings.dim,
        settings.seed,
    ).withColumns(
        {
            "features": zip_with("features", side_mean, lambda x, y: x + y),
            "is_new": lit(True),
            "n": lit(0),
        }
    )
    state = existing_df.unionByName(
        with_optimizer_state(new_df, settings.dim)
    ).withColumn("n", expr("n + n_added"))
    state = store(state.drop("n_added"), "batch-state")
    return train_pass(blocks, state, settings, batch_id, n_epochs).drop("places")
