"""Fine-tune a factor model with small, exactly reproducible full-batch Adam updates on absolute error."""

from pyspark.sql import DataFrame

from starcast.models.adam import FULL_BATCH_FLOAT, full_batch_step
from starcast.models.embeddings import with_optimizer_state
from starcast.models.factors import FactorModel
from starcast.operators.rating_blocks import BLOCK_SIZE, RatingBlocks
from starcast.schema import SIDE_ID_KEYS
from starcast.workspace import IterationCheckpoint


def fine_tune(
    model: FactorModel,
    ratings: DataFrame,
    steps: int = 10,
    learning_rate: float = 0.001,
    block_size: int = BLOCK_SIZE,
) -> FactorModel:
    """Train on the usable ratings whose ids both have a vector. Vectors with no such rating are left unchanged."""
    blocks = RatingBlocks(model.known_ratings(ratings), block_size, by_area=True)
    step = full_batch_step(model.dim, learning_rate, blocks.n_ratings)
    checkpoint = IterationCheckpoint("fine-tuning")
    vectors = model.vectors.select(*SIDE_ID_KEYS, "features")
    state = with_optimizer_state(blocks.state_of(vectors), model.dim, FULL_BATCH_FLOAT)
    for _ in range(steps):
        state = checkpoint.advance(blocks.update(state, step))
    tuned_vectors = state.select(vectors.columns)
    return FactorModel(
        tuned_vectors.union(vectors.join(tuned_vectors, SIDE_ID_KEYS, "left_anti")),
        model.dim,
    )
