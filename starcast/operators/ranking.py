"""Skew-tolerant row numbering and top-k selection within groups."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    rint,
    row_number,
    spark_partition_id,
)

from starcast.workspace import store

# Scores are compared at nine decimal places so that floating-point noise does not break ties.
SCORE_SCALE = 1e9


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, ordered by ``order_cols``, without shuffling a whole group to one task.

    Range partitioning splits a large group into sorted runs. The window function sees only one row per run, and
    computes that run's offset within the group.
    """
    ordered = df.orderBy(*group_cols, *order_cols).withColumns(
        {"run": spark_partition_id(), "row_id": monotonically_increasing_id()}
    )
    ordered = store(ordered, "ordered")
    running_count = F.sum("n_rows").over(Window.partitionBy(*group_cols).orderBy("run"))
    offsets = (
        ordered.groupBy(*group_cols, "run")
        .agg(count("*").alias("n_rows"), F.max("row_id").alias("last_row_id"))
        .select(
            *group_cols, "run", (running_count - col("last_row_id")).alias("offset")
        )
    )
    return ordered.join(offsets, [*group_cols, "run"]).select(
        *df.columns, expr("row_id + offset").alias(output_col)
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tie_break_col: str, k: int
) -> DataFrame:
    """Add ``rank`` within each group by descending score, and keep the top ``k`` rows.

    Spark applies the limit on both sides of the shuffle, so a large group sends at most ``k`` rows per task.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        rint(col(score_col) * SCORE_SCALE).desc(), tie_break_col
    )
    return df.withColumn("rank", row_number().over(rank_window)).where(f"rank <= {k}")


def top_k_per_sorted_group(
    groups: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each group's top ``k`` scores, like ``top_k_per_group`` for NumPy arrays.

    ``groups`` must be sorted. Ties go to the lower index.
    """
    sorted_indices = np.lexsort((-np.rint(scores * SCORE_SCALE), groups))
    ranks = np.arange(1, len(groups) + 1) - np.searchsorted(groups, groups)
    return sorted_indices[ranks <= k], ranks[ranks <= k].astype(np.int32)
