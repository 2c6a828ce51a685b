"""A skew-resistant inner equi-join that balances partitions by output size rather than input size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64

from starcast.workspace import (
    concurrently,
    store,
    store_with_metrics,
    compute_task_count,
)

_TILE_KEYS = ["left_tile", "right_tile"]


class TiledJoin:
    """A salted join over tiles of about ``tile`` rows per side, with the task count scaled to ``n_pairs``.

    Spark sizes join tasks by input rows, so a key with many rows on both sides would otherwise stay in a single task.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        tile: int,
        pairs_per_task: int,
    ):
        spark, on = left.sparkSession, list(on)
        left, right = concurrently(
            spark, lambda: store(left, "left-rows"), lambda: store(right, "right-rows")
        )
        tagged_keys = left.selectExpr(*on, "true AS is_left").union(
            right.selectExpr(*on, "false")
        )
        key_counts = tagged_keys.groupBy(on).agg(
            expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) n_right")
        )
        key_counts, metrics = store_with_metrics(
            key_counts.where("n_left > 0 AND n_right > 0"),
            "tile-counts",
            n_pairs="nvl(sum(double(n_left) * n_right), 0)",
        )
        self.n_pairs = int(metrics["n_pairs"])
        self._square = on + _TILE_KEYS
        n_tasks = compute_task_count(spark, self.n_pairs, pairs_per_task)

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            own_tile = pmod(xxhash64(*df.columns), ceil(col(f"n_{side}") / tile)).alias(
                f"{side}_tile"
            )
            other_tile = expr(
                f"explode(sequence(0, (n_{other_side} - 1) div {tile})) AS {other_side}_tile"
            )
            return (
                df.join(key_counts, on)
                .select(*df.columns, own_tile, other_tile)
                .repartition(n_tasks, *self._square)
            )

        self._left = assign_tiles(left, "left", "right")
        self._right = assign_tiles(right, "right", "left")

    def rows(self) -> DataFrame:
        """Return the join result, with one row per matching pair."""
        return self._left.join(self._right.hint("merge"), self._square).drop(
            *_TILE_KEYS
        )

    def map_squares(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the left and right rows of each tile, for pairwise work suited to matrix operations."""
        left = self._left.groupBy(self._square)
        right = self._right.groupBy(self._square)
        return left.cogroup(right).applyInArrow(func, schema)
