"""Cleaning and reshaping of rating rows (``seq``, ``user_id``, ``business_id``, ``stars``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from starcast.functions.stars import is_finite
from starcast.operators.ranking import add_row_numbers
from starcast.schema import PAIR_KEYS, Side
from starcast.workspace import store_with_metrics

PAGE_SIZE = 1000


def has_ids() -> Column:
    """Return whether both ``user_id`` and ``business_id`` are non-null."""
    return expr("user_id IS NOT NULL AND business_id IS NOT NULL")


def is_usable() -> Column:
    """Return the predicate used by ``filter_usable``. It never evaluates to null."""
    return has_ids() & is_finite("stars")


def filter_usable(ratings: DataFrame) -> DataFrame:
    """Keep the rows usable for training: both ids non-null and finite stars, even if outside the rating scale."""
    return ratings.where(is_usable())


def unpivot_sides(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row into one per non-null id, as ``side`` and ``id``, so that one shuffle serves both sides."""
    stack_expr = "stack(2, 'user', user_id, 'business', business_id) AS (side, id)"
    return df.selectExpr(stack_expr, *columns).where("id IS NOT NULL")


def select_side(table: DataFrame, side: Side, *columns: str) -> DataFrame:
    """Select one side of a per-id table, prefixing ``id`` and ``columns`` with the side for joining to pairs."""
    return table.where(f"side = '{side}'").selectExpr(
        *(f"{name} AS {side}_{name}" for name in ("id", *columns))
    )


def join_sides(
    pairs: DataFrame, table: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Look up both ids of each pair in a per-id table, adding ``user_<column>`` and ``business_<column>``."""
    joined = pairs
    for side in Side:
        joined = joined.join(select_side(table, side, *columns), side.id_column, how)
    return joined.select(
        *pairs.columns, *(f"{side}_{name}" for side in Side for name in columns)
    )


def preview(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in input order."""
    return ratings.orderBy("seq").limit(n)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest usable rating for each pair, by input order, with its version count."""
    return (
        filter_usable(ratings)
        .groupBy(PAIR_KEYS)
        .agg(
            F.max("seq").alias("seq"),
            max_by("stars", "seq").alias("stars"),
            count("*").alias("n_versions"),
        )
    )


def histories(ratings: DataFrame, side: Side) -> DataFrame:
    """Collect each id's ratings into one array in input order. Use ``paginate_histories`` if an id can have millions."""
    return _collect_history(filter_usable(ratings), side, [side.id_column])


def paginate_histories(
    ratings: DataFrame, side: Side, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Collect each id's ratings into numbered pages in input order, so that no row or task holds a whole long history."""
    usable = filter_usable(ratings)
    id_col = side.id_column
    multi_page_ids, metrics = store_with_metrics(
        usable.groupBy(id_col).count().where(f"count > {page_size}").select(id_col),
        "long-histories",
        n="count(*)",
    )
    paged = usable.join(multi_page_ids, id_col, "left_anti").withColumn("page", lit(1))
    if metrics["n"]:
        numbered = add_row_numbers(
            usable.join(multi_page_ids, id_col, "left_semi"), [id_col], ["seq"], "place"
        )
        paged = paged.unionByName(
            numbered.selectExpr(
                *usable.columns, f"int((place - 1) div {page_size} + 1) AS page"
            )
        )
    return _collect_history(paged, side, [id_col, "page"])


def _collect_history(df: DataFrame, side: Side, keys: list[str]) -> DataFrame:
    other_id = side.other.id_column
    entries = df.groupBy(keys).agg(
        sort_array(collect_list(struct("seq", other_id, "stars"))).alias("entries")
    )
    return entries.selectExpr(
        *keys,
        "bigint(size(entries)) AS n",
        f"transform(entries, e -> struct(e.{other_id}, e.stars)) AS history",
    )
