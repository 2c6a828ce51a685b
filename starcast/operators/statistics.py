"""Counts, means and profiles of rating tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from starcast.operators.fingerprints import FingerprintFn, fingerprint_ids
from starcast.operators.ratings import unpivot_sides, is_usable, filter_usable
from starcast.schema import PAIR_KEYS, Side

PERCENTILES = (25, 50, 75, 90, 99)

# Theta sketches retain 2^14 hashes: they are exact below that cardinality and have a 0.8% standard error above it.
SKETCH_BITS = 14


def compute_id_statistics(
    ratings: DataFrame,
    fingerprint: FingerprintFn = col,
    pair_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``n``, ``n_distinct``, ``total`` and ``mean`` of the usable ratings per side and id.

    ``n_distinct`` counts distinct ids on the other side, while ``total`` and ``mean`` cover all ``n`` ratings. Ids are
    compared by ``fingerprint``, which is also returned. Pass ``pair_counts``, the rating count ``n`` per pair of
    fingerprints, to avoid recomputing it.
    """
    if pair_counts is None:
        pair_counts = (
            fingerprint_ids(filter_usable(ratings), fingerprint, *PAIR_KEYS)
            .groupBy(PAIR_KEYS)
            .agg(count("*").alias("n"))
        )
    join_keys = ["side", "fingerprint"]
    id_means = compute_id_means(ratings).withColumn("fingerprint", fingerprint("id"))
    duplicate_counts = (
        unpivot_sides(pair_counts.where("n > 1"), "n")
        .groupBy("side", "id")
        .agg(expr("sum(n - 1)"))
    )
    return id_means.join(
        duplicate_counts.toDF(*join_keys, "n_repeats"), join_keys, "left"
    ).selectExpr(
        "side",
        "id",
        "n",
        "n - nvl(n_repeats, 0) AS n_distinct",
        "total",
        "total / n AS mean",
        "fingerprint",
    )


def compute_id_means(ratings: DataFrame) -> DataFrame:
    """Return ``n``, ``total`` and ``mean`` of the usable ratings per side and id, for batch or streaming input."""
    return (
        unpivot_sides(filter_usable(ratings), "stars")
        .groupBy("side", "id")
        .agg(
            count("*").alias("n"),
            F.sum("stars").alias("total"),
            avg("stars").alias("mean"),
        )
    )


def compute_user_means(ratings: DataFrame) -> DataFrame:
    """Return per-user statistics. The user-based method centres a neighbour's ratings on ``neighbor_mean``."""
    return _compute_side_means(ratings, Side.USER).withColumn(
        "neighbor_mean", expr("total / n_distinct")
    )


def business_means(ratings: DataFrame) -> DataFrame:
    """Return each business's usable rating count ``n``, rater count ``n_distinct``, ``total`` and ``mean``."""
    return _compute_side_means(ratings, Side.BUSINESS)


def count_id_frequencies(df: DataFrame) -> DataFrame:
    """Count the rows per side and id, regardless of the values in other columns."""
    return unpivot_sides(df).groupBy("side", "id").agg(count("*").alias("n"))


def profile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts of rows, usable rows, users, businesses and pairs for each source."""
    return union_with_source({name: _profile_table(df) for name, df in sources.items()})


def approx_profile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct users, businesses and pairs for each source, plus a combined ``all`` row.

    Each source is scanned once, and only fixed-size sketches are shuffled.
    """
    metric_columns = {
        "n_users": ["user_id"],
        "n_businesses": ["business_id"],
        "n_pairs": PAIR_KEYS,
    }
    aggregates = [
        count("*").alias("n_rows"),
        *(
            _distinct_sketch(columns).alias(name)
            for name, columns in metric_columns.items()
        ),
    ]
    sketches = union_with_source(
        {name: df.agg(*aggregates) for name, df in sources.items()}
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in metric_columns
    ]
    return (
        sketches.withColumn("source", explode(array("source", lit("all"))))
        .groupBy("source")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def history_length_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles and the exact maximum of the rating count per user and per business."""
    summary = (
        count_id_frequencies(filter_usable(ratings))
        .groupBy("side")
        .agg(
            percentile_approx("n", [pct / 100 for pct in percentiles]).alias("length"),
            count("*").alias("n_ids"),
            F.max("n").alias("max_length"),
        )
    )
    return summary.withColumn("pct", lit(list(percentiles))).select(
        "side", inline(arrays_zip("pct", "length")), "n_ids", "max_length"
    )


def union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same schema, adding each table's name as a leading ``source`` column."""
    return reduce(
        DataFrame.union,
        [
            table.select(lit(name).alias("source"), "*")
            for name, table in tables.items()
        ],
    )


def _compute_side_means(ratings: DataFrame, side: Side) -> DataFrame:
    return (
        filter_usable(ratings)
        .groupBy(side.id_column)
        .agg(
            count("*").alias("n"),
            count_distinct(side.other.id_column).alias("n_distinct"),
            F.sum("stars").alias("total"),
            avg("stars").alias("mean"),
        )
    )


def _profile_table(df: DataFrame) -> DataFrame:
    return df.agg(
        count("*").alias("n_rows"),
        count_if(is_usable()).alias("n_usable"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("business_id").alias("n_businesses"),
        count_distinct(*PAIR_KEYS).alias("n_pairs"),
    )


def _distinct_sketch(columns: Sequence[str]) -> Column:
    """Build a theta sketch aggregate over ``columns``, ignoring rows in which any of them is null."""
    all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return theta_sketch_agg(when(all_not_null, xxhash64(*columns)), SKETCH_BITS)
