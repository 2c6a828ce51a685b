"""Evaluate the prediction methods and the saved model on the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct

from starcast.functions.stars import DEFAULT_STARS
from starcast.models.neighborhood import (
    NeighborhoodModel,
    predict_both,
    recommend_item_based,
)
from starcast.operators.evaluation import (
    compare_methods,
    error_metrics,
    fit_blend,
    join_truth,
    prediction_error,
    ranking_quality,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import NO_CAP
from starcast.operators.ratings import filter_usable
from starcast.operators.requests import pair_status
from starcast.operators.statistics import union_with_source
from starcast.operators.weighting import ITEM_COSINE
from starcast.queries import sql
from starcast.queries.inputs import (
    load_rating_matrix,
    load_ratings_and_holdout,
    saved_model,
)
from starcast.queries.neighborhood import ITEM_BASED_RECOMMENDATIONS_SQL
from starcast.queries.scoring import TOP_BUSINESSES_PER_USER_SQL
from starcast.sources.dataset import read_table

NEIGHBOR_CAPS = (5, 15, 50, NO_CAP)

COMPARED_METHODS = {
    "user_based": "user_based",
    "item_based": "item_based",
    "constant": f"{DEFAULT_STARS}",
    "user_mean": f"coalesce(user_mean, {DEFAULT_STARS})",
    "business_mean": f"coalesce(business_mean, {DEFAULT_STARS})",
}

_BOTH_METHODS_SQL = f"""(
    SELECT user_id, stars, u.user_mean, u.business_mean, u.estimate AS user_based, i.estimate AS item_based
    FROM {sql.GROUND_TRUTH} JOIN {sql.USER_BASED.estimates()} u USING (user_id, business_id)
    JOIN {sql.ITEM_BASED.estimates()} i USING (user_id, business_id))"""


def predictions_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid holdout row with the saved model's prediction and its signed error."""
    scored = saved_model(spark, data_dir).score(
        filter_usable(read_table(spark, data_dir, "holdout"))
    )
    return scored.drop("cold").withColumn("error", expr("prediction - stars"))


PREDICTIONS_WITH_TRUTH_SQL = f"SELECT * EXCLUDE (cold), prediction - stars AS error FROM {sql.with_predictions(sql.GROUND_TRUTH)}"


def saved_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's training and holdout error, including cold-start rows."""
    model = saved_model(spark, data_dir)
    scored = {
        name: model.score(filter_usable(read_table(spark, data_dir, name)))
        for name in ("ratings", "holdout")
    }
    errors = {
        name: df.agg(*error_metrics(), count_if("cold").alias("n_cold"))
        for name, df in scored.items()
    }
    return union_with_source(errors).select("source", "n", "n_cold", "rmse", "mae")


SAVED_MODEL_ERROR_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, n, n_cold, rmse, mae
        FROM (SELECT {sql.ERROR_METRICS}, count(*) FILTER (WHERE cold) AS n_cold FROM {sql.with_predictions(sql.usable(name))})"""
    for name in ("ratings", "holdout")
)


def error_by_pair_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-based holdout error for warm pairs and for each cold-start category."""
    ratings, holdout = load_ratings_and_holdout(spark, data_dir)
    matrix, request_pairs = RatingMatrix.with_requests(ratings, filter_usable(holdout))
    predictions = NeighborhoodModel(matrix, ITEM_COSINE).predict(request_pairs)
    return prediction_error(
        predictions.withColumn("status", pair_status()), holdout, "status"
    )


ERROR_BY_PAIR_STATUS_SQL = f"""
    SELECT status, {sql.ERROR_METRICS}
    FROM (SELECT {sql.PAIR_STATUS} AS status, estimate AS prediction, stars
          FROM {sql.GROUND_TRUTH} JOIN {sql.ITEM_BASED.estimates()} USING (user_id, business_id))
    GROUP BY status"""


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of both neighborhood methods with constant, user-mean and business-mean baselines."""
    ratings, holdout = load_ratings_and_holdout(spark, data_dir)
    return compare_methods(
        predict_both(ratings, filter_usable(holdout)), holdout, COMPARED_METHODS
    )


METHOD_COMPARISON_SQL = f"WITH scored AS MATERIALIZED {_BOTH_METHODS_SQL} " + " UNION ALL ".join(
    f"SELECT '{name}' AS method, {sql.ERROR_METRICS} FROM (SELECT {prediction} AS prediction, stars FROM scored)"
    for name, prediction in COMPARED_METHODS.items()
)


def error_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both neighborhood methods' holdout error, bucketed by the number of businesses the user rated.

    Use this to choose a method per user. ``min_rated`` is the bucket's lower bound, either 0 or a power of two; the
    bucket extends up to the next power of two.
    """
    ratings, holdout = load_ratings_and_holdout(spark, data_dir)
    min_rated = expr("nvl(shiftleft(1L, length(bin(user_n_distinct)) - 1), 0)")
    predictions = predict_both(ratings, filter_usable(holdout)).withColumn(
        "min_rated", min_rated
    )
    return compare_methods(
        predictions,
        holdout,
        {name: name for name in ("user_based", "item_based")},
        "min_rated",
    )


ERROR_BY_HISTORY_LENGTH_SQL = f"""
    SELECT coalesce(1::BIGINT << floor(log2(n_rated + 0.5))::INTEGER, 0) AS min_rated, method, {sql.ERROR_METRICS}
    FROM (UNPIVOT {_BOTH_METHODS_SQL} ON user_based, item_based INTO NAME method VALUE prediction)
    LEFT JOIN (SELECT user_id, count(DISTINCT business_id) AS n_rated FROM {sql.RATINGS} GROUP BY ALL) USING (user_id)
    GROUP BY ALL"""


def neighbor_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-based holdout error with 5, 15 and 50 neighbors per pair, and with no limit (``k`` = 0)."""
    ratings, holdout = load_ratings_and_holdout(spark, data_dir)
    matrix, request_pairs = RatingMatrix.with_requests(ratings, filter_usable(holdout))
    predictions = NeighborhoodModel(matrix, ITEM_COSINE).predict(
        request_pairs, NEIGHBOR_CAPS
    )
    metric_structs = [
        struct(
            lit(k).alias("k"),
            *error_metrics(copies=f"if(k = {k}, copies, NULL)"),
            expr(f"nvl(sum(if(k = {k} AND capped, copies, 0)), 0) AS n_capped"),
        )
        for k in NEIGHBOR_CAPS
    ]
    errors = (
        join_truth(predictions, holdout)
        .agg(array(*metric_structs).alias("rows"))
        .select(inline("rows"))
    )
    return errors.select("k", "n", "n_capped", "rmse", "mae")


NEIGHBOR_COUNT_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT {k} AS k, n, n_capped, rmse, mae
        FROM (SELECT {sql.ERROR_METRICS}, count(*) FILTER (WHERE {k} > 0 AND n_neighbors > {k}) AS n_capped
              FROM {sql.GROUND_TRUTH} JOIN (SELECT *, estimate AS prediction FROM {sql.ITEM_BASED.estimates(k=k)})
              USING (user_id, business_id))""" for k in NEIGHBOR_CAPS
)


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear blend of the user-based and item-based estimates to the holdout ratings."""
    ratings, holdout = load_ratings_and_holdout(spark, data_dir)
    blend = fit_blend(
        predict_both(ratings, filter_usable(holdout)),
        holdout,
        "user_based",
        "item_based",
    )
    return blend.withColumnsRenamed(
        {"user_based_weight": "user_weight", "item_based_weight": "item_weight"}
    )


BLEND_WEIGHTS_SQL = f"""
    WITH scored AS MATERIALIZED (SELECT stars AS s, user_based AS x, item_based AS y FROM {_BOTH_METHODS_SQL}),
    fit AS (
        SELECT count(*) AS n, nullif(var_pop(x) * var_pop(y) - covar_pop(x, y) ** 2, 0) AS determinant,
               (covar_pop(x, s) * var_pop(y) - covar_pop(y, s) * covar_pop(x, y)) / determinant AS user_weight,
               (covar_pop(y, s) * var_pop(x) - covar_pop(x, s) * covar_pop(x, y)) / determinant AS item_weight,
               avg(s) - user_weight * avg(x) - item_weight * avg(y) AS intercept
        FROM scored)
    SELECT n, intercept, user_weight, item_weight,
           (SELECT sqrt(avg((intercept + user_weight * x + item_weight * y - s) ** 2)) FROM scored) AS rmse
    FROM fit"""


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout hit rate, recall and MRR for the item-based and saved models' top-10 recommendations."""
    ratings, holdout = load_ratings_and_holdout(spark, data_dir)
    recommendations = {
        "item_based": recommend_item_based(load_rating_matrix(spark, data_dir)),
        "saved_model": saved_model(spark, data_dir).recommend(ratings),
    }
    return union_with_source(
        {
            name: ranking_quality(ranked, ratings, holdout)
            for name, ranked in recommendations.items()
        }
    )


RECOMMENDATION_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, count(*) AS n_users, avg((n_hits > 0)::INTEGER) AS hit_rate,
               avg(n_hits / n_liked) AS recall, avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank
        FROM (SELECT count(*) AS n_liked, count(rank) AS n_hits, min(rank) AS first_hit
              FROM {sql.pairs(f"(FROM {sql.GROUND_TRUTH} WHERE stars >= 4)")}
              ANTI JOIN {sql.RATINGS} USING (user_id, business_id) LEFT JOIN ({ranked}) USING (user_id, business_id)
              GROUP BY user_id)"""
    for name, ranked in (
        ("item_based", ITEM_BASED_RECOMMENDATIONS_SQL),
        ("saved_model", TOP_BUSINESSES_PER_USER_SQL),
    )
)
