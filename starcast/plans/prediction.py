"""Batch jobs that read rating and request CSV files and write predictions and recommendations.

Paths are validated before anything is written. Malformed lines go to a quarantine table, by default
``<output>.rejected``. Predictions are fully materialized before the previous run's output is overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, expr

from starcast.functions.stars import round_stars
from starcast.models.als import predict_als
from starcast.models.factors import load_factors
from starcast.models.methods import Method, predict
from starcast.models.neighborhood import predict_both
from starcast.operators.evaluation import join_truth, rmse
from starcast.operators.overlap import NO_CAP
from starcast.operators.statistics import union_with_source
from starcast.operators.vector_search import EXACT
from starcast.schema import PAIR_KEYS
from starcast.sources import files
from starcast.sources.prediction_csv import write_predictions
from starcast.sources.rating_csv import ParsedLines, read_pairs, read_ratings
from starcast.workspace import concurrently, store


def predict_files(
    spark: SparkSession,
    train_path: str,
    request_path: str,
    case: Method | int,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    legacy_format: bool = True,
    strict: bool = False,
    approximate: bool = False,
    k: int = NO_CAP,
) -> DataFrame:
    """Train the method selected by ``case``, then write and return one prediction per distinct requested pair."""
    method = Method(case)
    quarantine_path = _validate_paths(
        spark, [train_path, request_path], output_path, quarantine_path
    )
    training, requests = _read_inputs(spark, train_path, request_path, strict)
    files.overwrite_table(
        union_with_source(
            {"training": training.rejected, "requests": requests.rejected}
        ),
        quarantine_path,
    )
    predictions = store(
        predict(training.rows, requests.rows, method, approximate, k), "predictions"
    )
    write_predictions(predictions, output_path, legacy_format)
    return predictions


def score_files(
    spark: SparkSession,
    model_path: str,
    request_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    legacy_format: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Score the requested pairs with a saved factor model, write the predictions, and return them."""
    quarantine_path = _validate_paths(
        spark, [model_path, request_path], output_path, quarantine_path
    )
    model = load_factors(spark, model_path)
    requests = read_pairs(spark, request_path, strict)
    files.overwrite_table(
        union_with_source({"requests": requests.rejected}), quarantine_path
    )
    predictions = store(model.predict(requests.rows), "predictions")
    write_predictions(predictions, output_path, legacy_format)
    return predictions


def recommend_files(
    spark: SparkSession,
    model_path: str,
    rating_path: str,
    output_path: str,
    *,
    n: int = 10,
    recall: float = EXACT,
) -> DataFrame:
    """Write each user's top ``n`` unrated businesses, ranked by a saved factor model, as Parquet."""
    quarantine_path = _validate_paths(
        spark, [model_path, rating_path], output_path, quarantine_path=None
    )
    model = load_factors(spark, model_path)
    ratings = read_ratings(spark, rating_path)
    files.overwrite_table(
        union_with_source({"ratings": ratings.rejected}), quarantine_path
    )
    recommendations = store(
        model.recommend(ratings.rows, n=n, recall=recall), "recommendations"
    )
    files.overwrite_table(recommendations, output_path)
    return recommendations


def validate_files(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    *,
    approximate: bool = False,
    k: int = NO_CAP,
) -> DataFrame:
    """Return a single row with each method's RMSE over the labeled validation rows.

    The methods receive only the validation pairs, never their labels. ALS is evaluated against stars rounded to one
    decimal. ``approximate`` and ``k`` work as in ``predict``, so their accuracy loss can be measured in advance.
    """
    files.require_inputs(spark, train_path, validation_path)
    training, validation = (
        parsed.rows
        for parsed in _read_inputs(spark, train_path, validation_path, strict=False)
    )
    pairs = validation.select(PAIR_KEYS)
    neighborhood_predictions, als_predictions = concurrently(
        spark,
        lambda: predict_both(training, pairs, approximate, k),
        lambda: predict_als(training, pairs),
    )
    predictions = neighborhood_predictions.join(als_predictions, PAIR_KEYS)
    scored = join_truth(predictions, validation).withColumns(
        {
            "user_based": round_stars(col("user_based")),
            "short_stars": bround("stars", 1),
        }
    )
    return scored.agg(
        expr("nvl(sum(copies), 0) AS n"),
        rmse("prediction", "short_stars", "copies").alias("als_rmse"),
        rmse("user_based", "stars", "copies").alias("user_based_rmse"),
        rmse("item_based", "stars", "copies").alias("item_based_rmse"),
    )


def _read_inputs(
    spark: SparkSession, train_path: str, request_path: str, strict: bool
) -> list[ParsedLines]:
    return concurrently(
        spark,
        lambda: read_ratings(spark, train_path, strict),
        lambda: read_pairs(spark, request_path, strict),
    )


def _validate_paths(
    spark: SparkSession,
    input_paths: list[str],
    output_path: str,
    quarantine_path: str | None,
) -> str:
    """Check that the inputs exist and both outputs are safe to overwrite, and return the quarantine path."""
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}.rejected"
    files.require_inputs(spark, *input_paths)
    files.require_disjoint_paths(spark, output_path, quarantine_path)
    for path in (output_path, quarantine_path):
        files.require_disjoint_paths(spark, path, *input_paths)
        files.require_replaceable(spark, path)
    return quarantine_path
