"""Run the file-based batch jobs on the data directory's CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from starcast.models.factors import save_factors
from starcast.models.methods import Method
from starcast.plans.prediction import predict_files, score_files, validate_files
from starcast.plans.training import train_from_files
from starcast.queries import sql
from starcast.queries.inputs import csv_files, saved_model
from starcast.schema import PAIR_KEYS
from starcast.sources.prediction_csv import read_predictions
from starcast.workspace import concurrently, new_storage_path


def als_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on the training files and write predictions for the validation pairs as CSV."""
    return predict_files(
        spark,
        *_prepare_input_paths(spark, data_dir),
        Method.ALS,
        new_storage_path(spark, "predictions"),
    )


def user_based_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the user-based model on the training files and write predictions for the validation pairs as CSV."""
    return predict_files(
        spark,
        *_prepare_input_paths(spark, data_dir),
        Method.USER_BASED,
        new_storage_path(spark, "predictions"),
    )


USER_BASED_PREDICTION_JOB_SQL = f"""
    SELECT * FROM {sql.Neighborhood("user", "directed", sql.FILE_RATINGS).predictions(sql.FILE_REQUESTS)}"""


def item_based_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the item-based model on the training files and write predictions for the validation pairs as CSV."""
    return predict_files(
        spark,
        *_prepare_input_paths(spark, data_dir),
        Method.ITEM_BASED,
        new_storage_path(spark, "predictions"),
    )


ITEM_BASED_PREDICTION_JOB_SQL = f"""
    SELECT * FROM {sql.Neighborhood("business", "centered", sql.FILE_RATINGS).predictions(sql.FILE_REQUESTS)}"""


def predict_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job for cases 1, 2 and 3, and join the three outputs on user and business id."""
    train_path, request_path = _prepare_input_paths(spark, data_dir)

    def run_case(method: Method) -> DataFrame:
        output_path = new_storage_path(spark, f"case-{method.value}")
        predict_files(spark, train_path, request_path, method.value, output_path)
        return read_predictions(spark, output_path).withColumnRenamed(
            "prediction", method.name.lower()
        )

    outputs = concurrently(spark, *(partial(run_case, method) for method in Method))
    return reduce(lambda left, right: left.join(right, PAIR_KEYS), outputs)


def validation_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three methods on the training files and compute each one's RMSE on the validation files."""
    return validate_files(spark, *_prepare_input_paths(spark, data_dir))


def saved_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation pairs with the saved embeddings and write the predictions as CSV."""
    model_path = new_storage_path(spark, "model")
    save_factors(saved_model(spark, data_dir), model_path)
    request_path = csv_files(spark, data_dir, "validation_lines")
    return score_files(
        spark, model_path, request_path, new_storage_path(spark, "predictions")
    )


SAVED_MODEL_SCORING_JOB_SQL = f"SELECT * FROM {sql.with_predictions(sql.FILE_REQUESTS)}"


def embedding_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings on the export files, save them, and return the saved vectors with their ids and indices."""
    return train_from_files(
        spark,
        csv_files(spark, data_dir, "export_lines"),
        new_storage_path(spark, "embeddings"),
    ).vectors


def _prepare_input_paths(spark: SparkSession, data_dir: str) -> list[str]:
    table_names = ("train_lines", "validation_lines")
    return concurrently(
        spark,
        *(
            partial(csv_files, spark, data_dir, table_name)
            for table_name in table_names
        ),
    )
