"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.embeddings import EmbeddingSettings
from starcast.models.factors import FactorModel, load_factors, save_factors
from starcast.operators.matrix import RatingMatrix
from starcast.sources.dataset import read_table
from starcast.sources.lines import unpack_lines
from starcast.workspace import new_storage_path, create_scratch_dir


def load_ratings_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the training ratings and the holdout pairs with their ground-truth stars."""
    return read_table(spark, data_dir, "ratings"), read_table(
        spark, data_dir, "holdout"
    )


def load_ratings_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the training ratings and the feed of subsequent rating events."""
    return read_table(spark, data_dir, "ratings"), read_table(
        spark, data_dir, "rating_feed"
    )


def load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Build the rating matrix from the training ratings."""
    return RatingMatrix.from_ratings(read_table(spark, data_dir, "ratings"))


def load_matrix_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[RatingMatrix, DataFrame]:
    """Build the training rating matrix and look up the holdout pairs in it."""
    return RatingMatrix.with_requests(*load_ratings_and_holdout(spark, data_dir))


def saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load a factor model from the user and business vector tables."""
    users, businesses = (
        read_table(spark, data_dir, name)
        for name in ("user_vectors", "business_vectors")
    )
    return FactorModel.from_tables(users, businesses, EmbeddingSettings.dim)


def csv_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Unpack a table of raw lines into CSV files and return their path."""
    lines = read_table(spark, data_dir, table_name)
    return unpack_lines(
        lines,
        create_scratch_dir(spark, table_name),
        repeat_header=table_name == "export_lines",
    )


def save_and_reload(model: FactorModel) -> FactorModel:
    """Save a model to a new directory and load it back."""
    spark = model.vectors.sparkSession
    path = new_storage_path(spark, "model")
    save_factors(model, path)
    return load_factors(spark, path)
