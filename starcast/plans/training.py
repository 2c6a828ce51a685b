"""Jobs that prepare training data and train and save models."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.embeddings import EmbeddingSettings, train_embeddings
from starcast.models.factors import FactorModel, load_factors, save_factors
from starcast.operators.encoding import (
    decode_ids,
    encode_ids,
    build_first_seen_dictionary,
)
from starcast.operators.ratings import filter_usable
from starcast.operators.statistics import count_id_frequencies
from starcast.plans.refresh import dictionary_table
from starcast.schema import SIDE_ID_KEYS
from starcast.sources import files
from starcast.sources.rating_csv import read_named_ratings
from starcast.sources.versioned import VersionedTable
from starcast.workspace import concurrently


def train_from_files(
    spark: SparkSession,
    train_path: str,
    output_path: str,
    settings: EmbeddingSettings = EmbeddingSettings(),
    *,
    strict: bool = False,
) -> FactorModel:
    """Train embeddings on CSV files with named columns, save them, and return the reloaded model.

    The output directory contains ``model`` (each id with its first-seen index ``idx``, rating count ``n`` and vector),
    ``history`` (training error per epoch), ``rejected`` (malformed lines) and ``epochs`` (checkpoints for resuming an
    interrupted run). A rerun overwrites them.
    """
    files.require_inputs(spark, train_path)
    files.require_disjoint_paths(spark, output_path, train_path)
    files.require_replaceable(spark, f"{output_path}/rejected")
    parsed = read_named_ratings(spark, train_path, strict)
    training_run, dictionary, _ = concurrently(
        spark,
        lambda: train_embeddings(parsed.rows, f"{output_path}/epochs", settings),
        lambda: build_first_seen_dictionary(parsed.rows).drop("first_seq"),
        lambda: files.overwrite_table(parsed.rejected, f"{output_path}/rejected"),
    )
    vectors = dictionary.join(count_id_frequencies(parsed.rows), SIDE_ID_KEYS).join(
        training_run.model.vectors, SIDE_ID_KEYS
    )
    concurrently(
        spark,
        lambda: VersionedTable(spark, f"{output_path}/history").replace(
            training_run.errors()
        ),
        lambda: save_factors(
            FactorModel(vectors, settings.dim), f"{output_path}/model"
        ),
    )
    return load_factors(spark, f"{output_path}/model")


def read_training_history(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the training metrics (``epoch``, ``run_no``, ``n``, ``mae``) written by ``train_from_files``."""
    return VersionedTable(spark, f"{output_path}/history").read()


def write_encoded(ratings: DataFrame, path: str) -> None:
    """Write the valid ratings with ids encoded as first-seen indices, plus the user and business dictionaries."""
    spark = ratings.sparkSession
    valid_ratings = filter_usable(ratings)
    dictionaries = dictionary_table(spark, f"{path}/dictionaries")
    commit = dictionaries.replace(
        build_first_seen_dictionary(valid_ratings).drop("first_seq")
    )
    encoded = encode_ids(valid_ratings, dictionaries.read(commit)).select(
        "seq", "user_idx", "business_idx", "stars"
    )
    VersionedTable(spark, f"{path}/ratings").replace(
        encoded, dictionary_version=commit.version
    )


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_encoded`` and decode the ids with the dictionary version that encoded them."""
    encoded = VersionedTable(spark, f"{path}/ratings")
    dictionaries = dictionary_table(spark, f"{path}/dictionaries")
    commit = encoded.latest()
    return decode_ids(
        encoded.read(commit),
        dictionaries.read(dictionaries.commit(commit.notes["dictionary_version"])),
    )
