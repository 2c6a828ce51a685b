"""Queries that dictionary-encode user and business ids as integers."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import encoding
from starcast.plans.training import read_decoded, write_encoded
from starcast.queries import sql
from starcast.queries.inputs import load_ratings_and_holdout
from starcast.sources.dataset import read_table
from starcast.workspace import new_storage_path


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense 0-based indices, in id order, to every id in the training data or the requests."""
    return encoding.build_id_dictionary(*load_ratings_and_holdout(spark, data_dir))


ID_DICTIONARY_SQL = f"""
    SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INTEGER AS idx,
           bool_or(training) AS in_training
    FROM {sql.unpivot_sides("(SELECT *, true AS training FROM ratings UNION ALL SELECT *, false FROM holdout)")}
    GROUP BY side, id"""


def first_seen_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense 1-based indices to ids in order of first appearance in the ratings."""
    return encoding.build_first_seen_dictionary(read_table(spark, data_dir, "ratings"))


FIRST_SEEN_DICTIONARY_SQL = f"""
    SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY min(seq)))::INTEGER AS idx, min(seq) AS first_seq
    FROM {sql.unpivot_sides("ratings")} GROUP BY side, id"""


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid ratings with integer-encoded ids, then read them back and decode the ids."""
    path = new_storage_path(spark, "encoded")
    write_encoded(read_table(spark, data_dir, "ratings"), path)
    return read_decoded(spark, path)


ENCODE_RATINGS_SQL = f"""
    SELECT seq, (dense_rank() OVER (ORDER BY user_first))::INTEGER AS user_idx,
           (dense_rank() OVER (ORDER BY business_first))::INTEGER AS business_idx, stars, user_id, business_id
    FROM (SELECT *, min(seq) OVER (PARTITION BY user_id) AS user_first,
                 min(seq) OVER (PARTITION BY business_id) AS business_first
          FROM {sql.RATINGS})"""
