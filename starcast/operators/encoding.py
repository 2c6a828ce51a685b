"""Dictionary encoding of user and business ids as dense integer codes, in (``side``, ``id``, ``idx``) tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, expr

from starcast.operators.ranking import add_row_numbers
from starcast.operators.ratings import unpivot_sides, join_sides, select_side
from starcast.schema import PAIR_KEYS, SIDE_ID_KEYS, Side


def assign_codes(ids: DataFrame, order_by: Sequence[str], first: int) -> DataFrame:
    """Add ``idx`` to a table with one row per side and id, numbering each side from ``first`` by ``order_by``."""
    numbered = add_row_numbers(ids, ["side"], order_by, "idx").withColumn(
        "idx", expr(f"int(idx - 1 + {first})")
    )
    return numbered.select("side", "id", "idx", *ids.drop("side", "id").columns)


def get_all_ids(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct ids in the ratings or the requests, with an ``in_training`` flag."""
    ids = unpivot_sides(ratings, "true AS in_training").union(
        unpivot_sides(requests, "false AS in_training")
    )
    return ids.groupBy("side", "id").agg(bool_or("in_training").alias("in_training"))


def build_id_dictionary(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign 0-based codes in id order, independent of the input row order."""
    return assign_codes(get_all_ids(ratings, requests), ["id"], first=0)


def build_first_seen_dictionary(ratings: DataFrame) -> DataFrame:
    """Assign 1-based codes in order of first appearance, and include each id's ``first_seq``."""
    ids = (
        unpivot_sides(ratings, "seq")
        .groupBy("side", "id")
        .agg(F.min("seq").alias("first_seq"))
    )
    return assign_codes(ids, ["first_seq"], first=1)


def assign_new_codes(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Return entries for the ids in ``df`` missing from the dictionary, continuing its codes in ``seq`` order."""
    ids = (
        unpivot_sides(df, "seq")
        .groupBy("side", "id")
        .agg(F.min("seq").alias("first_seq"))
    )
    new_ids = assign_codes(
        ids.join(dictionary, SIDE_ID_KEYS, "left_anti"), ["first_seq"], first=1
    )
    max_codes = dictionary.groupBy("side").agg(F.max("idx").alias("highest"))
    return new_ids.join(broadcast(max_codes), "side", "left").selectExpr(
        "side", "id", "idx + nvl(highest, 0) AS idx"
    )


def encode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace both ids with ``user_idx`` and ``business_idx``, dropping rows with an id not in the dictionary."""
    return join_sides(df, dictionary, "idx", how="inner").drop(*PAIR_KEYS)


def decode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``business_id`` by looking up their codes in the dictionary."""
    decoded = df
    for side in Side:
        decoded = decoded.join(select_side(dictionary, side, "idx"), f"{side}_idx")
    return decoded.select(*df.columns, *PAIR_KEYS)
