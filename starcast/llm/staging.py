"""Staging of intermediate tables for the corpus operators, and the join key that links them back to the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, isnull, struct, xxhash64

from starcast.session import enable_shuffle_cleanup
from starcast.workspace import BROADCAST_ROWS, store_with_metrics


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config unless it is already set. It is not restored, as that would race with concurrent jobs."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def stage_with_metrics(
    df: DataFrame, name: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Write a DataFrame to the shared directory and return it with its row count ``n`` and any other aggregates.

    Upstream shuffle files are cleaned up immediately. They can be as large as the corpus and would otherwise accumulate.
    """
    enable_shuffle_cleanup(df.sparkSession)
    return store_with_metrics(df, name, n="count(*)", **aggregates)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back."""
    return stage_with_metrics(df, name)[0]


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if ``n_values``, the count of numeric values in ``df``, is small. Otherwise it is shuffled."""
    return broadcast(df) if n_values <= BROADCAST_ROWS else df


def stage_lookup(df: DataFrame, name: str) -> DataFrame:
    """Stage a numeric lookup table for a skewed join. Spark can split hot keys only if the other side is materialized."""
    staged_df, metrics = stage_with_metrics(df, name)
    return broadcast_if_small(staged_df, metrics["n"] * len(df.columns))


def document_key() -> Column:
    """Return a null-safe join ``key`` that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    # Match the key's type after it is written and read back. A mismatch would add a cast to joins and force a shuffle.
    stored_type = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"
    return (
        struct(isnull("doc_id"), "doc_id", xxhash64("text"))
        .cast(stored_type)
        .alias("key")
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs``, preserving all columns, by ``keep_flags``, which has a ``key`` and ``kept`` flag for each row.

    Most rows are kept, so only keys with a dropped row are joined, and only duplicate rows go through deduplication.
    """
    dropped_keys = keep_flags.groupBy("key").agg(
        expr("bool_and(kept) AS all_kept"), expr("bool_or(kept) AS one_kept")
    )
    dropped_keys, metrics = stage_with_metrics(
        dropped_keys.where("NOT all_kept"), "dropped", n_repeated="count_if(one_kept)"
    )
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    kept_df = keyed_df.join(
        broadcast_if_small(dropped_keys, 3 * metrics["n"]), "key", "left_anti"
    )
    if metrics["n_repeated"]:
        duplicates_df = keyed_df.join(
            broadcast_if_small(
                dropped_keys.where("one_kept"), 3 * metrics["n_repeated"]
            ),
            "key",
            "left_semi",
        )
        kept_df = kept_df.union(duplicates_df.dropDuplicates(["key"]))
    return kept_df.select("row.*")
