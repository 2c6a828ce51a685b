"""Schemas and reader for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starcast.schema import (
    LINE_SCHEMA,
    RATING_EVENT_SCHEMA,
    RATING_SCHEMA,
    REQUEST_EVENT_SCHEMA,
)

TABLE_SCHEMAS = {
    "train_lines": LINE_SCHEMA,
    "validation_lines": LINE_SCHEMA,
    "export_lines": LINE_SCHEMA,
    "ratings": RATING_SCHEMA,
    "holdout": RATING_SCHEMA,
    "rating_feed": RATING_EVENT_SCHEMA,
    "request_feed": REQUEST_EVENT_SCHEMA,
    "user_vectors": "user_id string, features array<double>",
    "business_vectors": "business_id string, features array<double>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
