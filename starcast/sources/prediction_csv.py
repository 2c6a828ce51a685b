"""Read and write prediction CSVs, stored as a directory of part files that each have a header."""

from pyspark.sql import DataFrame, SparkSession

from starcast.schema import PAIR_KEYS, PREDICTION_SCHEMA
from starcast.sources.files import overwrite_output

HEADER = "user_id,business_id,prediction"

# Header and line separator expected by existing downstream consumers.
LEGACY_HEADER = "user_id, business_id, prediction"
LEGACY_LINE_END = "\r\n"

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace in ids.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(
    predictions: DataFrame, path: str, legacy_format: bool = False
) -> None:
    """Write one line per prediction, overwriting the output of a previous run."""
    header, line_sep = (
        (LEGACY_HEADER, LEGACY_LINE_END) if legacy_format else (HEADER, "\n")
    )
    df = predictions.select(*PAIR_KEYS, "prediction").toDF(*header.split(","))
    overwrite_output(
        df.sparkSession,
        df.write.format("csv").options(**_CSV_OPTIONS, lineSep=line_sep),
        path,
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions in the default or legacy format. Values round-trip unchanged."""
    reader = spark.read.schema(PREDICTION_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).fillna("", PAIR_KEYS)
