"""Convert between text files and DataFrames of numbered lines.

Ratings depend on input order: the last line wins for duplicate pairs, and embedding indices are assigned in order
of first appearance. Lines are numbered globally across the input, with files sorted by name.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from starcast.workspace import store

TEXT_SCHEMA = "line string"

# A path ends in either a plain file name or, for unpack_lines output, a partition directory and a part file.
_PATH_PATTERN = r"^(.*?)/(?:file_name=([^/]*)/part-(\d+))?[^/]*$"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` under ``path`` with its position columns: ``file_path``, ``split_start`` and ``row_id``."""
    return (
        spark.read.schema(TEXT_SCHEMA)
        .text(path, recursiveFileLookup=True)
        .selectExpr(
            "line",
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row_id",
        )
    )


def get_first_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the ``first_line`` of each ``file_path``."""
    return (
        raw_lines.where("split_start = 0")
        .groupBy("file_path")
        .agg(min_by("line", "row_id").alias("first_line"))
    )


def add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Replace the position columns from ``scan_lines`` with ``file_name`` and ``line_no``.

    The input must be unfiltered. Row ids are consecutive within a split, so only one row per split needs sorting.
    """
    split_keys = ["file_path", "split_start"]
    lines = store(raw_lines, "lines")
    directory = regexp_extract("file_path", _PATH_PATTERN, 1)
    part = regexp_extract("file_path", _PATH_PATTERN, 3)
    window = Window.partitionBy(lit(0)).orderBy(
        directory, "file_name", part.try_cast("bigint"), *split_keys
    )
    offsets = (
        lines.groupBy(split_keys)
        .agg(count("*").alias("n"), F.max("row_id").alias("last_row_id"))
        .withColumn("file_name", file_name(col("file_path")))
        .select(
            *split_keys,
            "file_name",
            (F.sum("n").over(window) - col("last_row_id")).alias("offset"),
        )
    )
    numbered = lines.join(store(offsets, "line-offsets"), split_keys).withColumn(
        "line_no", expr("row_id + offset")
    )
    return numbered.drop(*split_keys, "row_id", "offset")


def file_name(file_path: Column) -> Column:
    """Extract the source file name from a ``_metadata.file_path`` value."""
    partition_value = regexp_extract(file_path, _PATH_PATTERN, 2)
    basename = substring_index(file_path, "/", -1)
    return _percent_decode(
        when(partition_value == "", basename).otherwise(
            _percent_decode(partition_value)
        )
    )


def unpack_lines(lines: DataFrame, output_dir: str, repeat_header: bool = False) -> str:
    """Write a DataFrame of lines (``line_no``, ``file_name``, ``line``) as text files and return ``output_dir``.

    Each file becomes a partition directory of ordered part files, so large files are written in parallel. With
    ``repeat_header``, every part file starts with the first line of its source file.
    """
    # U+FEFF at the start of a part file would be read as a byte order mark. Prepend a blank line to keep it in the id.
    line_expr = r"if(startswith(line, '\uFEFF'), concat(chr(10), line), line)"
    if repeat_header:
        headers = lines.groupBy("file_name").agg(
            F.min("line_no").alias("header_no"),
            min_by("line", "line_no").alias("header"),
        )
        lines = lines.join(store(headers, "headers"), "file_name")
        is_partition_start = "row_id = shiftleft(bigint(spark_partition_id()), 33)"
        line_expr = f"if({is_partition_start} AND line_no > header_no, concat(header, chr(10), line), line)"
    (
        lines.orderBy("file_name", "line_no")
        .withColumn("row_id", monotonically_increasing_id())
        .selectExpr("file_name", f"{line_expr} AS line")
        .write.mode("append")
        .partitionBy("file_name")
        .text(output_dir)
    )
    return output_dir


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
