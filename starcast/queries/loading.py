"""Parse the data directory's CSV files into typed rows and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.statistics import union_with_source
from starcast.queries import sql
from starcast.queries.inputs import csv_files
from starcast.sources import rating_csv
from starcast.sources.dataset import read_table
from starcast.sources.files import overwrite_table
from starcast.sources.rating_csv import ParsedLines
from starcast.workspace import new_storage_path


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one rating per accepted line of the training files."""
    return _get_accepted_rows(
        rating_csv.read_ratings(spark, csv_files(spark, data_dir, "train_lines"))
    )


READ_RATINGS_SQL = f"SELECT user_id, business_id, stars FROM {sql.FILE_RATINGS}"


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one pair per accepted line of the validation files, with ground-truth stars where present."""
    return _get_accepted_rows(
        rating_csv.read_pairs(spark, csv_files(spark, data_dir, "validation_lines"))
    )


READ_PAIRS_SQL = f"SELECT user_id, business_id, stars FROM {sql.parse_positional('validation_lines')}"


def read_named_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings from the export files, resolving each file's columns by header name rather than position."""
    return _get_accepted_rows(
        rating_csv.read_named_ratings(spark, csv_files(spark, data_dir, "export_lines"))
    )


READ_NAMED_RATINGS_SQL = f"""
    WITH fields AS (
        SELECT line_no, file_name,
               [if(f LIKE '"%', replace(regexp_replace(f, '^"(.*)"', '\\1'), '""', '"'), f)
                FOR f IN regexp_extract_all(line || ',', ' *((?:"[^"]*")*[^,]*),', 1)] AS f
        FROM export_lines),
    named AS (
        SELECT f[list_position(header, 'user_id')] AS user_id, f[list_position(header, 'business_id')] AS business_id,
               {sql.parse_decimal("f[list_position(header, 'stars')]")} AS stars
        FROM fields JOIN (SELECT file_name, arg_min(f, line_no) AS header FROM fields GROUP BY ALL) USING (file_name))
    SELECT * FROM named WHERE user_id <> '' AND business_id <> '' AND stars IS NOT NULL"""


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed training lines and return them with their file, line number and rejection reason."""
    rejected = ParsedLines(
        rating_csv.parse_ratings(read_table(spark, data_dir, "train_lines"))
    ).rejected
    path = new_storage_path(spark, "quarantine")
    overwrite_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def _line_status_sql(table_name: str, needs_stars: bool) -> str:
    return f"""(
        SELECT line_no, file_name, line,
               CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                    WHEN f[1] = 'user_id' THEN 'header'
                    WHEN len(f) < {3 if needs_stars else 2} THEN 'short'
                    WHEN '' IN (f[1], f[2]) THEN 'empty_id'
                    WHEN {needs_stars} AND {sql.parse_decimal("f[3]")} IS NULL THEN 'bad_stars'
                    ELSE 'accepted' END AS verdict
        FROM (SELECT *, string_split(line, ',') AS f FROM {table_name}))"""


REJECTED_RATING_LINES_SQL = f"""
    SELECT line_no, file_name, line, verdict AS reason FROM {_line_status_sql("train_lines", needs_stars=True)}
    WHERE verdict NOT IN ('blank', 'header', 'accepted')"""


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, skipped and rejected lines per training and validation file, to help identify bad files."""
    training = rating_csv.parse_ratings(read_table(spark, data_dir, "train_lines"))
    requests = rating_csv.parse_pairs(read_table(spark, data_dir, "validation_lines"))
    return union_with_source(
        {
            "training": ParsedLines(training).tally(),
            "requests": ParsedLines(requests).tally(),
        }
    )


LOAD_REPORT_SQL = f"""
    SELECT 'training' AS source, file_name, verdict, count(*) AS n
    FROM {_line_status_sql("train_lines", needs_stars=True)} GROUP BY ALL
    UNION ALL
    SELECT 'requests', file_name, verdict, count(*)
    FROM {_line_status_sql("validation_lines", needs_stars=False)} GROUP BY ALL"""


def _get_accepted_rows(parsed: ParsedLines) -> DataFrame:
    overwrite_table(
        parsed.rejected, new_storage_path(parsed.lines.sparkSession, "quarantine")
    )
    return parsed.rows.drop("seq")
