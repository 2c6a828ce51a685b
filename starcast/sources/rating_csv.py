"""Read rating and request CSV files in two dialects.

*Positional* files contain ``user,business,stars``. Quotes are treated literally and nothing is trimmed; a header is
optional and may repeat anywhere. *Named* files start with a header that gives the positions of the three columns;
their fields may be double-quoted and have leading spaces.

Lines are parsed here rather than by Spark's CSV reader because each one must be accounted for: it is accepted,
skipped (blank or a header) or rejected with its raw text, location and rejection reason.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starcast.functions.stars import parse_stars
from starcast.schema import RATING_SCHEMA
from starcast.sources.lines import get_first_lines, add_line_numbers, scan_lines
from starcast.workspace import store

COLUMNS = ("user_id", "business_id", "stars")
REJECTION_REASONS = ("short", "empty_id", "bad_stars")

# Matches one named-dialect field and its trailing comma. Possessive quantifiers avoid stack overflows on long fields.
_NAMED_FIELD_PATTERN = r' *+((?:"[^"]*+")*+[^,]*+),'


class BadLineError(ValueError):
    """Raised when a malformed line is encountered in strict mode."""


@dataclass(frozen=True)
class ParsedLines:
    """Numbered lines with parsed fields and a ``verdict``: accepted, blank, header or one of ``REJECTION_REASONS``."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The accepted lines cast to the rating schema, with the line number as ``seq``."""
        accepted = self.lines.where("verdict = 'accepted'").withColumnRenamed(
            "line_no", "seq"
        )
        return accepted.to(StructType.fromDDL(RATING_SCHEMA))

    @property
    def rejected(self) -> DataFrame:
        """The malformed lines, with their line number, file name and rejection ``reason``."""
        return self.lines.where(is_rejected()).selectExpr(
            "line_no", "file_name", "line", "verdict AS reason"
        )

    def tally(self) -> DataFrame:
        """Count lines by file and verdict. The counts sum to the total number of input lines."""
        return self.lines.groupBy("file_name", "verdict").agg(count("*").alias("n"))


def read_ratings(spark: SparkSession, path: str, strict: bool = False) -> ParsedLines:
    """Read positional rating files. With ``strict``, a malformed line raises ``BadLineError``."""
    return _load(parse_ratings(scan_lines(spark, path)), strict)


def read_pairs(spark: SparkSession, path: str, strict: bool = False) -> ParsedLines:
    """Read positional files of pairs to score. Missing or invalid ``stars`` values become null."""
    return _load(parse_pairs(scan_lines(spark, path)), strict)


def read_named_ratings(
    spark: SparkSession, path: str, strict: bool = False
) -> ParsedLines:
    """Read rating files by header name. Column order may vary between files, and extra columns are ignored."""
    raw_lines = scan_lines(spark, path)
    header_names = transform(_split_named_fields("first_line"), _unquote)
    positions = {
        f"{column}_at": array_position(header_names, column).cast("int") - 1
        for column in COLUMNS
    }
    headers = store(get_first_lines(raw_lines).withColumns(positions), "headers")
    parsed = (
        raw_lines.join(headers, "file_path")
        .withColumn("fields", _split_named_fields("line"))
        .withColumns(
            {
                column: _unquote(expr(f"coalesce(get(fields, {column}_at), '')"))
                for column in COLUMNS
            }
        )
        .withColumn("stars", parse_stars(col("stars")))
    )
    verdict = _classify_line(
        header="line = first_line",
        min_fields=f"greatest({', '.join(positions)}) + 1",
        needs_stars=True,
    )
    return _load(parsed.select(*raw_lines.columns, *COLUMNS, verdict), strict)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse the positional ``line`` column of a batch or streaming DataFrame into ``COLUMNS`` and a ``verdict``."""
    return _parse_positional(lines, needs_stars=True)


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse lines like ``parse_ratings``, but treat ``stars`` as optional."""
    return _parse_positional(lines, needs_stars=False)


def is_rejected() -> Column:
    """Return a predicate matching parsed lines whose verdict is one of ``REJECTION_REASONS``."""
    return col("verdict").isin(*REJECTION_REASONS)


def _parse_positional(lines: DataFrame, needs_stars: bool) -> DataFrame:
    parsed = lines.withColumn(
        "fields", split("line", ",", len(COLUMNS) + 1)
    ).withColumns(
        {
            "user_id": get("fields", 0),
            "business_id": get("fields", 1),
            "stars": parse_stars(get("fields", 2)),
        }
    )
    verdict = _classify_line(
        header="user_id = 'user_id'",
        min_fields="3" if needs_stars else "2",
        needs_stars=needs_stars,
    )
    return parsed.select(*lines.columns, *COLUMNS, verdict)


def _classify_line(header: str, min_fields: str, needs_stars: bool) -> Column:
    return expr(f"""
        CASE WHEN trim(line) = '' THEN 'blank'
             WHEN {header} THEN 'header'
             WHEN size(fields) < {min_fields} THEN 'short'
             WHEN user_id = '' OR business_id = '' THEN 'empty_id'
             WHEN {needs_stars} AND stars IS NULL THEN 'bad_stars'
             ELSE 'accepted' END AS verdict""")


def _split_named_fields(line_col: str) -> Column:
    return regexp_extract_all(concat(line_col, lit(",")), lit(_NAMED_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'(?s)\A"(.*)"([^"]*)\z', "$1$2")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _load(parsed: DataFrame, strict: bool) -> ParsedLines:
    """Materialize the parsed lines so parsing runs once, retaining raw text only for rejected lines."""
    result = ParsedLines(
        add_line_numbers(parsed.withColumn("line", when(is_rejected(), col("line"))))
    )
    if strict and (bad_row := result.rejected.orderBy("line_no").first()):
        raise BadLineError(
            f"{bad_row.reason} in {bad_row.file_name}, line {bad_row.line_no} of the input: {bad_row.line!r}"
        )
    return result
