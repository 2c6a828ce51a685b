"""Test reading rating CSV files and writing prediction CSV files. The malformed lines are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from starcast.schema import LINE_SCHEMA, PREDICTION_SCHEMA
from starcast.sources.lines import add_line_numbers, scan_lines, unpack_lines
from starcast.sources.prediction_csv import read_predictions, write_predictions
from starcast.sources.rating_csv import (
    BadLineError,
    read_named_ratings,
    read_pairs,
    read_ratings,
)
from tests.support import (
    EDGE_CASE_IDS,
    collect_sorted_rows,
    session_settings,
    table,
    write_csv_files,
)

LINES = [
    "u1,b1,5.0",
    "user_id, business_id, stars",
    '"u2",b2,4',
    "u3, b3, 2.0 ",
    'u4,b4,10,extra,"more',
    "",
    "   ",
    "u5,b5",
    "u6,b6,abc",
    ",b7,3",
    "u8;b8;3",
    "\t",
    "user_id9,b9,-1e0",
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_numbered_lines(spark, directory):
    return collect_sorted_rows(
        add_line_numbers(scan_lines(spark, directory)), "line_no", "file_name", "line"
    )


def test_positional_reader_classifies_every_line(spark, tmp_path):
    parsed = read_ratings(spark, write_csv_files(tmp_path, a=LINES))
    assert collect_sorted_rows(parsed.rows) == [
        (1, "u1", "b1", 5.0),
        (3, '"u2"', "b2", 4.0),
        (4, "u3", " b3", 2.0),
        (5, "u4", "b4", 10.0),
        (13, "user_id9", "b9", -1.0),
    ]
    assert collect_sorted_rows(parsed.rejected) == [
        (8, "a.csv", "u5,b5", "short"),
        (9, "a.csv", "u6,b6,abc", "bad_stars"),
        (10, "a.csv", ",b7,3", "empty_id"),
        (11, "a.csv", "u8;b8;3", "short"),
        (12, "a.csv", "\t", "short"),
    ]
    expected_counts = {
        "accepted": 5,
        "header": 1,
        "blank": 2,
        "short": 3,
        "bad_stars": 1,
        "empty_id": 1,
    }
    assert dict(collect_sorted_rows(parsed.tally(), "verdict", "n")) == expected_counts


def test_read_pairs_does_not_require_stars(spark, tmp_path):
    parsed = read_pairs(spark, write_csv_files(tmp_path, a=LINES))
    assert collect_sorted_rows(parsed.rows.where("stars IS NULL")) == [
        (8, "u5", "b5", None),
        (9, "u6", "b6", None),
    ]
    assert collect_sorted_rows(parsed.rejected, "line_no", "reason") == [
        (10, "empty_id"),
        (11, "short"),
        (12, "short"),
    ]


def test_strict_mode_reports_first_malformed_line(spark, tmp_path):
    assert (
        read_ratings(
            spark, write_csv_files(tmp_path, a=LINES[:7]), strict=True
        ).rows.count()
        == 4
    )
    with pytest.raises(
        BadLineError, match="short in b.csv, line 8 of the input: 'u5,b5'"
    ):
        read_ratings(spark, write_csv_files(tmp_path, b=LINES[7:]), strict=True)


def test_lines_are_numbered_across_splits_and_files_in_name_order(spark, tmp_path):
    files = {
        name: [f"{name} line {i}" for i in range(size)]
        for name, size in (("a+b c", 40), ("b", 900), ("c", 300))
    }
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered = read_numbered_lines(spark, write_csv_files(tmp_path, **files))
    expected = [
        (f"{name}.csv", line) for name, lines in files.items() for line in lines
    ]
    assert numbered == [
        (line_no, *entry) for line_no, entry in enumerate(expected, start=1)
    ]


def test_unpacked_archive_preserves_line_order(spark, tmp_path):
    names = ["a", "a b%20+.csv", "a.csv", "b=c/d.csv", "é.csv"]
    expected = [
        (name, f' "{i}", \\ ' if i % 7 else "") for name in names for i in range(60)
    ]
    archive = [(5 * i, *entry) for i, entry in enumerate(expected)]
    with session_settings(spark, NO_COALESCE_CONF):
        directory = unpack_lines(
            table(spark, archive[::-1], LINE_SCHEMA), str(tmp_path)
        )
    assert len(list(tmp_path.glob("*/part-*"))) > len(names)
    assert [row[1:] for row in read_numbered_lines(spark, directory)] == expected


def test_id_with_leading_bom_is_preserved_in_every_part_file(spark, tmp_path):
    archive = table(
        spark, [(i, "a.csv", "\ufeffu,b,4") for i in range(60)], LINE_SCHEMA
    )
    with session_settings(spark, NO_COALESCE_CONF):
        directory = unpack_lines(archive, str(tmp_path))
    assert (
        collect_sorted_rows(read_ratings(spark, directory, strict=True).rows, "user_id")
        == [("\ufeffu",)] * 60
    )


def test_named_columns_are_resolved_per_file(spark, tmp_path):
    header = "user_id, business_id, stars"
    long_remark = '"' + 'so ""good"", ' * 3000 + '"'
    directory = write_csv_files(
        tmp_path,
        a=[header, "u1, b1 , 5.0", "", header, ' "u,2", " b""2", "4"', "u3,b3"],
        b=[
            '"stars",remark,"business_id",user_id',
            f"1,{long_remark},b4,u4",
            "four,,b5,u5",
            '2,,"",u6',
        ],
        c=["user_id,stars", "u7,3"],
    )
    parsed = read_named_ratings(spark, directory)
    assert collect_sorted_rows(parsed.rows) == [
        (2, "u1", "b1 ", 5.0),
        (5, "u,2", ' b"2', 4.0),
        (8, "u4", "b4", 1.0),
    ]
    reasons = dict(collect_sorted_rows(parsed.rejected, "line_no", "reason"))
    assert reasons == {6: "short", 9: "bad_stars", 10: "empty_id", 12: "empty_id"}


def test_named_reader_matches_csv_module_across_part_files(spark, tmp_path):
    rng = random.Random(0)
    ids = [
        "x" + "".join(rng.choices('a, "\\é', k=rng.randrange(6))) for _ in range(600)
    ]
    expected = [(ids[i], ids[i + 300], float(i)) for i in range(300)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("stars", "business_id", "user_id"), *(row[::-1] for row in expected)]
    )
    lines = buffer.getvalue().splitlines()
    archive = table(
        spark, [(i, "a.csv", line) for i, line in enumerate(lines)], LINE_SCHEMA
    )
    with session_settings(spark, NO_COALESCE_CONF):
        directory = unpack_lines(archive, str(tmp_path), repeat_header=True)
    assert len(list(tmp_path.glob("*/part-*"))) > 1
    assert [
        row[1:]
        for row in collect_sorted_rows(
            read_named_ratings(spark, directory, strict=True).rows
        )
    ] == expected


@pytest.mark.parametrize("legacy_format", [False, True])
def test_predictions_round_trip_exactly(spark, tmp_path, legacy_format):
    ids = [*EDGE_CASE_IDS, '"', '""', ' "a', "a\\", "#a", "two\nlines"]
    predictions = sorted(
        (user_id, user_id[::-1], (-1) ** i * 10.0 ** (i - 9) / 3)
        for i, user_id in enumerate(ids)
    )
    write_predictions(
        table(spark, predictions, PREDICTION_SCHEMA), str(tmp_path), legacy_format
    )
    assert collect_sorted_rows(read_predictions(spark, str(tmp_path))) == predictions


def test_legacy_format_uses_spaced_header_and_crlf(spark, tmp_path):
    for rows in ([("old", "old", 1.0)], [(' u"1', "b,1 ", 3.5)]):
        write_predictions(
            table(spark, rows, PREDICTION_SCHEMA).coalesce(1),
            str(tmp_path),
            legacy_format=True,
        )
    assert [Path(part).read_bytes() for part in tmp_path.glob("*.csv")] == [
        b'user_id, business_id, prediction\r\n" u""1","b,1 ",3.5\r\n'
    ]


def test_unrelated_data_is_not_overwritten(spark, tmp_path):
    write_csv_files(tmp_path, precious=["keep"])
    for path in (tmp_path, tmp_path / "precious.csv"):
        with pytest.raises(FileExistsError):
            write_predictions(table(spark, [], PREDICTION_SCHEMA), str(path))
    assert (tmp_path / "precious.csv").read_text() == "keep\n"


@pytest.mark.parametrize("name", ["part-00000.csv", ".hidden"])
def test_directory_resembling_spark_output_is_not_overwritten(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError):
        write_predictions(table(spark, [], PREDICTION_SCHEMA), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def test_interrupted_write_can_be_retried(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    write_predictions(table(spark, [("a", "x", 1.0)], PREDICTION_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(read_predictions(spark, str(tmp_path))) == [
        ("a", "x", 1.0)
    ]
