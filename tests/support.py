"""Shared test data builders and assertion helpers. All ids and ratings are synthetic."""

import math
import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.models.factors import FactorModel
from starcast.schema import RATING_SCHEMA

INVALID_RATINGS = [
    (None, "b1", 4.0),
    ("u1", None, 4.0),
    ("u1", "b1", None),
    ("u1", "b1", math.nan),
    ("gone", "b2", math.inf),
]
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    '"a"',
    "a,b",
    "é",
    "é",
    "Ａ",
    "\U0001f35c",
    "user_id",
    "x" * 1300,
]


def table(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid a Python task on every later scan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_ratings_df(spark, rows):
    """Create a ratings DataFrame with shuffled rows, where ``seq`` follows the input order with gaps."""
    numbered = [(3 * i + 1, *row) for i, row in enumerate(rows)]
    random.Random(0).shuffle(numbered)
    return table(spark, numbered, RATING_SCHEMA)


def make_pairs_df(spark, pairs):
    """Create a DataFrame of requested pairs. A two-letter string is shorthand for one-letter user and business ids."""
    return table(spark, pairs, "user_id string, business_id string")


def make_factor_model(spark, users, businesses):
    sides = {"user": users, "business": businesses}
    rows = [
        (side, entity_id, [float(x) for x in vector])
        for side in sides
        for entity_id, vector in sides[side].items()
    ]
    return FactorModel(
        table(spark, rows, "side string, id string, features array<double>"),
        len(rows[0][2]),
    )


def collect_vectors(vectors_df):
    """Collect feature vectors into two id-to-array dicts, one for users and one for businesses."""
    rows = vectors_df.collect()
    return tuple(
        {row.id: np.array(row.features) for row in rows if row.side == side}
        for side in ("user", "business")
    )


def make_skewed_ratings(seed, stars=(1, 2, 2.5, 3, 4, 5, 0, -1)):
    """Generate sparse ratings with three popular businesses, two highly active users and some duplicate pairs."""
    rng = random.Random(seed)
    users = [f"u{i}" for i in range(40)]
    businesses = [f"b{i}" for i in range(24)]
    pairs = [(rng.choice(users), rng.choice(businesses)) for _ in range(70)]
    pairs += [
        (u, b)
        for b, fraction in (("b0", 0.7), ("b1", 0.5), ("b2", 0.3))
        for u in users
        if rng.random() < fraction
    ]
    pairs += [
        (u, b)
        for u, fraction in (("u0", 0.7), ("u1", 0.5))
        for b in businesses
        if rng.random() < fraction
    ]
    pairs += rng.choices(pairs, k=15)
    rng.shuffle(pairs)
    return [(user, business, float(rng.choice(stars))) for user, business in pairs]


def make_clustered_ratings():
    """Generate eight disjoint clusters, each with 150 users who rate 8 of its 30 businesses."""
    rng = random.Random(0)
    pairs = [
        (f"u{c}-{u}", f"b{c}-{b}")
        for c in range(8)
        for u in range(150)
        for b in rng.sample(range(30), 8)
    ]
    return [(user, business, float(rng.randint(1, 5))) for user, business in pairs]


def make_low_rank_ratings(seed=0):
    """Generate training and held-out ratings that are exact dot products of rank-2 latent factors."""
    rng = np.random.default_rng(seed)
    stars = rng.uniform(0.75, 1.55, (200, 2)) @ rng.uniform(0.75, 1.55, (2, 100))
    rows = [
        (f"u{u}", f"b{b}", float(stars[u, b]))
        for u, b in np.argwhere(rng.random(stars.shape) < 0.3)
    ]
    return [row for i, row in enumerate(rows) if i % 10], rows[::10]


def at(hours):
    return (
        None
        if hours is None
        else datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)
    )


def write_csv_files(directory, **files):
    """Write each list of lines to ``<name>.csv`` and return the directory path."""
    Path(directory).mkdir(exist_ok=True)
    for name, lines in files.items():
        Path(directory, f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first, for comparison with a literal list."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df, keys, *columns):
    """Collect a dict mapping each key tuple to the value, or tuple of values, of ``columns``. Keys must be unique."""
    rows = df.select(*keys, *columns).collect()
    values_by_key = {
        tuple(row[: len(keys)]): (
            row[-1] if len(columns) == 1 else tuple(row[len(keys) :])
        )
        for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_close(actual, expected, tolerance=1e-9):
    """Assert that two dicts of numbers, or of numeric sequences, are equal within an absolute tolerance."""
    assert actual.keys() == expected.keys()
    for key, value in expected.items():
        np.testing.assert_allclose(
            actual[key], value, rtol=0, atol=tolerance, err_msg=repr(key)
        )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual, data_dir, sql):
    """Assert that an Arrow table matches the SQL result: floats within 1e-9, with nulls and zeros matching exactly."""
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    key_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    actual, expected = (
        rows.sort_by([(name, "ascending") for name in key_cols + float_cols])
        for rows in (actual, expected)
    )
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if name in float_cols:
            float_values = np.array([actual_values, expected_values], float)
            np.testing.assert_allclose(
                *float_values, rtol=1e-9, atol=1e-9, err_msg=name
            )
            assert [(value is None, value == 0) for value in actual_values] == [
                (value is None, value == 0) for value in expected_values
            ]
        else:
            assert actual_values == expected_values, name


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
