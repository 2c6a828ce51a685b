"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import table

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "digest",
    "block",
    "kept",
    "size",
    "run",
    "offset",
    "start",
    "counts",
    "a.b",
    "count(1)",
]

_SYLLABLES = "ka lo mi ne pu ra si to vé wa ßo 文".split()


def generate_text(seed, n_words):
    """Generate random synthetic words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows(long_words=60_000):
    """Return rows covering null and duplicate ids, duplicate rows, and null, empty, blank, tiny and very long texts."""
    return [
        (-5, generate_text("negative", 70)),
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "word"),
        (904, generate_text("twice", 60)),
        (904, generate_text("twice", 60)),
        (905, generate_text("one of two", 60)),
        (905, generate_text("two of two", 60)),
        (None, generate_text("twice", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
        (906, "nul\x00 byte, no\u00a0break, 🙂 and ▁ " * 3),
        (2**62, generate_text("long", long_words)),
    ]


def read_table_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    """Read a Parquet table from ``data_dir`` as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def documents(spark, rows, *extra_columns):
    """Create a ``doc_id, text`` DataFrame with ``CONFLICTING_COLUMNS`` and any ``extra_columns`` added."""
    return add_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string"), *extra_columns
    )


def add_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit(f"my {name}") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def conflicting_columns_preserved(rows, replaced=()):
    return all(
        row[name] == f"my {name}"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def id_order(doc_id):
    """Return a sort key that orders ids with nulls last."""
    return doc_id is None, doc_id
