import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from starcast.llm import queries
from starcast.llm.suffix_dedup import RepeatSizes, find_repeats, remove_repeats
from starcast.llm.suffix_dedup.disk import SpillConfig, ExternalPriorityQueue
from starcast.llm.suffix_dedup.induced_sort import DiskText, iter_sorted_suffixes
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(rows, length):
    """Yield each row's id, removed spans and remaining bytes, using a lookup table of all byte windows."""
    rows, min_doc_id = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_doc_id.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_id[data[start : start + length]] < doc_id:
                removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, tuple(map(tuple, spans)), np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


def make_duplicate_span_rows():
    passage = generate_text("passage", 30)
    base = generate_text("base", 600)
    letters = "".join(map(chr, range(48, 110)))
    texts = [
        *(
            f"{generate_text(seed, seed)} {passage[seed % 7 :]} {generate_text(seed + 100, 3)}"
            for seed in range(25)
        ),
        *(replace_random_words(base, seed, seed) for seed in range(8)),
        *[
            base,
            generate_text("alone", 40) * 3,
            "a" * 3000,
            "a" * 49,
            "a" * 50,
            "ab" * 200,
            "ba" * 30,
        ],
        *[
            letters[:30],
            letters[30:],
            letters,
            f"<{letters[:49]}>",
            f"<{letters[:50]}>",
        ],
    ]
    return list(zip(random.Random(0).sample(range(len(texts)), len(texts)), texts))


def test_queue_orders_by_priority_then_insertion_across_spills(tmp_path):
    queue = ExternalPriorityQueue(
        np.int64, SpillConfig(str(tmp_path), block=7, queue_bytes=100)
    )
    priorities = np.random.default_rng(0).integers(-5, 5, 600)
    for batch in np.split(np.arange(600), 60):
        queue.push(priorities[batch], batch)
    assert (
        np.concatenate(list(queue.drain())).tolist()
        == np.argsort(priorities, kind="stable").tolist()
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("block", [4, 32, 1 << 16])
def test_suffix_order_and_lcp_match_naive_sort(tmp_path, block):
    rng = random.Random(block)
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    alphabets = b"a", b"ab", b"\x00\xff", b"\x00abc", bytes(range(256))
    texts = [
        bytes(rng.choices(letters, k=n)) * rng.randint(1, 3)
        for letters in alphabets
        for n in (0, 1, 2, 9, 90)
    ]
    for data in [
        *texts,
        fibonacci[-1],
        bytes(range(60)) * 2,
        bytes(range(60))[::-1] * 2,
    ]:
        text = DiskText.of_bytes(
            [np.frombuffer(data, np.uint8)],
            SpillConfig(str(tmp_path), block, queue_bytes=500),
            depth=8,
        )
        actual = [
            pair
            for batch in iter_sorted_suffixes(text)
            for pair in batch[["position", "common"]].tolist()
        ]
        order = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
        prefixes = [data[start : start + 8] for start in order]
        assert actual == list(
            zip(
                order,
                map(len, map(os.path.commonprefix, zip(prefixes, [b"", *prefixes]))),
            )
        )


def test_peak_memory_does_not_grow_with_shard_size(tmp_path):
    def measure_peak_memory(n_words):
        data = np.frombuffer((generate_text(0, n_words) * 2).encode(), np.uint8)
        text = DiskText.of_bytes(
            [data],
            SpillConfig(str(tmp_path), block=4096, queue_bytes=200_000),
            depth=50,
        )
        tracemalloc.start()
        try:
            assert sum(map(len, iter_sorted_suffixes(text))) == len(data)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(30_000) < 1.5 * measure_peak_memory(3_000)


@pytest.mark.parametrize(
    "length, sizes, long_words",
    [
        (50, RepeatSizes(), 40_000),
        (50, RepeatSizes(4_000, 8_000, 3, 3), 500),
        (9, RepeatSizes(crowd=20), 500),
    ],
    ids=["default", "salted and relayed", "short windows"],
)
def test_repeats_match_brute_force_regardless_of_partitioning(
    spark, length, sizes, long_words
):
    rows = [
        *make_duplicate_span_rows(),
        *make_edge_case_rows(long_words),
        (800, generate_text("long", long_words)[-3000:]),
    ]
    result_rows = find_repeats(
        documents(spark, rows, "remaining", "removed_spans"), length, sizes=sizes
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.remaining)
        for row in result_rows
    )
    assert actual == Counter(brute_force_dedup(rows, length))
    assert conflicting_columns_preserved(result_rows)


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = "-".join(map(str, range(30)))
    # In UTF-8, "é" and "©" share their last byte, and "é" and "è" share their first.
    rows = [
        (1, f"é{shared}é"),
        (2, f"my ©{shared}è own"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    deduplicated = remove_repeats(documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in deduplicated} == {
        1: rows[0][1],
        2: "my  own",
        4: None,
        5: "",
    }
    assert conflicting_columns_preserved(deduplicated)


def test_empty_table_has_no_repeats(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, spans, remaining in brute_force_dedup(
        zip(table["doc_id"], table["text"]), 50
    ):
        n_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, n_removed + len(remaining), n_removed, len(spans), digest)
        )
    assert sorted(
        row[:5] for row in queries.repeated_passages(spark, data_dir).collect()
    ) == sorted(expected)
