import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, length

from starcast.llm import queries
from starcast.llm.packing import SequenceLengths, pack_best_fit, build_sequences, pack
from tests.llm.support import documents, make_edge_case_rows

LENGTHS = SequenceLengths((16, 64, 256, 1000), overhead=8, attention_parity=500)


def reference_bin_packing(sizes, lengths=LENGTHS, choose=min):
    """Return the chunk sizes in each sequence, scanning all open sequences for every chunk.

    Ties go to the most recently used sequence.
    """
    sequences = []
    for n_placed, size in enumerate(sizes):
        if candidates := [
            free_space for free_space, _ in sequences if free_space >= size
        ]:
            free_space, chunk_sizes = sequences.pop(
                [free_space for free_space, _ in sequences].index(choose(candidates))
            )
        else:
            free_space, chunk_sizes = lengths.to_open(size, sum(sizes[n_placed:])), []
        sequences.insert(0, (free_space - size, [*chunk_sizes, size]))
    return sorted(chunk_sizes for _, chunk_sizes in sequences)


def group_sizes_by_sequence(sequence_ids, sizes):
    sizes_by_sequence = defaultdict(list)
    for sequence_id, size in zip(sequence_ids, sizes):
        sizes_by_sequence[sequence_id].append(size)
    return sorted(
        sorted(chunk_sizes, reverse=True) for chunk_sizes in sizes_by_sequence.values()
    )


def assert_sequences_tightly_packed(placements, capacities):
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.n_tokens for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        total_tokens = sum(chunk.n_tokens for chunk in chunks)
        min_capacity = min(
            capacity for capacity in capacities if capacity >= total_tokens
        )
        assert {(chunk.sequence_tokens, chunk.capacity) for chunk in chunks} == {
            (total_tokens, min_capacity)
        }


def test_selects_lowest_cost_capacity_then_shrinks_to_fit():
    assert [
        LENGTHS.to_open(*case) for case in [(3, 5000), (3, 10), (65, 5000), (300, 300)]
    ] == [64, 16, 256, 1000]
    sequence_ids, offsets, capacities, token_counts = pack_best_fit(
        [200, 60, 56, 30, 4], LENGTHS
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 0, 2, 1],
        [0, 0, 200, 0, 60],
    )
    assert (capacities.tolist(), token_counts.tolist()) == (
        [256, 64, 64],
        [256, 64, 30],
    )

    high_overhead_lengths = SequenceLengths((60, 100), overhead=1000)
    assert high_overhead_lengths.to_open(55, 110) == 100 and pack_best_fit(
        [55, 55], high_overhead_lengths
    )[2].tolist() == [60, 60]
    with pytest.raises(ValueError):
        SequenceLengths(())


def test_best_fit_matches_reference_and_differs_from_first_fit():
    rng, n_first_fit_mismatches = random.Random(0), 0
    for _ in range(30):
        sizes = sorted(
            (min(1000, int(rng.lognormvariate(4, 1)) + 1) for _ in range(100)),
            reverse=True,
        )
        actual = group_sizes_by_sequence(pack_best_fit(sizes, LENGTHS)[0], sizes)
        assert actual == reference_bin_packing(sizes)
        n_first_fit_mismatches += actual != reference_bin_packing(
            sizes, choose=lambda candidates: candidates[-1]
        )
    assert n_first_fit_mismatches > 20
    assert group_sizes_by_sequence(
        pack_best_fit([70, 45, 45, 10], SequenceLengths([100]))[0], [70, 45, 45, 10]
    ) == [[45, 45, 10], [70]]


def test_packs_each_token_of_edge_case_rows_once_regardless_of_partitioning(spark):
    rows = [
        *make_edge_case_rows(800),
        *[(7, "tie")] * 20,
        (8, "x" * 999),
        (9, "y" * 1000),
    ]
    docs_df = documents(spark, rows)
    token_ids = expr("transform(regexp_extract_all(text, '(?s).', 0), c -> ascii(c))")
    plan_df = pack(docs_df, length("text"), LENGTHS, pool_size=10)
    placements = plan_df.collect()
    assert_sequences_tightly_packed(placements, LENGTHS.capacities)
    assert Counter(
        pack(docs_df.repartition(5), length("text"), LENGTHS, pool_size=10).collect()
    ) == Counter(placements)

    sequences = build_sequences(
        plan_df, docs_df, token_ids, end_id=-1, pad_id=-2
    ).collect()
    assert {len(row.ids) for row in sequences} <= set(LENGTHS.capacities)
    chunks = [
        row.ids[start:stop]
        for row in sequences
        for start, stop in zip(row.offsets, [*row.offsets[1:], None])
    ]
    tokenized_docs = [[*map(ord, text or ""), -1] for _, text in rows]
    expected = [
        tuple(tokens[start : start + 1000])
        for tokens in tokenized_docs
        for start in range(0, len(tokens), 1000)
    ]
    assert Counter(
        tuple(token for token in chunk if token != -2) for chunk in chunks
    ) == Counter(expected)


def test_empty_input_returns_no_sequences(spark):
    assert pack(documents(spark, []), length("text")).collect() == []


def test_query_has_low_padding_and_uses_multiple_sequence_lengths(spark, data_dir):
    placements = queries.packed_documents(spark, data_dir).collect()
    assert_sequences_tightly_packed(placements, SequenceLengths().capacities)
    capacities = [row.capacity for row in placements if row.offset == 0]
    assert (
        sum(row.n_tokens for row in placements) > 0.98 * sum(capacities)
        and len(set(capacities)) > 2
    )

    sizes = [row.n_tokens for row in placements]
    tokens_per_doc = Counter()
    assert group_sizes_by_sequence(
        [row.sequence_id for row in placements], sizes
    ) == reference_bin_packing(sorted(sizes)[::-1], SequenceLengths())
    for row in placements:
        tokens_per_doc[row.doc_id] += row.n_tokens
    assert tokens_per_doc == dict(
        queries.document_pieces(spark, data_dir)
        .selectExpr("doc_id", "n_pieces + 1")
        .collect()
    )
