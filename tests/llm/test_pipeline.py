from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starcast.llm.staging import stage
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.test_recovery import losing_executor_data, get_retried_stages

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = generate_text("passage", 60)

# Texts with symbols after every word are synthetic low-quality documents.
CORPUS = [
    *((i, generate_text(i, 200)) for i in range(20)),
    *((i, generate_text(i, 200).replace(" ", "### ")) for i in range(20, 30)),
    (30, "too short"),
    (31, generate_text(1, 200).replace("\n", "  ")),
    (32, replace_random_words(generate_text(2, 200), 0, 1)),
    (33, f"{generate_text(33, 100)} ({PASSAGE})"),
    (34, f"{generate_text(34, 100)} [{PASSAGE}]"),
    (35, PASSAGE),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    columns = (
        "doc_id",
        "text",
        "'xx' AS lang",
        "'test' AS source",
        "bigint(length(text)) AS n_chars",
    )
    documents(spark, CORPUS).selectExpr(*columns).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = spark.range(26).selectExpr(
        "id AS doc_id", "int(id < 20) AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_removes_expected_documents_despite_executor_data_loss(
    spark, folder
):
    with losing_executor_data(spark) as affected_jobs:
        *stage_dfs, placements_df = corpus_pipeline.run_stages(spark, folder)
    assert get_retried_stages(spark, affected_jobs)

    assert {tuple(df.columns) for df in stage_dfs} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    rows_by_stage = [sorted(df.collect()) for df in (*stage_dfs, placements_df)]
    expected_duplicate_ids = (
        [31, 32, 33, 34, 35],
        [32, 33, 34, 35],
        [33, 34, 35],
        [33, 34],
        [33, 34],
    )
    assert [[row.doc_id for row in rows] for rows in rows_by_stage] == [
        [*range(20), *remaining_ids] for remaining_ids in expected_duplicate_ids
    ]
    expected_texts = dict(CORPUS[:20]) | {
        33: CORPUS[33][1],
        34: f"{generate_text(34, 100)} []",
    }
    assert {row.doc_id: row.text for row in rows_by_stage[3]} == expected_texts
    assert all(row.n_chars == len(row.text) for row in rows_by_stage[3])


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [-5, 904, 904, 905, 905, None, None, 2**62]),
        ("exact_dedup", [-5, 900, 902, 903, 904, 905, 905, None, 906, 2**62]),
        ("near_dedup", [-5, 900, 903, 904, 905, 905, None, 906, 2**62]),
        ("suffix_dedup", [doc_id for doc_id, _ in make_edge_case_rows(1)]),
        ("packing", [doc_id for doc_id, _ in make_edge_case_rows(1)]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, ids):
    rows = stage(
        STAGES[name](spark, documents(spark, make_edge_case_rows()), folder), name
    ).collect()
    if name == "packing":
        rows = [row for row in rows if row.chunk == 0]
    else:
        assert conflicting_columns_preserved(rows)
    assert Counter(row.doc_id for row in rows) == Counter(ids)


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(lit(False)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
