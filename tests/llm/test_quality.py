import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from starcast.llm import queries
from starcast.llm.dataset import read_table
from starcast.llm.quality import (
    DecisionList,
    judge_quality,
    keep_good,
    learn_quality_rules,
)
from starcast.llm.quality.decision_list import Condition
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def make_labeled_features(seed, n, noise=0.0):
    rng = np.random.default_rng(seed)
    features = dict(zip("abcd", rng.random((4, n))))
    is_bad = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    return features, is_bad ^ (rng.random(n) < noise)


def test_metrics_match_brute_force_on_edge_cases(spark):
    half_repeated = " ".join(
        f"w{i}" for i in [*range(15), *range(15), *range(100, 130)]
    )
    texts = [
        "a b c",
        "a b c",
        "a a a a",
        "x\n\nx\n \n \nx \nx\r\nx",
        "<#*$%&|>",
        "y" * 300_000,
    ]
    rows = [
        *enumerate([*texts, half_repeated, f"{half_repeated} w0 w1 w2"]),
        *make_edge_case_rows(),
    ]
    actual = judge_quality(documents(spark, rows), DecisionList()).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert [tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in actual] == [
        brute_force_metrics(row.text) for row in actual
    ]
    assert all(
        row.kept != row.base_failed for row in actual
    ) and conflicting_columns_preserved(actual, replaced=["kept"])


def test_true_rules_are_learned_from_noisy_labels_and_run_in_spark(spark):
    learned = DecisionList.learn(*make_labeled_features(seed=0, n=6000, noise=0.03))
    assert DecisionList.from_json(learned.to_json()) == learned
    rule_features = [
        sorted({condition.feature for condition in rule}) for rule in learned.rules[:2]
    ]
    assert sorted(rule_features) == [["a", "b"], ["c"]]

    features, is_bad = make_labeled_features(seed=1, n=2000)
    rule = learned.first_match({name: col(name) for name in features})
    labeled_df = spark.createDataFrame(pd.DataFrame({**features, "is_bad": is_bad}))
    assert labeled_df.where(rule.isNotNull() != col("is_bad")).count() < 30


def test_first_matching_rule_applies_and_greater_than_is_strict(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 2.0),),
            (Condition("id", True, 0.0), Condition("id", False, 5.0)),
        )
    )
    actual = spark.range(4).select(rules.first_match({"id": col("id")})).collect()
    assert [row[0] for row in actual] == [
        None,
        "id > 0 and id <= 5",
        "id > 0 and id <= 5",
        "id > 2",
    ]


def test_rule_learning_handles_dirty_labels_and_empty_input(spark):
    # The uppercase texts are synthetic low-quality documents.
    rows = [
        (i, generate_text(i, 60).upper() if i % 3 == 0 else generate_text(i, 60))
        for i in range(45)
    ] + make_edge_case_rows(100)
    labels = [(i, int(i % 3 > 0)) for i in range(30)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
        (900, 1),
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    actual = keep_good(docs, learn_quality_rules(docs, labels)).collect()
    expected = [
        (i, text)
        for i, text in rows
        if not brute_force_metrics(text)[-1] and not text.isupper()
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        expected
    ) and conflicting_columns_preserved(actual)

    assert (
        learn_quality_rules(docs, labels.limit(0))
        == learn_quality_rules(docs.limit(0), labels)
        == DecisionList()
    )
    assert keep_good(docs.limit(0), DecisionList()).collect() == []


def test_learned_rules_generalize_to_held_out_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classified_df = judge_quality(
        docs, learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out = (
        classified_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert (
        np.mean([row.kept == row.quality for row in held_out])
        > 0.98
        > np.mean([row.quality for row in held_out])
    )


def test_document_quality_query_matches_brute_force(spark, data_dir):
    actual = (
        queries.document_quality(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert [tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in actual] == [
        brute_force_metrics(row.text) for row in actual
    ]
