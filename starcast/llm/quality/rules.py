"""Learn quality rules from labels, and apply them to a corpus in one pass without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when, xxhash64

from starcast.llm.quality.decision_list import DecisionList
from starcast.llm.quality.statistics import COUNT_FIELDS, compute_text_counts
from starcast.llm.staging import broadcast_if_small, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to rules in addition to n_words, each defined as a (numerator, denominator) pair of counts.
_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents which pass the base rules but have a ``quality`` label of 0.

    Up to ``max_examples`` labelled documents are sampled by a hash of their id. Null labels are ignored, and a document
    with conflicting labels is treated as bad. The decision list is empty unless both classes are present.
    """
    labelled = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    sample_key = xxhash64("doc_id")
    sampled = (
        labelled.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled, 2 * max_examples), "doc_id"
    )
    examples = stage(
        examples.select(
            "doc_id", "is_bad", compute_text_counts("text").alias("counts")
        ),
        "quality-examples",
    )

    counts = col("counts")
    examples = (
        examples.groupBy("doc_id", "is_bad")
        .agg(F.min(counts).alias("counts"))
        .where(~_fails_base_rules(counts))
    )
    features = _build_features(counts)
    table = examples.withColumns(features).drop("counts").toArrow().sort_by("doc_id")
    return DecisionList.learn(
        {name: table[name].to_numpy() for name in features}, table["is_bad"].to_numpy()
    )


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add each document's ``COUNT_FIELDS``, ``base_failed``, the learned ``rule`` that rejects it, and ``kept``.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or with more than half of
    their words in repeated n-grams. Each row is evaluated independently on its full text, so duplicate rows get the
    same result and ids are ignored. A value equal to a threshold does not exceed it. Empty input produces empty output.
    Existing columns with the same names as the added columns are overwritten.
    """
    row = struct("*").dropFields(*COUNT_FIELDS, "base_failed", "rule", "kept")
    with_counts = docs.select(
        row.alias("row"), compute_text_counts("text").alias("counts")
    )
    base_failed = _fails_base_rules(col("counts"))
    rule = when(~base_failed, rules.first_match(_build_features(col("counts"))))
    result_cols = (
        base_failed.alias("base_failed"),
        rule.alias("rule"),
        (~base_failed & rule.isNull()).alias("kept"),
    )
    return with_counts.select("row.*", "counts.*", *result_cols)


def keep_good(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that pass ``judge_quality``, preserving the input schema."""
    return (
        judge_quality(docs.select("text", struct("*").alias("document")), rules)
        .where("kept")
        .select("document.*")
    )


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: try_divide(counts[numer], counts[denom])
        for name, (numer, denom) in _RATIO_FEATURES.items()
    }
    return {**ratios, "n_words": counts["n_words"]}
