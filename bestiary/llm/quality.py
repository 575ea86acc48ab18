"""Assess document quality with two base rules and a decision list learned from labels."""

from pyspark.sql import DataFrame

from bestiary.llm.decision_list import DecisionList, learn_decision_list
from bestiary.llm.labels import sample_labels
from bestiary.llm.text_stats import COUNT_COLUMNS, text_statistics
from bestiary.operators.relational import aggregate, derive
from bestiary.storage.scratch import materialize

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Features available to learned rules. All are ratios, so rules are independent of text length.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def assess_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> DataFrame:
    """Compute text statistics, learn rules from ``labels`` (``doc_id``, ``quality``) and apply them.

    Returns the columns of ``apply_quality_rules`` for every row with a non-null id, including
    duplicates. Null or empty text has no words and therefore fails the base rules. If there are no
    usable labels, only the base rules apply. Empty input returns no rows. Texts are never
    truncated, and extra columns are ignored.
    """
    statistics = materialize(text_statistics(docs))
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, max_examples)
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> DecisionList:
    """Train a decision list to classify the quality of documents that pass the base rules.

    ``statistics`` is the output of ``text_statistics``. Features for at most ``max_examples``
    labelled documents are collected to the driver.
    """
    candidates = _with_features(statistics).filter(f"NOT ({BASE_FAILURE_CONDITION})")
    labelled = candidates.join(
        sample_labels(candidates, labels, "quality", max_examples), "doc_id"
    )
    deduplicated = aggregate(
        labelled, ["doc_id"], f"max(struct(label, {', '.join(FEATURES)})) AS row"
    )
    examples = deduplicated.select("doc_id", "row.*").toArrow().sort_by("doc_id")
    features = {name: examples[name].to_numpy() for name in FEATURES}
    return learn_decision_list(features, examples["label"].to_numpy())


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept`` and ``rule_no`` using only Spark SQL.

    ``rule_no`` identifies the learned rule that matched. It is null if the document failed the base
    rules or fell through to the default.
    """
    return _with_features(statistics).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        f"{BASE_FAILURE_CONDITION} AS base_failed",
        f"NOT base_failed AND {rules.verdict_sql()} AS kept",
        f"IF(base_failed, NULL, {rules.rule_sql()}) AS rule_no",
    )


def _with_features(statistics: DataFrame) -> DataFrame:
    return derive(statistics.select("doc_id", *COUNT_COLUMNS), **FEATURES)
