"""Tests for text quality metrics and the decision rules learned from them."""

import random
from collections import Counter

import numpy as np
import pytest

from bestiary.llm.decision_list import learn_decision_list
from bestiary.llm.quality import assess_quality
from bestiary.llm.queries import HOLDOUT_CONDITION, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, split_words
from tests.support.tables import create_df, rows_of

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            n + offset
            for n, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


def test_metrics_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("ab#é  \n\n\r", k=rng.randrange(400))) for _ in range(80)
    ]
    distinct = [f"u{n}" for n in range(50)]
    texts += [" ".join(distinct[:length] + ["same"] * 50) for length in (49, 50)]
    texts += [
        " ".join(distinct[:49]),
        " ".join(distinct),
        " ".join(generate_words(rng, 400_000)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    quality_df = assess_quality(
        documents(spark, rows), labels(spark, [(1, None), (None, 0)])
    )
    expected = sorted(
        (doc_id, *brute_force(text)) for doc_id, text in rows if doc_id is not None
    )
    assert rows_of(quality_df, "doc_id", *BASE_METRIC_COLUMNS) == expected
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_decision_list_recovers_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(5)
    features = {name: rng.random(4000) for name in "abcd"}
    true_labels = ~(
        (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.5)
    )
    model = learn_decision_list(features, true_labels ^ (rng.random(4000) < 0.03))
    top_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules[:2]
    ]
    assert sorted(top_features, key=len) == [{"a"}, {"b", "c"}]

    schema = ", ".join(f"{name} double" for name in features)
    features_df = create_df(spark, schema, list(zip(*features.values())))
    predictions = [
        row[0] for row in features_df.selectExpr(model.verdict_sql()).collect()
    ]
    assert (predictions == true_labels).mean() > 0.98


@pytest.mark.parametrize("good", [0, 10, 90, 100])
def test_decision_list_defaults_to_majority_label(good):
    model = learn_decision_list({"x": np.arange(100.0)}, np.arange(100) < good)
    assert (model.default, len(model.rules)) == (good > 50, 0 < good < 100)


def test_constant_feature_produces_no_rules():
    assert learn_decision_list({"x": np.ones(30)}, np.arange(30) % 3 > 0).rules == ()


def test_holdout_predictions_match_labels(spark, samples):
    docs_df, labels_df = (
        read_table(spark, samples / "sf0.1", name) for name in ("documents", "labels")
    )
    quality_df = assess_quality(
        docs_df, labels_df.filter(f"NOT ({HOLDOUT_CONDITION})"), max_examples=1000
    )
    holdout_df = quality_df.join(labels_df.filter(HOLDOUT_CONDITION), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(rows_of(holdout_df, "quality", "kept"))
    assert confusion_matrix[0, False] > 50
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(assess_quality(documents(spark, []), labels(spark, []))) == []
