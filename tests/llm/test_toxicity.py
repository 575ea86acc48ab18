"""Tests for exact nearest-neighbour search and k-NN toxicity scoring. The insults are made up."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from bestiary.llm.block_max import BLOCK_EXAMPLES, BlockMaxIndex, SparseVectors
from bestiary.llm.queries import read_table, toxicity_scores
from bestiary.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    deduplicate_by_id,
    split_words,
)
from tests.support.tables import create_df, rows_of

INSULTS = ["gribble", "snerk", "floop", "blatherwort", "zonk"]


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


def to_sparse_vectors(matrix):
    return SparseVectors(*np.nonzero(matrix), matrix[matrix > 0].astype(float))


def add_insults(rng, words):
    return rng.sample(words + rng.choices(INSULTS, k=3), len(words) + 3)


@pytest.mark.parametrize(
    ("density", "count"), [(0.01, 3), (0.1, 9), (0.6, 1), (0.1, 900)]
)
def test_neighbours_match_brute_force_including_ties(density, count):
    rng = np.random.default_rng(7)
    examples, queries = (
        rng.integers(1, 4, (n_rows, 40)) * (rng.random((n_rows, 40)) < density)
        for n_rows in (700, 900)
    )
    expected = [
        (query, example, dot_products[example])
        for query, dot_products in enumerate(queries @ examples.T)
        for example in np.argsort(-dot_products, kind="stable")[:count]
        if dot_products[example]
    ]
    actual = BlockMaxIndex(to_sparse_vectors(examples), 40).nearest(
        to_sparse_vectors(queries), count
    )
    assert list(zip(*actual)) == expected


def test_neighbours_are_exact_with_mixed_rare_and_common_terms():
    rng = np.random.default_rng(12)
    density = np.geomspace(1, 0.002, 300)
    examples, queries = (
        (rng.random((n_rows, 300)) * (rng.random((n_rows, 300)) < density)).astype(
            np.float32
        )
        for n_rows in (1001, 200)
    )
    index = BlockMaxIndex(
        SparseVectors(*np.nonzero(examples), examples[examples > 0]), 300
    )
    dot_products = queries.astype(float) @ examples.T
    for count in (7, 2000):
        actual = index.nearest(to_sparse_vectors(queries), count)
        assert np.array_equal(
            actual.column, np.argsort(-dot_products)[:, :count].ravel()
        )
        assert np.allclose(
            actual.weight, dot_products[actual.row, actual.column], rtol=1e-12
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_vectors(np.arange(1, 100 * BLOCK_EXAMPLES)[:, None]), 1
    )
    scored = []
    score_fn = index._score
    monkeypatch.setattr(
        index, "_score", lambda blocks: scored.extend(blocks.row) or score_fn(blocks)
    )
    assert len(index.nearest(to_sparse_vectors(np.ones((1, 1))), 5).row) == 5
    assert len(scored) == 1


def test_builds_index_without_loading_all_examples_into_memory():
    def iter_examples():
        for row in reversed(range(2000)):
            yield row, np.arange(1000, dtype=np.int32), np.full(
                1000, 1 + row % 7, np.float32
            )

    tracemalloc.start()
    try:
        index = BlockMaxIndex(iter_examples, 1000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < sum(
        terms.nbytes + weights.nbytes for _, terms, weights in iter_examples()
    )
    assert list(index.nearest(to_sparse_vectors(np.ones((1, 1000))), 3).column) == [
        6,
        13,
        20,
    ]


def test_neighbour_search_for_training_examples_runs_on_executors(spark, monkeypatch):
    monkeypatch.setattr(
        BlockMaxIndex, "nearest", lambda *_: pytest.fail("searched outside a task")
    )
    rng = random.Random(13)
    [(score, _)] = train_and_score(
        spark, make_training_examples(rng), [add_insults(rng, generate_words(rng, 80))]
    )
    assert score > 0.9


def test_terms_and_index_are_not_collected_to_driver(spark):
    def profile_fit(n_words):
        texts = [
            " ".join(f"d{doc_id}w{n}" for n in range(n_words)) for doc_id in range(100)
        ]
        docs_df = documents(spark, enumerate(texts))
        labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
        tracemalloc.start()
        try:
            return (
                docs_df,
                fit_toxicity(docs_df, labels_df),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    *_, small_peak = profile_fit(10)
    docs_df, model, large_peak = profile_fit(10_000)
    # The hashes of a million terms alone take 8 MB.
    assert large_peak < small_peak + 4e6
    nearest = rows_of(
        score_toxicity(docs_df, model), "doc_id", "evidence[0].example_id"
    )
    assert nearest == [(doc_id, doc_id) for doc_id in range(100)]


def test_scores_of_unseen_texts_depend_only_on_insults(spark):
    rng = random.Random(8)
    texts = [generate_words(rng, rng.randint(20, 300)) for _ in range(600)]
    texts = [
        add_insults(rng, words) if n % 6 == 0 else words
        for n, words in enumerate(texts)
    ]
    texts += [texts[0]] * 200 + [[word for word in texts[0] if word not in INSULTS]]
    texts += [generate_words(rng, 300_000) + ["Gribble!", "ZONK"]]
    rows = [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]
    label_rows = [(n, int(n % 6 == 0)) for n in range(400)] + [
        (n, 1) for n in range(600, 800)
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df,
        labels(spark, [*label_rows, (0, 0), (-1, 0), (-5, 0), (7, None), (None, 1)]),
    )

    toxic_ids = {
        doc_id for doc_id, words in enumerate(texts) if {*INSULTS, "ZONK"} & set(words)
    }
    scored = rows_of(score_toxicity(docs_df, model))
    assert len(scored) == len(rows) - 1
    train_terms = {
        word
        for words in [*texts[:400], split_words(deduplicate_by_id(rows)[-1])]
        for word in words
    }
    overlapping_ids = [
        doc_id for doc_id, text in rows if train_terms & set(split_words(text))
    ]
    assert Counter(doc_id for doc_id, _, evidence in scored if evidence) == Counter(
        doc_id for doc_id in overlapping_ids if doc_id is not None
    )
    for doc_id, score, evidence in scored:
        assert score > 0.9 if doc_id in toxic_ids else score < 0.05, (doc_id, score)
        assert all(
            neighbour.toxic == (neighbour.example_id in toxic_ids)
            for neighbour in evidence
        )
        if doc_id in toxic_ids:
            assert evidence and all(neighbour.toxic for neighbour in evidence)
        if doc_id in range(400):
            assert (evidence[0].example_id, evidence[0].similarity) == (
                doc_id,
                pytest.approx(1),
            )
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert filtered_df.count() == len(rows) - len(toxic_ids)


def train_and_score(spark, examples, test_texts):
    """Train on (words, toxic) pairs and return the score and evidence for each test text."""
    texts = [words for words, _ in examples] + test_texts
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    model = fit_toxicity(
        docs_df, labels(spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)])
    )
    scored = rows_of(
        score_toxicity(docs_df.filter(f"doc_id >= {len(examples)}"), model)
    )
    return [(score, evidence) for _, score, evidence in scored]


def make_training_examples(rng):
    non_toxic = [(generate_words(rng, 80), 0) for _ in range(300)]
    return non_toxic + [
        (add_insults(rng, generate_words(rng, 80)), 1) for _ in range(40)
    ]


def test_near_duplicates_of_long_toxic_text_count_as_one_example(spark):
    rng = random.Random(9)
    examples = make_training_examples(rng)
    body = [f"b{n}" for n in range(2000)]
    duplicates = [add_insults(rng, []) + body] * 2000
    duplicates = [(apply_random_edits(rng, words, 20), 1) for words in duplicates]
    test_texts = [body, *(add_insults(rng, generate_words(rng, 80)) for _ in range(20))]
    (non_toxic_score, evidence), *toxic_results = train_and_score(
        spark, examples + duplicates, test_texts
    )
    assert sum(neighbour.example_id >= len(examples) for neighbour in evidence) <= 1
    assert non_toxic_score < 0.7
    assert all(score > 0.9 for score, _ in toxic_results)


def test_number_of_discriminative_terms_is_not_capped(spark):
    rng = random.Random(10)
    slang_groups = [[f"s{group}x{n}" for n in range(50)] for group in range(30)]
    examples = [(generate_words(rng, 80), 0) for _ in range(900)]
    examples += [
        (generate_words(rng, 80) + slang, 1) for slang in slang_groups for _ in range(8)
    ]
    test_texts = [generate_words(rng, 80) + slang for slang in slang_groups]
    assert all(score > 0.9 for score, _ in train_and_score(spark, examples, test_texts))


def test_exact_and_near_duplicates_match_single_foreign_language_example(spark):
    rng = random.Random(11)
    examples = make_training_examples(rng)
    foreign = [f"f{n}" for n in range(60)]
    exact_dup, near_dup = train_and_score(
        spark, [*examples, (foreign, 1)], [foreign, apply_random_edits(rng, foreign, 2)]
    )
    assert exact_dup[1][0].similarity == pytest.approx(1)
    for score, evidence in (exact_dup, near_dup):
        assert score > 0.9 and evidence[0].example_id == len(examples)


def test_holdout_scores_are_accurate_and_calibrated(spark, samples):
    folder = samples / "sf0.1"
    scored_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    scores, predicted, toxic = np.array(
        rows_of(scored_df.filter("held_out"), "score", "predicted", "toxic")
    ).T
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01
    assert abs(scores.mean() - toxic.mean()) < 0.02


@pytest.mark.parametrize(
    ("known", "low", "high"),
    [([], 0.5, 0.5), ([(-2, 0), (-1, 0)], 0, 0.3), ([(-2, 1)], 0.6, 1)],
)
def test_too_few_labels_produce_constant_score(spark, known, low, high):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    [(score,)] = set(
        rows_of(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, known))),
            "score",
        )
    )
    assert low <= score <= high


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        rows_of(score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, [(1, 1)]))))
        == []
    )
