"""Test weighted source targets and balanced sampling on word and document counts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from bestiary.llm.cube import LANDING_UNITS, run_flight_phase, land
from bestiary.llm.mixing import apply_mix, cyclic_weights, mix_sources
from bestiary.llm.queries import production_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    deduplicate_by_id,
)
from tests.support.tables import create_df, rows_of


def documents_with_source(spark, rows):
    return documents(spark, rows, ", source string")


def reference_mixing_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(12)
    sizes = rng.lognormal(5, 1, 90).astype(int)
    probabilities = rng.uniform(0.1, 0.9, 90)
    sizes[:9] = 40
    flight_results = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1200)]
    )
    assert flight_results @ sizes == pytest.approx(np.full(1200, probabilities @ sizes))
    assert flight_results.sum(axis=1) == pytest.approx(
        np.full(1200, probabilities.sum())
    )
    assert ((flight_results % 1 > 0).sum(axis=1) <= LANDING_UNITS).all()
    assert abs(flight_results.mean(axis=0) - probabilities).max() < 0.06

    balanced_samples = np.array([land(result, sizes, rng) for result in flight_results])
    assert set(np.unique(balanced_samples)) == {0, 1}
    assert abs(balanced_samples.mean(axis=0) - probabilities).max() < 0.15
    independent_samples = rng.random(balanced_samples.shape) < probabilities
    assert (balanced_samples @ sizes).std() < (independent_samples @ sizes).std() / 20


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, crowded_spark
):
    rng = random.Random(13)
    doc_counts = {
        "hot": 900,
        "Zeta": 300,
        "": 300,
        "é": 30,
        "😀": 300,
        "￿": 300,
        None: 300,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS] + [
        (-9, None, "wordless")
    ]

    def run_mix(session, rows):
        docs = documents_with_source(session, rows)
        return rows_of(
            mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), 1.5, bucket_documents=50)
        )

    mixed_rows = run_mix(spark, rows)
    assert run_mix(crowded_spark, rng.sample(rows, len(rows))) == mixed_rows
    assert [row[0] for row in mixed_rows] == list(deduplicate_by_id(rows))

    source_by_id = {doc_id: source for doc_id, _, source in rows}
    rows_by_source = defaultdict(list)
    for doc_id, *metrics in mixed_rows:
        rows_by_source[source_by_id[doc_id]].append(metrics)
    expected_targets = reference_mixing_targets(
        {
            source: sum(row[0] for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        sizes, totals, target_words, sampled_words, copies = np.array(source_rows).T
        sampling_rate = expected_targets[source] / max(sizes.sum(), 1)
        assert (totals == sizes.sum()).all() and target_words == pytest.approx(
            expected_targets[source]
        )
        assert (sampled_words == sizes * copies).all() and (
            abs(copies - sampling_rate) < 1
        ).all()
        assert (
            abs(sampled_words.sum() - expected_targets[source])
            <= 0.01 * expected_targets[source]
        )
        assert abs(copies.sum() - sampling_rate * len(source_rows)) <= 3


def test_mix_upsamples_full_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a " * 600_000, "long"),
        (2, "b", "unnamed"),
        (3, "c", "zero"),
        (4, None, None),
    ]
    docs = documents_with_source(spark, rows + rows)
    weights_df = create_df(
        spark, "source string, weight int", [("long", 1), ("long", None), ("zero", 0)]
    )
    mixed_df = apply_mix(docs, mix_sources(docs, weights_df, budget=9, max_copies=3))
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert (
        rows_of(mixed_df, "doc_id", "length(text)", "copies")
        == [(1, 1_200_000, "clash")] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(production_mix(documents_with_source(spark, []))) == []
