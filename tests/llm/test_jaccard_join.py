"""Test that the Jaccard join finds exactly the same pairs as a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from bestiary.llm.components import connected_components
from bestiary.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from bestiary.llm.prefix_signatures import PrefixScheme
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


def shingles(text, width):
    words = split_words(text.encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(sets.items(), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_signatures(scheme, sets, token_levels):
    entries = sorted(
        (set_id, token_levels[token], token)
        for set_id, token_set in sets.items()
        for token in token_set
    )
    set_ids, levels, tokens = zip(*entries)
    sizes = np.array([len(token_set) for token_set in sets.values()])
    signatures, counts = scheme.signatures(
        sizes, np.array(set_ids), np.array(tokens, "u8"), np.array(levels)
    )
    return [set(chunk.tolist()) for chunk in np.split(signatures, counts.cumsum()[:-1])]


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.8", "0.9", "1"])
@pytest.mark.parametrize("combination_levels", [(), (0,), (1, 2), (0, 0), (1, 2, 2)])
def test_similar_sets_always_share_a_signature(threshold, combination_levels):
    rng = random.Random(14)
    token_levels = {rng.getrandbits(64): rng.randint(1, 3) for _ in range(90)}
    sets = [
        set(rng.sample(sorted(token_levels), size))
        for size in (1, 2, 4, 8, 16, 31, 33, 64)
    ]
    while len(sets) < 150:
        base = rng.choice(sets)
        toggled_tokens = rng.sample(sorted(rng.choice([base, token_levels])), 1)
        sets.append(base ^ set(toggled_tokens) or base)
    sets = dict(enumerate(sets))
    signatures = compute_signatures(
        PrefixScheme(Fraction(threshold), combination_levels), sets, token_levels
    )
    similar_pairs = brute_force_similar_pairs(sets, Fraction(threshold))
    assert similar_pairs and all(
        signatures[left_id] & signatures[right_id]
        for left_id, right_id in similar_pairs
    )


def test_combination_signatures_reduce_candidates_for_frequent_tokens():
    rng = random.Random(15)
    token_levels = {rng.getrandbits(64): 9 for _ in range(400)}
    sets = {n: rng.sample(sorted(token_levels), 40) for n in range(200)}

    def count_candidates(combination_levels):
        signatures = compute_signatures(
            PrefixScheme(Fraction("0.9"), combination_levels), sets, token_levels
        )
        return sum(bool(left & right) for left, right in combinations(signatures, 2))

    assert (
        count_candidates(()) > 2 * count_candidates((5,)) > 4 * count_candidates((5, 8))
    )


@pytest.mark.parametrize(
    ("width", "threshold", "scouts", "shape"),
    [
        (3, "0.9", 4096, {}),
        (
            5,
            "0.8",
            2,
            {"combination_levels": (1, 3), "block_bytes": 9000, "cell_shingles": 1100},
        ),
        (1, "0.45", 20, {"block_bytes": 30_000, "cell_shingles": 2000}),
    ],
)
def test_pairs_and_components_match_brute_force(
    crowded_spark, width, threshold, scouts, shape
):
    rng = random.Random(width)
    texts = [
        generate_words(rng, length) for length in (1, 2, 3, 4, 6, 12, 30, 66, 130, 260)
    ]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(3)))
    cluster_words = generate_words(rng, 120)
    chain_words = generate_words(rng, 200)
    texts += [
        apply_random_edits(rng, cluster_words, rng.randrange(3)) for _ in range(110)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 100, 4)]
    rng.shuffle(texts)
    rows = [
        (n, rng.choice([str.lower, str.upper])(" ".join(text)))
        for n, text in enumerate(texts)
    ]
    rows += [*EDGE_CASE_ROWS, (900, "ÉTÉ"), (901, "ÉtÉ"), (902, "été")]

    sets = {
        doc_id: shingles(text, width)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    similar_pairs = brute_force_similar_pairs(sets, Fraction(threshold))
    component_ids = reference_components(sets, similar_pairs)
    join = JaccardJoin(documents(crowded_spark, rows), width, float(threshold), **shape)
    expected = [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in sets.items()
    ]
    assert rows_of(join.components(scouts)) == expected
    representatives = reference_components(
        sets, [pair for pair, similarity in similar_pairs.items() if similarity == 1]
    )
    assert (
        dict(rows_of(join.members(), "doc_id", "representative_id")) == representatives
    )
    assert rows_of(join.links()) == [
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if all(representatives[doc_id] == doc_id for doc_id in pair)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_doc = [f"u{n}" for n in range(12)]
    long_doc = [f"v{n}" for n in range(200_000)]
    texts = [
        short_doc,
        short_doc[:11],
        short_doc[2:],
        long_doc,
        long_doc[:-5],
        long_doc[:150_000] + short_doc,
    ]
    docs = documents(
        spark, [*enumerate(map(" ".join, texts)), (0, " ".join(short_doc))]
    )
    deduplicated_df = drop_near_duplicates(docs, JaccardJoin(docs, 3, 0.9).components())
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows_of(deduplicated_df, "doc_id") == [(0,), (2,), (3,), (5,)]


def test_edge_count_scales_linearly_for_dense_cluster(spark, monkeypatch):
    base = [f"u{n}" for n in range(59)]
    rows = [(n, " ".join([*base, f"own{n}"])) for n in range(2000)]
    edge_dfs = []
    original_forests = JaccardJoin._forests

    def record_edges(join, postings):
        edge_dfs.append(original_forests(join, postings))
        return edge_dfs[-1]

    monkeypatch.setattr(JaccardJoin, "_forests", record_edges)
    # 100 cells of 20 documents. Comparing every pair of cells would yield 100 edges per document.
    join = JaccardJoin(documents(spark, rows), cell_shingles=20 * 56)
    assert set(rows_of(join.components(scouts=20), "component_id")) == {(0,)}
    assert sum(df.count() for df in edge_dfs) < 5 * len(rows)


def test_long_shuffled_path_forms_single_component(spark):
    nodes = random.Random(16).sample(range(200), 200)
    edges_df = create_df(
        spark,
        "node bigint, parent bigint",
        [sorted(pair)[::-1] for pair in zip(nodes, nodes[1:])],
    )
    assert rows_of(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 200)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_tables_and_texts_have_no_similar_pairs(spark, rows):
    join = JaccardJoin(documents(spark, rows))
    assert rows_of(join.components()) == [(doc_id, 0, doc_id) for doc_id, _ in rows]
    assert rows_of(join.links()) == []
