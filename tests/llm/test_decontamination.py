"""Test that benchmark leak detection meets its recall target with no false positives."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast, SparkContext

from bestiary.llm.cgk import RandomWalks, find_closest_substring, walks_for_recall
from bestiary.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    deduplicate_by_id,
)
from tests.support.tables import create_df, rows_of

SYMBOLS = st.lists(st.integers(0, 3), min_size=1, max_size=80)


def benchmark(spark, rows):
    return create_df(spark, "item_id bigint, text string", list(rows))


def reference_edit_distance(pattern, text):
    """Return the edit distance and end offset of the closest substring, by dynamic programming."""
    row = [0] * (len(text) + 1)
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None, database=None)
@given(SYMBOLS, SYMBOLS)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_closest_substring(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_shifted_sequences_embed_with_low_hamming_distance():
    words = np.random.default_rng(0).integers(1, 2**32, 61)
    embeddings = RandomWalks(60, range(200)).embed(np.stack([words[:-1], words[1:]]))
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.2


def test_walk_count_increases_with_edits_and_recall():
    requirements = [(0, 0.99), (6, 0.99), (6, 0.999)]
    key_counts = [
        walks_for_recall(30, edits, recall).keys_per_window
        for edits, recall in requirements
    ]
    assert key_counts == sorted(set(key_counts))


def test_meets_recall_target_at_max_edit_distance(spark):
    rng = random.Random(3)
    items = [generate_words(rng, length) for length in (5, 9, 14, 20, 33, 45, 60, 150)]
    rows = []
    for doc_id in range(400):
        item = items[doc_id % len(items)]
        padding = [generate_words(rng, rng.randrange(30)) for _ in range(2)]
        rows.append(
            (
                doc_id,
                " ".join(
                    padding[0]
                    + apply_random_edits(rng, item, len(item) // 5)
                    + padding[1]
                ),
            )
        )
    leaks = rows_of(
        find_leaks(
            documents(spark, rows), benchmark(spark, enumerate(map(" ".join, items)))
        )
    )
    assert len(
        {doc for doc, item, *_ in leaks if item == doc % len(items)}
    ) >= 0.98 * len(rows)
    for doc_id, item_id, length, distance, end in leaks:
        assert (distance, end) == reference_edit_distance(
            items[item_id], rows[doc_id][1].split()
        )
        assert 5 * distance <= length == len(items[item_id])


@pytest.mark.parametrize("shard_bytes", [200, 2**20])
def test_handles_edge_cases_and_near_misses(spark, shard_bytes):
    item = "Which river runs through the old town of Élan, and where does it end?"
    items = [
        (7, item),
        (7, item),
        (8, item),
        (9, None),
        (10, " ?! "),
        (None, "lowest id of all"),
    ]
    rows = [
        (1, item.upper().replace(" ", "\n")),
        (2, "filler " * 300_000 + f"({item})"),
        (3, item.replace("river", "road").replace("old ", "")),
        (4, item.replace("river", "road").replace("old ", "").replace("where", "when")),
        (5, item[:34]),
        (6, item[34:]),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    leaks_df = find_leaks(docs, benchmark(spark, items), shard_bytes=shard_bytes)
    expected = {1: (True, 2, 7, 0), 2: (True, 2, 7, 0), 3: (True, 2, 7, 2)}
    expected[-(2**63)] = True, 1, None, 0
    assert rows_of(contamination_report(docs, leaks_df)) == [
        (doc_id, *expected.get(doc_id, (False, 0, None, None)))
        for doc_id in deduplicate_by_id(rows)
    ]
    clean_df = drop_contaminated(docs, leaks_df)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row.doc_id for row in clean_df.collect()} == deduplicate_by_id(
        rows
    ).keys() - expected.keys()


def test_destroys_shard_index_before_next_broadcast(spark, monkeypatch):
    rng, events = random.Random(4), []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda *args: events.append("released") or destroy(*args)
    )
    rows = [(n, " ".join(generate_words(rng, 20))) for n in range(6)]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, rows), shard_bytes=500
    )
    assert events == ["sent", "released"] * 2
    assert rows_of(leaks_df, "doc_id", "item_id") == [(n, n) for n in range(6)]


def test_empty_tables_have_no_leaks(spark):
    assert (
        rows_of(find_leaks(documents(spark, []), benchmark(spark, [(1, "one")]))) == []
    )
    assert (
        rows_of(find_leaks(documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])))
        == []
    )
