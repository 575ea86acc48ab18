"""Tests that anchor-and-extend substring deduplication matches brute force over all windows."""

import random

import pytest

from bestiary.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    deduplicate_by_id,
    split_words,
)
from tests.support.tables import rows_of


def brute_force(rows, window):
    seen, results = set(), []
    for doc_id, text in deduplicate_by_id(rows).items():
        words = split_words(text)
        hashes = [
            hash(tuple(words[n : n + window])) for n in range(len(words) - window + 1)
        ]
        removed = {
            n + offset
            for n, h in enumerate(hashes)
            if h in seen
            for offset in range(window)
        }
        seen.update(hashes)
        deduped_text = " ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        bounds = sorted(removed ^ {n + 1 for n in removed})
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                deduped_text,
                list(zip(bounds[::2], bounds[1::2])),
            )
        )
    return results


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_passages_at_any_offset_unless_below_min_length(spark):
    rng = random.Random(1)
    passage = generate_words(rng, 50)
    short_passage = generate_words(rng, 49)
    rows = [
        (
            offset,
            " ".join(
                [f"pad{offset}"] * offset
                + passage
                + [f"a{offset}", *short_passage, f"b{offset}"]
            ),
        )
        for offset in range(45)
    ]
    removed = rows_of(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "removed"
    )
    assert removed == [
        (0, []),
        *((offset, [(offset, offset + 50)]) for offset in range(1, 45)),
    ]


@pytest.mark.parametrize("window", [1, 6, 50])
def test_overlapping_duplicates_match_brute_force(crowded_spark, window):
    rng = random.Random(window)
    texts = [generate_words(rng, rng.randrange(200)) for _ in range(10)]
    for _ in range(120):
        parts = [
            rng.choice(texts)[rng.randrange(60) :] for _ in range(rng.randint(1, 2))
        ]
        texts.append(apply_random_edits(rng, sum(parts, [])[:400], rng.randrange(3)))
    texts += [
        ["echo"] * 70,
        ["echo"] * 300,
        ["ping", "pong"] * 40,
        generate_words(rng, 60) * 2,
    ]
    texts += [texts[0]] * 60
    rng.shuffle(texts)
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(words)) for n, words in enumerate(texts)
    ]
    deduped_df = remove_repeated_passages(
        documents(crowded_spark, rows + EDGE_CASE_ROWS), window
    )
    assert rows_of(deduped_df) == brute_force(rows + EDGE_CASE_ROWS, window)


def test_finds_duplicates_at_end_of_very_long_documents(spark):
    words = generate_words(random.Random(2), 600_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["x", *words[:-100], "y", *words[-70:]])),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert rows_of(deduped_df, "doc_id", "n_removed", "length(text)")[1] == (
        2,
        599_970,
        len("x y"),
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_passages(documents(spark, []))) == []
