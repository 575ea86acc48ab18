"""Tests for deduplicating documents by ID."""

import pytest

from bestiary.llm.documents import deduplicate_by_doc_id
from bestiary.storage.scratch import materialize
from tests.support.tables import create_df, rows_of

COLUMNS = "doc_id bigint, text string, row int, count int, `listed.id` int, listed int"
KEPT = [
    (1, "only", 1),
    (2, "b", 2),
    (3, "", 3),
    (4, None, 4),
    (5, "tie", 6),
    (None, "y", 7),
]
DROPPED = [
    (2, "a", 9),
    (2, "b", 2),
    (3, None, 9),
    (4, None, 4),
    (5, "tie", 5),
    (None, "x", 9),
]


def table(spark, rows):
    return materialize(create_df(spark, COLUMNS, [(*row, 0, 0, 0) for row in rows]))


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_keeps_full_row_with_max_text_per_id(request, session):
    spark = request.getfixturevalue(session)
    actual_df = deduplicate_by_doc_id(table(spark, DROPPED + KEPT))
    expected_df = table(spark, KEPT)
    assert actual_df.dtypes == expected_df.dtypes
    assert rows_of(actual_df) == rows_of(expected_df)


@pytest.mark.parametrize("repeats", [[], DROPPED])
def test_rows_with_unique_ids_are_not_shuffled(spark, capsys, repeats):
    deduplicate_by_doc_id(table(spark, KEPT + repeats)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
