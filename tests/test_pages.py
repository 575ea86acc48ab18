"""Document pagination, both from small arrays and distributed across tasks."""

import pytest

from bestiary.reports import exports
from tests.support.compare import assert_matches_reference_sql
from tests.support.plans import record_writes


@pytest.mark.parametrize("limit", [0, 3, 100])
def test_pagination_is_consistent_for_small_and_large_learnsets(
    crowded_spark, raw, monkeypatch, limit
):
    monkeypatch.setattr(exports, "MAX_LISTED_LESSONS", limit)
    games = (-(2**31), -1, 0, 63, 64, 2**31 - 1)
    learnset_rows = [
        (1, game, move, 1, game % 3) for game in games for move in (1, 2, 3)
    ]
    source = raw(
        learnsets=[*learnset_rows, (1, 0, 1, 1, 9), (2, 5, 1, 2, None), (2, 6, 1, 2, 0)]
    )
    pages_df = exports.form_game_documents(crowded_spark, source)
    assert_matches_reference_sql(pages_df, exports.form_game_documents, source)


def test_intermediate_writes_do_not_duplicate_moves_per_game(spark, raw, monkeypatch):
    written_dfs = record_writes(spark, monkeypatch)
    source = raw(
        learnsets=[(1, game, move, 1, 5) for game in range(20) for move in (1, 2, 3)]
    )
    assert exports.form_game_documents(spark, source).count() == 20
    assert max(df.count() for df in written_dfs[:-1]) == 3
