"""Test the strongest move report when the moves table is too large to broadcast."""

from bestiary.reports.moves import strongest_move_per_form
from tests.support.compare import assert_matches_reference_sql
from tests.support.plans import get_plan_outline


def test_games_are_packed_into_bitmasks_before_shuffled_hash_joins(crowded_spark, raw):
    games = (-(2**31), -1, 0, 63, 64, 2**31 - 1)
    rows = [
        (1, game, move, method)
        for game in games
        for move in (1, 2, 3)
        for method in (1, 2)
    ]
    source = raw(learnsets=rows[1:] + rows[5:9])
    result_df = strongest_move_per_form(crowded_spark, source)
    plan = get_plan_outline(result_df)
    assert plan.count("ShuffledHashJoin") == 2
    assert plan.rindex("ShuffledHashJoin") < plan.index("partial_bit_or")
    assert_matches_reference_sql(result_df, strongest_move_per_form, source)
