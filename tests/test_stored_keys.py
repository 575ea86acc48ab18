"""Test that stored learnset rows are prefiltered by key before the join with incoming rows."""

import pytest

from bestiary.deliveries.upgrades import append_delivered_learnsets
from bestiary.operators import joins
from bestiary.operators.keyed import missing_from
from bestiary.plans import validation
from tests.support.clean import form
from tests.support.tables import delivered, rows_of


def test_join_excludes_forms_and_games_absent_from_deliveries(
    crowded_spark, raw, monkeypatch
):
    captured_dfs = []

    def spy_missing_from(df, stored_df, key):
        captured_dfs.append(stored_df)
        return missing_from(df, stored_df, key)

    monkeypatch.setattr(validation, "missing_from", spy_missing_from)
    records = ["header", "1,2,1,1,9,,", "1,2,2,1,8,,", "3,77,1,1,7,,", "3,,1,1,6,,"]
    source = raw(
        forms=list(map(form, range(50))),
        learnsets=[(form_id, game, 1, 1) for form_id in range(50) for game in range(4)],
        csv_files=delivered("learnsets", "\n".join(records)),
    )
    added_df = append_delivered_learnsets(crowded_spark, source)
    columns = "form_id", "version_group_id", "move_id", "level"
    assert rows_of(added_df, *columns) == [(1, 2, 2, 8), (3, 77, 1, 7)]
    assert [rows_of(stored_df, *columns) for stored_df in captured_dfs] == [
        [(1, 2, 1, 0)]
    ]


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (256, 1400)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    table_df = spark.range(-10_000, 10_000)
    keys_df = spark.range(-10_000, 10_000, 20)
    candidates = rows_of(
        joins.prefilter_with_bloom(table_df, keys_df.union(keys_df), ["id"])
    )
    assert set(rows_of(keys_df)) <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= most
