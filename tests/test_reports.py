"""Reports on a small catalogue, checked against hand-computed results."""

import json
from pathlib import Path

from bestiary.reports import forms
from bestiary.reports.breeding import move_breeding_steps
from bestiary.reports.evolution import inherited_moves
from bestiary.reports.exports import export_form_ids, form_documents
from bestiary.reports.forms import (
    form_card,
    form_overview,
    overview_preview,
    top_forms_by_stat_total,
)
from bestiary.reports.moves import form_moves_in_game, learnset_changes_between_games
from bestiary.reports.types import type_matchups
from tests.support.clean import form, species
from tests.support.compare import query_rows, assert_matches_reference_sql
from tests.support.tables import rows_of


def test_overview_registers_view_of_forms_with_matching_species(spark, raw):
    form_overview(spark, raw())
    query = """
        SELECT id, genus, habitat, region, type1, type2, hp, ev_speed, base_stat_total,
               front_default
        FROM form_overview"""
    assert rows_of(spark.sql(query)) == [
        (1, "Seedling", "bog", "fenland", "moss", None, 11, 1, 81, b"front"),
        (2, None, None, "fenland", "moss", "flint", 21, 1, 141, None),
        (3, None, None, "fenland", "ember", None, None, None, None, None),
    ]


def test_top_forms_sorts_null_stat_totals_first(spark, raw):
    top_df = top_forms_by_stat_total(spark, raw(), count=2)
    assert rows_of(top_df, "position", "id", "base_stat_total") == [
        (1, 3, None),
        (2, 2, 141),
    ]


def test_form_card_matches_exact_name_in_first_row_per_id(spark, raw):
    name = "it's \\ odd"
    id_name_pairs = [(1, name), (2, "other"), (2, name), (3, name.upper())]
    form_rows = [
        form(form_id, identifier=identifier) for form_id, identifier in id_name_pairs
    ]
    assert rows_of(form_card(spark, raw(forms=form_rows), name), "id", "hp") == [
        (1, 11)
    ]


def test_form_card_returns_all_matches_above_max_listed_forms(
    spark, dirty, monkeypatch
):
    monkeypatch.setattr(forms, "MAX_LISTED_FORMS", 1)
    assert_matches_reference_sql(form_card(spark, dirty), form_card, dirty)


def test_preview_returns_ten_overview_rows(spark, dirty, empty):
    columns = "id, name, genus, generation, region, official_artwork_url"
    preview = rows_of(overview_preview(spark, dirty))
    assert [row[0] for row in preview] == list(range(1, 11))
    reference_rows = set(query_rows(dirty, f"SELECT {columns} FROM overview"))
    assert len({row[1:] for row in preview} & reference_rows) == 10
    assert overview_preview(spark, empty).isEmpty()


def test_moves_are_filtered_by_form_and_game(spark, raw):
    moves_df = form_moves_in_game(spark, raw(), form_id=1, version_group_id=24)
    assert rows_of(moves_df) == [(1, 1, "Nudge", "physical", 40, 35, "by-level", 3)]


def test_dual_type_damage_factors_are_multiplied(spark, raw):
    matchups_df = type_matchups(spark, raw()).filter("form_id = 2")
    assert rows_of(matchups_df) == [(2, 1, 200.0), (2, 2, 100.0), (2, 3, 0.0)]


def test_reintroduced_move_counts_as_gained(spark, raw):
    moves_by_game = {1: (1, 2), 63: (2, 3), 200: (1, 3)}
    source = raw(
        learnsets=[
            (1, game, n, 1) for game, moves in moves_by_game.items() for n in moves
        ]
    )
    changes_df = learnset_changes_between_games(spark, source)
    assert rows_of(changes_df) == [(1, 63, 1, 1, 1, 1), (1, 200, 63, 1, 1, 1)]


def test_move_is_inherited_from_nearest_ancestor_that_learns_it(spark, raw):
    learnset_keys = [(1, 1, 1), (2, 1, 1), (3, 1, 2), (1, 2, 1), (3, 2, 2), (1, 3, 1)]
    source = raw(
        species=[species(n, evolves_from_species_id=n - 1) for n in (1, 2, 3)],
        learnsets=[
            (form_id, game, move_id, 1) for form_id, game, move_id in learnset_keys
        ],
    )
    assert rows_of(inherited_moves(spark, source)) == [(3, 1, 1, 2, 1), (3, 2, 1, 1, 2)]


def test_breeding_steps_traverse_long_egg_group_chain(spark, raw):
    ids = range(1, 81)
    source = raw(
        egg_groups=[(n, f"group-{n}") for n in range(1, 82)],
        species=[species(n) for n in ids],
        forms=[form(n, species_id=n) for n in ids],
        species_egg_groups=[(n, group) for n in ids if n != 75 for group in (n, n + 1)],
        learnsets=[(1, 25, 1, 1), (2, 24, 1, 2), *((n, 25, 1, 2) for n in ids)],
    )
    expected = [(25, 1, n, n - 1 if n < 75 else None) for n in ids[1:]]
    assert rows_of(move_breeding_steps(spark, source)) == [(24, 1, 2, None), *expected]


def test_exported_ids_are_sorted_across_part_files(crowded_spark, raw, target):
    ids = [-5, *range(1, 120), 2**40]
    source = raw(forms=[form(n) for n in [*ids[::-1], 7, None]])
    exported_df = export_form_ids(crowded_spark, source, target)
    assert rows_of(exported_df) == list(enumerate(map(str, ids), 1))
    files = sorted(Path(target).glob("part-*"))
    assert len(files) > 1
    assert "".join(file.read_text() for file in files) == "".join(f"{n}\n" for n in ids)


def test_exported_ids_are_numbered_consecutively_across_file_splits(spark, raw):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    ids = range(10**12, 10**12 + 400)
    exported_df = export_form_ids(session, raw(forms=[form(n) for n in reversed(ids)]))
    assert rows_of(exported_df) == list(enumerate(map(str, ids), 1))


def test_documents_can_be_written_as_json_lines(spark, raw, target):
    form_documents(spark, raw(), target, file_format="json")
    lines = [
        line
        for file in Path(target).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    documents = {document["form_id"]: document for document in map(json.loads, lines)}
    assert len(lines) == len(documents) == 4
    assert documents[1] == {
        "form_id": 1,
        "name": "thistlenub",
        "types": ["moss"],
        "abilities": [
            {"slot": 1, "name": "thorns", "is_hidden": False},
            {"slot": 3, "name": "doze", "is_hidden": True},
        ],
        "egg_groups": ["plant"],
        "games": [
            {"version_group_id": 24, "move_ids": [1]},
            {"version_group_id": 25, "move_ids": [1, 2, 3]},
        ],
        "flavor_text": 'It says "hi", twice.',
    }
