"""Tests for deduplication, filtering and row validation in loads and patches."""

import pytest

from bestiary.plans import loads
from bestiary.plans.patches import patch_move_names, patch_species_genus
from bestiary.plans.validation import RejectedRowsError
from bestiary.storage.store import Store
from tests.support.clean import evolution, form, species
from tests.support.tables import timestamp_at_minute, rows_of


def rejections(spark, target, table):
    return rows_of(Store(spark, target).read(f"{table}_rejected"), "line_no", "reason")


def test_duplicate_or_unmatched_lookup_key_yields_one_row(spark, raw):
    source = raw(
        regions=[(1, "first"), (1, "second")], generations=[(1, 1, "a"), (2, 9, "")]
    )
    assert rows_of(loads.load_generations(spark, source)) == [
        (1, "first", "a"),
        (2, None, ""),
    ]


def test_damage_classes_are_decoded(spark, raw):
    source = raw(
        types=[(n, "t", None, code) for n, code in enumerate([1, 2, 3, 9, None])]
    )
    classes = [
        name
        for _, name in rows_of(loads.load_types(spark, source), "id", "damage_class")
    ]
    assert classes == ["status", "physical", "special", None, None]


def test_only_first_row_per_key_is_validated(spark, raw, target):
    source = raw(
        forms=[
            form(1, base_experience=" +7 ", is_default=-2),
            form(1, identifier=None),
            form(2, base_experience="1.5", species_id=99),
            form(2),
            form(None),
            form(None, is_default=None),
        ]
    )
    loaded_df = loads.load_forms(spark, source, target)
    assert rows_of(loaded_df, "id", "base_experience", "is_default") == [(1, 7, True)]
    assert rejections(spark, target, "forms") == [
        (3, "malformed base_experience; unknown species_id"),
        (5, "null id"),
        (6, "null id; null is_default"),
    ]


def test_species_can_reference_later_or_rejected_parent(spark, raw, target):
    parents = {1: 2, 3: 3, 4: 99}
    children = [
        species(n, evolves_from_species_id=parent) for n, parent in parents.items()
    ]
    source = raw(species=[*children, species(2, is_baby=None)])
    assert rows_of(loads.load_species(spark, source, target), "id") == [(1,), (3,)]
    assert rejections(spark, target, "species") == [
        (3, "unknown evolves_from_species_id"),
        (4, "null is_baby"),
    ]


def test_every_stat_row_is_either_loaded_or_rejected(spark, raw, target):
    stats = [
        (1, 1, 4, 0),
        (1, 1, 4, 0),
        (1, 7, 1, 0),
        (99, 1, 1, 0),
        (2, 1, 1, None),
        (2, 1, 1, 0),
    ]
    assert rows_of(loads.load_form_stats(spark, raw(form_stats=stats), target)) == [
        (1, 1, 4, 0)
    ]
    assert rejections(spark, target, "form_stats") == [
        (2, "repeated key"),
        (3, "breaks stat_id_range"),
        (4, "unknown form_id"),
        (5, "null effort"),
        (6, "repeated key"),
    ]


def test_existing_key_is_rejected_when_table_rejects_duplicates(spark, raw, target):
    loads.load_form_types(spark, raw(form_types=[(1, 1, 1)]), target)
    loaded_df = loads.load_form_types(
        spark, raw(form_types=[(1, 2, 1), (1, None, 2)]), target
    )
    assert rows_of(loaded_df) == [(1, 1, 1), (1, 2, None)]
    assert rejections(spark, target, "form_types") == [(1, "repeated key")]


def test_unknown_species_are_dropped_but_unknown_groups_rejected(spark, raw, target):
    source = raw(
        form_types=[], form_abilities=[], species_egg_groups=[(1, 1), (99, 99), (1, 99)]
    )
    assert rows_of(loads.load_species_egg_groups(spark, source, target)) == [(1, 1)]
    assert rejections(spark, target, "species_egg_groups") == [
        (3, "unknown egg_group_id")
    ]


def test_flavor_text_cleanup_replaces_only_line_breaks(spark, raw):
    # Synthetic text covering each type of line break.
    multiline = "a\r\n\f\nb \nc\td\xad\u2028 "
    texts = [
        (1, 1, 9, multiline),
        (1, 2, 9, None),
        (1, 2, 9, "late"),
        (1, 3, 5, "foreign"),
    ]
    loaded_df = loads.load_flavor_texts(spark, raw(flavor_text=texts))
    assert rows_of(loaded_df) == [(1, 1, "a b  c\td\xad\u2028 "), (1, 2, "")]


def test_evolutions_resolve_both_item_names_and_ignore_unused_columns(spark, raw):
    conditions = evolution(
        1, trigger_item_id=" 2", held_item_id="9", gender_id="?", time_of_day=""
    )
    source = raw(evolutions=[conditions, evolution(2, known_move_id="9")])
    loaded_df = loads.load_evolutions(spark, source)
    columns = ("id", "evolution_trigger", "trigger_item", "held_item", "time_of_day")
    assert rows_of(loaded_df, *columns) == [(1, "grow", "old-bell", None, None)]


def test_learnsets_are_deduplicated_by_method_name(spark, raw, target):
    rows = [
        (1, 25, 1, 2, None),
        (1, 25, 1, 1, 20),
        (1, 25, 1, 3),
        (1, 25, 1, 9),
        (1, 25, 9, 1),
    ]
    source = raw(move_methods=[(1, "taught"), (2, "taught"), (3, None)], learnsets=rows)
    assert rows_of(loads.load_learnsets(spark, source, target)) == [
        (1, 25, 1, "taught", 0)
    ]
    assert rejections(spark, target, "learnsets") == [(3, "null learn_method")]


def test_sprite_load_writes_one_row_per_form_and_is_idempotent(spark, raw, target):
    files = [
        ("1.png", b"x"),
        ("shiny/1.png", b""),
        ("back/1.png", None),
        ("02.png", b"y"),
    ]
    source = raw(
        forms=[form(1), form(2), form(2)],
        sprite_files=[(p, timestamp_at_minute(0), c) for p, c in files],
    )
    format_artwork_url = (
        "https://assets.example/sprites/other/official-artwork/{}.png".format
    )
    for _ in range(2):
        assert rows_of(loads.load_sprites(spark, source, target)) == [
            (1, b"x", None, None, format_artwork_url(1)),
            (2, None, None, None, format_artwork_url(2)),
        ]


def test_reload_inserts_only_new_keys(spark, raw, target):
    source = raw(egg_groups=[(1, "plant")])
    for _ in range(2):
        assert rows_of(loads.load_egg_groups(spark, source, target)) == [(1, "plant")]
    reloaded_df = loads.load_egg_groups(
        spark, raw(egg_groups=[(1, "other"), (2, "beast")]), target
    )
    assert rows_of(reloaded_df) == [(1, "plant"), (2, "beast")]


def test_strict_load_publishes_atomically(spark, raw, target):
    with pytest.raises(
        RejectedRowsError, match="egg_groups: 1 x null identifier"
    ) as exc_info:
        loads.load_egg_groups(
            spark, raw(egg_groups=[(1, "plant"), (2, None)]), target, strict=True
        )
    assert rows_of(exc_info.value.rejected["egg_groups"], "id") == [(2,)]
    assert Store(spark, target).snapshot() == {}
    assert loads.load_egg_groups(spark, raw(), target, strict=True).count() == 3


def test_genus_patch_leaves_other_columns_unchanged(spark, raw, target):
    original_rows = rows_of(loads.load_species(spark, raw(), target))
    patch_species_genus(spark, raw(), target)
    genera = [(1, ""), (2, None), (2, " "), (9, "of no species")]
    updates = raw(
        species_names=[(species_id, 9, "name", genus) for species_id, genus in genera]
    )
    for _ in range(2):
        patched_df = patch_species_genus(spark, updates, target)
        assert rows_of(patched_df, "id", "genus") == [
            (1, "Seedling"),
            (2, " "),
            (3, None),
        ]
    assert (
        rows_of(Store(spark, target).read("species").drop("genus", "line_no"))
        == original_rows
    )


def test_move_name_patch_overwrites_even_with_null(spark, raw, target):
    loads.load_moves(spark, raw(), target)
    patch_move_names(spark, raw(), target)
    patched_df = patch_move_names(
        spark, raw(move_names=[(1, 9, None), (1, 9, "Late")]), target
    )
    expected = [(1, None, True), (2, "Scorch", False), (3, None, False)]
    assert rows_of(patched_df, "id", "name", "matched") == expected


def test_patch_before_load_publishes_only_valid_rows(spark, raw, target):
    source = raw(species=[species(1), species(2, identifier=None)])
    assert rows_of(patch_species_genus(spark, source, target), "id", "genus") == [
        (1, "Seedling")
    ]
    assert rows_of(loads.load_species(spark, source, target), "id") == [(1,)]
    assert rejections(spark, target, "species") == [(2, "null identifier")]


def test_duplicate_abilities_are_skipped_even_if_first_row_is_rejected(spark, raw):
    rows = [
        (1, "a", 1, None),
        (1, "late", 1, 1),
        (2, "", None, -3),
        (3, "c", 9, 1),
        (4, "d", 1, 0),
    ]
    loaded_df = loads.load_abilities(spark, raw(abilities=rows))
    assert rows_of(loaded_df) == [(2, "", None, True), (4, "d", 1, False)]


def test_form_abilities_allow_any_slot_number_and_null_ability(spark, raw):
    rows = [
        (1, None, 2, -9),
        (1, 99, 0, 1),
        (1, 1, 0, 1),
        (2, 1, None, 1),
        (99, 1, 0, 1),
        (3, 2, 0, 1),
    ]
    loaded_df = loads.load_form_abilities(spark, raw(form_abilities=rows))
    assert rows_of(loaded_df) == [(1, -9, None, True), (3, 1, 2, False)]


def test_type_efficacy_drops_unknown_types_and_rejects_null_factors(spark, raw, target):
    rows = [
        (1, 2, -7),
        (1, 2, 50),
        (2, 1, None),
        (2, 1, 50),
        (1, 99, None),
        (None, 1, 50),
    ]
    assert rows_of(
        loads.load_type_efficacy(spark, raw(type_efficacy=rows), target)
    ) == [(1, 2, -7)]
    assert rejections(spark, target, "type_efficacy") == [(3, "null damage_factor")]


def test_ability_prose_keeps_first_english_text_even_if_null(spark, raw):
    rows = [
        (1, 5, "autre"),
        (1, 9, None),
        (1, 9, "late"),
        (2, 9, "two\nlines"),
        (99, 9, "stray"),
    ]
    loaded_df = loads.load_ability_prose(spark, raw(ability_prose=rows))
    assert rows_of(loaded_df) == [(1, None), (2, "two\nlines")]
