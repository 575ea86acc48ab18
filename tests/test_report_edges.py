"""Edge cases of the move, type, text and sprite reports, checked against hand-computed rows."""

from bestiary.reports.counters import best_counters
from bestiary.reports.exports import form_game_documents
from bestiary.reports.forms import form_abilities_described
from bestiary.reports.moves import learnset_type_coverage, strongest_move_per_form
from bestiary.reports.sprites import sprite_base64_round_trip, sprite_fetch_list
from bestiary.reports.stats import stat_summary_by_generation_and_type
from bestiary.reports.texts import species_flavor_entries
from bestiary.reports.types import type_pair_defences
from tests.support.clean import form, move
from tests.support.tables import timestamp_at_minute, rows_of


def attack(move_id, power, type_id=1, damage_class_id=2):
    return move(move_id, power=power, type_id=type_id, damage_class_id=damage_class_id)


def test_strongest_move_ranks_by_numeric_power_then_id(spark, raw):
    moves = [
        attack(1, "9"),
        attack(2, " 80"),
        attack(3, "80"),
        attack(4, "999", damage_class_id=1),
    ]
    learnset_rows = [(1, 5, move_id, 1) for move_id in (1, 2, 3, 4, 5)] + [
        (1, 5, 2, 3),
        (2, 5, 5, 1),
    ]
    source = raw(moves=[*moves, attack(5, "1e3")], learnsets=learnset_rows)
    assert rows_of(strongest_move_per_form(spark, source)) == [
        (1, 5, 2, "move-2", 80, ["by-level", "taught"])
    ]


def test_coverage_counts_distinct_known_types_hit_super_effectively(spark, raw):
    source = raw(
        moves=[
            attack(1, ""),
            attack(2, "5"),
            attack(3, "5", 99),
            attack(4, "5", 2, damage_class_id=1),
        ],
        type_efficacy=[
            (1, 1, 100),
            (1, 1, 200),
            (1, 2, 101),
            (1, 3, None),
            (1, 99, 200),
            (2, 3, 200),
        ],
        learnsets=[
            (1, 5, 1, 1),
            (1, 5, 1, 2),
            (1, 5, 2, 1),
            (1, 5, 3, 1),
            (1, 5, 4, 1),
            (1, 6, 4, 1),
        ],
    )
    assert rows_of(learnset_type_coverage(spark, source)) == [
        (1, 5, 3, 1, 1),
        (1, 6, 0, 0, 0),
    ]


def test_type_pair_defences_multiply_factors_of_distinct_types_only(spark, raw):
    type_slots = [
        (1, 3, 1),
        (1, 1, 2),
        (2, 1, 1),
        (2, 3, 2),
        (3, 3, 1),
        (3, 3, 2),
        (10, 2, 3),
        (99, 2, 1),
    ]
    assert rows_of(type_pair_defences(spark, raw(form_types=type_slots))) == [
        (1, 3, 2, 1, 0, 1),
        (3, 3, 1, 1, 1, 0),
    ]


def test_best_counters_ranks_each_form_once_by_its_best_move(spark, raw):
    source = raw(
        form_types=[(1, 1, 1)],
        moves=[
            attack(1, "40"),
            attack(2, "10", 2, damage_class_id=3),
            attack(3, "900", 3),
        ],
        form_stats=[
            (1, 2, 10),
            (1, 4, 20),
            (2, 2, 10),
            (2, 4, 21),
            (3, 2, 10),
            (10, 2, 0),
        ],
        learnsets=[(n, 5, move_id, 1) for n in (1, 2, 3, 10) for move_id in (3, 2, 1)]
        + [(1, 6, 3, 1)],
    )
    expected = [
        (5, 1, 1, 1, 2, 2, 420.0),
        (5, 1, 1, 2, 1, 1, 400.0),
        (5, 1, 1, 3, 3, 1, 400.0),
    ]
    assert rows_of(best_counters(spark, source)) == expected
    assert rows_of(best_counters(spark, source, count=2)) == expected[:2]


def test_only_last_page_can_be_partial(spark, raw, target):
    pages = rows_of(form_game_documents(spark, raw(), target, "json", page_size=2))
    assert [
        (*page[:-1], [entry.move_id for entry in page[-1]]) for page in pages[:3]
    ] == [
        (1, 24, 1, "thistlenub", 1, [1]),
        (1, 25, 1, "thistlenub", 3, [3, 1]),
        (1, 25, 2, "thistlenub", 3, [2]),
    ]
    assert pages[0][-1] == [(1, "Nudge", "physical", 40, 35, "by-level", 3)]


def test_stat_summary_distinguishes_null_groups_from_subtotals(spark, raw):
    source = raw(form_types=[(1, 99, 1), (2, 1, 2)])
    assert rows_of(stat_summary_by_generation_and_type(spark, source)) == [
        ("all", None, None, 3, 1, 81, 141, 111.0),
        ("both", 1, None, 2, 1, 141, 141, 141.0),
        ("both", 1, 99, 1, 0, 81, 81, 81.0),
        ("generation", 1, None, 3, 1, 81, 141, 111.0),
        ("type", None, None, 2, 1, 141, 141, 141.0),
        ("type", None, 99, 1, 0, 81, 81, 81.0),
    ]


def test_retains_abilities_with_null_flag_or_description(spark, raw):
    ability_slots = [
        (1, 1, 2, 1),
        (1, 1, None, 2),
        (2, 2, 0, 1),
        (3, 99, 0, 1),
        (3, 1, 0, 1),
        (99, 1, 0, 1),
    ]
    assert rows_of(
        form_abilities_described(spark, raw(form_abilities=ability_slots))
    ) == [
        (1, 1, "thistlenub", 1, "thorns", True, "Pricks."),
        (1, 2, "thistlenub", 1, "thorns", None, "Pricks."),
        (2, 1, "form-2", 2, "doze", False, None),
    ]


def test_flavor_texts_are_cleaned_deduplicated_and_numbered_by_version(spark, raw):
    texts = [
        (7, "a\r\nb"),
        (3, None),
        (3, "late"),
        (2, "a\fb"),
        (4, ""),
        (5, "A b"),
        (None, "lost"),
    ]
    source = raw(
        flavor_text=[(2, version, 9, text) for version, text in texts]
        + [(2, 1, 5, "autre")]
    )
    assert rows_of(species_flavor_entries(spark, source)) == [
        (2, 1, "species-2", "a b", [2, 7]),
        (2, 2, "species-2", "", [3, 4]),
        (2, 3, "species-2", "A b", [5]),
    ]


def test_sprite_fetch_list_matches_paths_exactly(spark, raw):
    files = {
        "7.png": b"ab",
        "shiny/7.png": b"",
        "back/7.png": None,
        "08.png": b"x",
        "8.PNG": b"x",
    }
    sprite_rows = [
        (path, timestamp_at_minute(0), content) for path, content in files.items()
    ]
    fetch_list_df = sprite_fetch_list(
        spark, raw(forms=[form(7), form(7), form(8)], sprite_files=sprite_rows)
    )
    assert rows_of(fetch_list_df, "path", "status", "byte_count") == [
        ("7.png", "stored", 2),
        ("8.png", "missing", None),
        ("back/7.png", "failed", None),
        ("back/8.png", "missing", None),
        ("shiny/7.png", "empty", None),
        ("shiny/8.png", "missing", None),
    ]
    assert fetch_list_df.filter(
        "url != 'https://assets.example/sprites/' || path"
    ).isEmpty()


def test_base64_is_padded_and_never_wrapped(spark, raw):
    long_content = b"\xfb\xff\xbf" * 40 + b"\x00"
    files = [
        ("long", timestamp_at_minute(0), long_content),
        ("none", timestamp_at_minute(0), None),
        ("void", timestamp_at_minute(0), b""),
    ]
    assert rows_of(sprite_base64_round_trip(spark, raw(sprite_files=files))) == [
        ("long", "+/+/" * 40 + "AA==", long_content),
        ("none", None, None),
        ("void", None, None),
    ]
