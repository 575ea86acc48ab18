"""Tests for audit counts and reports, using small datasets that cover each violation type."""

from bestiary.audits import constraints
from bestiary.audits.gaps import catalogue_gaps
from bestiary.audits.learnsets import learnset_load_reconciliation, learnset_lost_levels
from tests.support.clean import evolution, form, move, species
from tests.support.tables import timestamp_at_minute, rows_of


def test_primary_key_audit_counts_all_duplicates_and_ignores_null_keys(spark, raw):
    row = {
        "line_no": 4,
        "form_id": -1,
        "version_group_id": 2,
        "move_id": 3,
        "method_id": 99,
    }
    source = raw(
        forms=[form(None), form(None), form(7), form(8), form(7, identifier=None)],
        form_types=[(1, 1, 1), (1, 2, 1), (1, 1, None), (1, 1, None)],
        form_abilities=[(1, 1, 0, 1)],
        learnsets=[row, row],
    )
    assert rows_of(constraints.audit_primary_keys(spark, source)) == [
        ("form_types", "1|1", 2, 1),
        ("forms", "7", 2, 3),
        ("learnsets", "-1|2|3|99", 2, 4),
    ]


def test_foreign_key_audit_counts_orphans_by_parsed_id_and_skips_non_numeric_values(
    spark, raw
):
    raw_ids = ["1", "99", " +99", "98", "", "x", None]
    source = raw(
        evolutions=[evolution(1, known_move_id=text) for text in raw_ids], form_stats=[]
    )
    audit = {
        row[:2]: row[2:]
        for row in rows_of(constraints.audit_foreign_keys(spark, source))
    }
    assert len(audit) == 23
    assert audit.pop(("evolutions", "known_move_id")) == (4, 3, 2)
    assert audit["form_stats", "form_id"] == (0, 0, 0)
    assert audit["ability_prose", "ability_id"] == (2, 0, 0)
    assert not any(orphans for _, orphans, _ in audit.values())


def test_not_null_audit_allows_empty_strings_and_includes_empty_sources(spark, raw):
    source = raw(egg_groups=[(1, ""), (1, None), (None, None)], learnsets=[])
    audit = {
        row[:2]: row[2:] for row in rows_of(constraints.audit_not_null(spark, source))
    }
    assert len(audit) == 46
    assert audit["learnsets", "method_id"] == (0, 0)
    assert {key: counts for key, counts in audit.items() if counts[1]} == {
        ("egg_groups", "id"): (3, 1),
        ("egg_groups", "identifier"): (3, 2),
    }


def test_check_constraint_audit_ignores_nulls_and_ability_slots(spark, raw):
    source = raw(
        form_stats=[(1, 0), (1, 0), (1, 6), (None, 7), (1, None)],
        form_types=[(99, 1, 3), (1, 1, None), (1, 1, 2)],
    )
    assert rows_of(constraints.audit_check_rules(spark, source)) == [
        ("slot_value", 1, 99, 3),
        ("stat_id_range", 1, 1, 0),
        ("stat_id_range", 2, 1, 0),
        ("stat_id_range", 4, None, 7),
    ]


def test_cast_audit_reports_overflow_and_malformed_numbers(spark, raw):
    int_overflow = str(2**31)
    source = raw(
        species=[species(1, habitat_id=int_overflow, conquest_order=int_overflow)],
        moves=[
            move(1, power=" -7\t", pp="", accuracy=" "),
            move(1, power="1e2", pp="٣"),
        ],
        evolutions=[evolution(1, gender_id="never checked", minimum_level="1.0")],
    )
    assert rows_of(constraints.audit_number_casts(spark, source)) == [
        ("evolutions", 1, "minimum_level", "1.0"),
        ("moves", 1, "accuracy", " "),
        ("moves", 2, "power", "1e2"),
        ("moves", 2, "pp", "٣"),
        ("species", 1, "conquest_order", int_overflow),
    ]


def test_reconciliation_counts_each_learnset_row_under_first_matching_outcome(
    spark, raw
):
    source = raw(
        move_methods=[(1, "same"), (2, "same"), (3, None), (3, "too late")],
        learnsets=[
            (99, 5, 99, 99),
            (99, 5, 99, 3),
            (1, 5, None, 3),
            (1, 5, 1, 3),
            (1, 5, 1, 1),
            (1, 5, 1, 2),
            (1, None, 1, 1),
            (1, None, 1, None),
        ],
    )
    assert rows_of(learnset_load_reconciliation(spark, source)) == [
        (None, 2, 1, 0, 0, 1, 0, 0),
        (5, 6, 1, 1, 1, 1, 1, 1),
    ]


def test_lost_levels_lists_distinct_levels_dropped_by_deduplication(spark, raw):
    rows = [(1, 5, 1, 1, level) for level in (7, 30, None, 7, 30)]
    rows += [(1, 5, 2, 1, None), (1, 5, 2, 1, 0), (99, 5, 1, 1, 1), (99, 5, 1, 1, 2)]
    assert rows_of(learnset_lost_levels(spark, raw(learnsets=rows))) == [
        (1, 5, 1, "by-level", 7, [0, 30])
    ]


def test_catalogue_gaps_omits_complete_forms_and_flags_missing_data(spark, raw):
    source = raw(
        form_types=[(1, 1, 1), (2, 99, 1), (2, 1, 1), (3, 1, 2)],
        species_names=[
            (1, 9, "n", "Seedling"),
            (2, 9, "n", ""),
            (2, 9, "n", "Late"),
            (3, 5, "n", "Roc"),
        ],
        sprite_files=[
            ("1.png", timestamp_at_minute(0), b"x"),
            ("2.png", timestamp_at_minute(0), b""),
            ("03.png", timestamp_at_minute(0), b"x"),
        ],
    )
    assert rows_of(catalogue_gaps(spark, source)) == [
        (2, False, 0, True, True, False, True, False),
        (3, False, 6, True, True, False, True, True),
        (10, True, 6, True, True, True, True, True),
    ]
