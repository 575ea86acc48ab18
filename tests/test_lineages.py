"""Tests for evolution and breeding reports on data with cycles, orphans and duplicates."""

import pytest

from bestiary.reports import breeding
from bestiary.reports import evolution as reports
from tests.support.clean import evolution, form, move, species
from tests.support.tables import rows_of

# Covers a branching tree, a missing parent, a cycle with a descendant, and a self-loop.
PARENTS = {1: None, 2: 1, 3: 2, 4: 1, 5: 99, 6: 5, 7: 8, 8: 7, 9: 8, 10: 10}
FAMILIES = {1: 1, 2: 1, 3: 2, 4: 1, 5: 2, 6: 2}


@pytest.fixture
def forest(raw):
    rows = [
        species(
            child,
            evolves_from_species_id=parent,
            evolution_chain_id=FAMILIES.get(child),
        )
        for child, parent in PARENTS.items()
    ]
    ignored_rows = [
        species(1, evolves_from_species_id=3),
        species(None, evolution_chain_id=1),
    ]
    return lambda **overrides: raw(species=rows + ignored_rows, **overrides)


def test_stages_classify_lineages_as_rooted_broken_or_cyclic(spark, forest):
    assert rows_of(reports.evolution_stages(spark, forest())) == [
        (1, "rooted", 1, 0),
        (2, "rooted", 1, 1),
        (3, "rooted", 1, 2),
        (4, "rooted", 1, 1),
        (5, "broken", 5, 0),
        (6, "broken", 5, 1),
        *((species_id, "cyclic", None, None) for species_id in (7, 8, 9, 10)),
    ]


def test_no_species_is_its_own_ancestor(spark, forest):
    assert rows_of(reports.evolution_ancestors(spark, forest())) == [
        *((2, 1, 1), (3, 1, 2), (3, 2, 1), (4, 1, 1)),
        *((6, 5, 1), (7, 8, 1), (8, 7, 1), (9, 7, 2), (9, 8, 1)),
    ]


def test_chain_report_counts_roots_and_external_parents(spark, forest):
    assert rows_of(reports.evolution_chain_members(spark, forest())) == [
        (1, 3, [1, 2, 4], 1, 0, True),
        (2, 3, [3, 5, 6], 0, 2, False),
    ]


def test_steps_return_one_row_per_condition_and_keep_unmatched_steps(spark, forest):
    conditions = [
        evolution(
            1,
            minimum_level=" 16",
            trigger_item_id="2",
            held_item_id="9",
            time_of_day="",
        ),
        evolution(1, evolved_species_id=3),
        evolution(
            2,
            minimum_level="x",
            known_move_id="3",
            trade_species_id="7",
            time_of_day=" ",
        ),
        evolution(3, evolved_species_id=5),
    ]
    steps = rows_of(reports.evolution_steps(spark, forest(evolutions=conditions)))
    names = "species-2", "species-1", "grow"
    assert steps[:3] == [
        (2, 1, 1, *names, 16, None, "old-bell", None, None, None, None),
        (2, 2, 1, *names, None, None, None, None, "move-3", "species-7", " "),
        (3, None, 2, "species-3", "species-2", *[None] * 8),
    ]
    assert [step[0] for step in steps[3:]] == [4, 6, 7, 8, 9, 10]


def test_stat_gains_compare_default_forms_with_lowest_ids(spark, forest):
    forms = [form(1), form(2, species_id=2, is_default=0), form(10, species_id=10)]
    forms += [form(form_id, species_id=2, is_default=-1) for form_id in (4, 3)]
    stats = [
        (1, 1, 50),
        (1, 2, 20),
        (1, 7, 99),
        (2, 1, 99),
        (3, 1, 45),
        (3, 3, 5),
        (4, 1, 99),
    ]
    assert rows_of(
        reports.evolution_stat_gains(spark, forest(forms=forms, form_stats=stats))
    ) == [
        (2, 1, -5, *[None] * 5, -20),
        (10, 10, *[None] * 7),
    ]


@pytest.mark.parametrize("loops", [False, True])
def test_deep_lineage_propagates_only_nearest_ancestor_per_move(
    spark, raw, monkeypatch, loops
):
    depth = 300
    parents = {n: n - 1 if n else (depth - 1 if loops else None) for n in range(depth)}
    source = raw(
        species=[
            species(n, evolves_from_species_id=parent) for n, parent in parents.items()
        ],
        forms=[form(n, species_id=n) for n in range(depth)],
        moves=[move(n) for n in range(12)],
        learnsets=[
            (n, 25, move_id, 1)
            for n in range(depth)
            for move_id in range(10)
            if n != 200
        ]
        + [(5, 25, 10, 1), (100, 25, 10, 1), (5, 24, 11, 1)],
    )
    materialized_dfs = []
    materialize = reports.materialize

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(reports, "materialize", materialize_and_record)
    nearest_ancestors = {
        n: 5 if 5 < n < 100 else 100 for n in range(0 if loops else 5, depth)
    }
    assert rows_of(reports.inherited_moves(spark, source)) == [
        (n, 25, 10, ancestor_id, (n - ancestor_id) % depth)
        for n, ancestor_id in nearest_ancestors.items()
        if n not in (5, 100, 200)
    ]
    # Each species has one parent edge and at most one row for each of the 12 moves.
    assert sum(df.count() for df in materialized_dfs) <= 13 * depth


@pytest.fixture
def herd(raw):
    return raw(
        species=[
            species(1, identifier="thistlenub"),
            species(2, identifier="Thistlenub"),
        ]
        + [species(3), species(4), species(5), species(3, identifier="thistlenub")],
        egg_groups=[(1, "plant"), (2, None), (2, "too late"), (3, "stone")],
        species_egg_groups=[
            *((1, 2), (1, 1), (1, 1), (2, 1), (2, 2), (2, 3), (3, 3)),
            *((4, 9), (5, 9), (5, None), (99, 1)),
        ],
    )


def test_egg_group_lists_keep_null_names_and_drop_unknown_groups(spark, herd):
    assert rows_of(breeding.species_egg_group_lists(spark, herd))[::2] == [
        (1, "thistlenub", [1, 2], ["plant", None]),
        (3, "species-3", [3], ["stone"]),
        (5, "species-5", [], []),
    ]


def test_partner_lookup_matches_exact_identifier_after_deduplication(spark, herd):
    assert rows_of(breeding.breeding_partners_of_species(spark, herd)) == [
        (1, 2, "Thistlenub", [1, 2])
    ]


def test_partner_in_multiple_egg_groups_is_counted_once(spark, herd):
    counts = rows_of(breeding.breeding_partner_counts(spark, herd))
    assert counts == [(1, 2, 1), (2, 3, 2), (3, 1, 1), (4, 0, 0), (5, 0, 0)]


def test_unknown_egg_groups_do_not_connect_breeding_networks(spark, herd):
    networks = rows_of(breeding.breeding_networks(spark, herd))
    assert networks == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
