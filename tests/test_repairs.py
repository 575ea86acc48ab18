"""Repairs after a lenient build: quarantining orphans and recovering rejected rows with defaults."""

from bestiary.audits.rejections import dangling_references
from bestiary.jobs import JOBS
from bestiary.plans.build import build_catalogue
from bestiary.plans.defaults import insert_select_with_defaults
from bestiary.plans.quarantine import quarantine_dangling_rows
from bestiary.plans.tables import TABLES
from bestiary.storage.store import Store
from bestiary.twins import get_reference_sql
from tests.support.clean import CLEAN_SOURCES, evolution, form, move, species
from tests.support.compare import run_sql
from tests.support.tables import rows_of


def test_quarantine_matches_iterative_orphan_removal(spark, dirty):
    rows_by_table = {
        name: run_sql(dirty, get_reference_sql(JOBS[f"load_{name}"])).to_pylist()
        for name in TABLES
    }
    expected, depth = [], 1
    while depth == 1 or expected[-1][2] == depth - 1:
        valid_ids = {
            name: {None, *(row.get("id") for row in rows_by_table[name])}
            for name in TABLES
        }
        for name, table in TABLES.items():
            for row in list(rows_by_table[name]):
                if any(
                    row[key.name] not in valid_ids[key.references]
                    for key in table.foreign_keys
                ):
                    rows_by_table[name].remove(row)
                    expected.append(
                        (
                            name,
                            "|".join(str(row[column]) for column in table.key),
                            depth,
                        )
                    )
        depth += 1
    assert rows_of(quarantine_dangling_rows(spark, dirty)) == sorted(expected)


def test_quarantine_stores_full_rows_and_leaves_cycles_intact(spark, raw, target):
    parents = {2: 1, 4: 2, 3: 3, 5: 6, 6: 5}
    species_rows = [
        species(species_id, evolves_from_species_id=parent)
        for species_id, parent in parents.items()
    ]
    source = raw(
        species=[species(1, identifier=None), *species_rows],
        form_stats=[],
        form_types=[],
    )
    build_catalogue(spark, source, target)
    quarantined_df = quarantine_dangling_rows(spark, target)
    assert rows_of(
        quarantined_df.filter("table_name IN ('species', 'forms') OR depth = 3")
    ) == [
        ("forms", "1", 1),
        ("forms", "2", 2),
        ("learnsets", "2|25|2|inherited", 3),
        ("species", "2", 1),
        ("species", "4", 2),
        ("sprites", "2", 3),
    ]
    store = Store(spark, target)
    assert store.release() == 2
    assert rows_of(store.read("species"), "id") == [(3,), (5,), (6,)]
    assert rows_of(store.read("learnsets")) == [(3, 25, 2, "by-level", 40, 6)]
    quarantined_sprites = rows_of(
        store.read("sprites_quarantined"), "back_default", "failed_reference"
    )
    assert quarantined_sprites == [(b"\x00\xff", "form_id"), (b"back", "form_id")]
    assert rows_of(spark.table("form_overview"), "id") == [(3,)]
    assert dangling_references(spark, target).isEmpty()
    assert quarantine_dangling_rows(spark, target).isEmpty()
    assert store.release() == 2


def test_defaults_recover_otherwise_valid_rows(spark, raw, target):
    source = raw(
        species=[
            *CLEAN_SOURCES["species"],
            species(4, is_baby=None, is_mythical=7),
            species(5, is_legendary=None, habitat_id="swamp"),
            species(1, is_baby=None),
        ],
        forms=[
            form(1),
            form(2, is_default=None),
            form(3, is_default=None, species_id=99),
        ],
        form_stats=[
            (2, 1, 50, None),
            (2, 1, 60, 3),
            (1, 7, 50, None),
            (None, 1, 50, None),
        ],
        abilities=[(1, "thorns", 1, None)],
        form_abilities=[(1, 1, None, 1)],
        moves=[move(1, priority=None)],
        evolutions=[
            evolution(1, turn_upside_down=None),
            evolution(2, needs_overworld_rain=None),
        ],
    )
    result_df = insert_select_with_defaults(spark, source, target)
    assert rows_of(
        result_df.filter("defaulted"), "table_name", "column_name", "stored_value"
    ) == [
        ("abilities", "is_main_series", "true"),
        ("evolutions", "needs_overworld_rain", "false"),
        ("evolutions", "turn_upside_down", "false"),
        ("form_abilities", "is_hidden", "false"),
        ("form_stats", "effort", "0"),
        ("forms", "is_default", "true"),
        ("moves", "priority", "0"),
        ("species", "is_baby", "false"),
    ]
    assert ("species", 4, "is_mythical", "true", False) in rows_of(result_df)
    store = Store(spark, target)
    assert rows_of(store.read("form_stats")) == [(2, 1, 50, 0, 1)]
    assert rows_of(store.read("species_still_rejected"), "id", "reason") == [
        (5, "malformed habitat_id")
    ]

    snapshot = store.snapshot()
    assert insert_select_with_defaults(spark, source, target).isEmpty()
    assert all(
        store.published(name) == snapshot[name] for name in TABLES.keys() & snapshot
    )
