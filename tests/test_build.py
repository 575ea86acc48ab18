"""Tests for building and querying the full catalogue."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bestiary.audits.rejections import dangling_references, rejected_rows
from bestiary.concurrency import map_concurrently
from bestiary.jobs import JOBS
from bestiary.plans import build
from bestiary.plans.build import build_catalogue, get_build_stages
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.statements import insert_into, query_catalogue_by_sql
from bestiary.plans.tables import TABLES
from bestiary.plans.validation import RejectedRowsError
from bestiary.sources.raw import SourceError
from bestiary.storage.store import Store
from bestiary.twins import get_reference_sql
from tests.support.clean import CLEAN_SOURCES, form
from tests.support.compare import query_rows, assert_matches_reference_sql, run_sql
from tests.support.tables import raw_tables, rows_of, write_sources


@pytest.fixture(scope="module")
def clean(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("clean"), CLEAN_SOURCES)


@pytest.fixture(scope="module")
def built_clean(spark, clean, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("built"))
    build_catalogue(spark, clean, target, strict=True)
    return target


@pytest.fixture(scope="module")
def built_dirty(spark, dirty, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("built"))
    return target, dict(rows_of(build_catalogue(spark, dirty, target)))


@pytest.fixture(scope="module")
def expected_tables(dirty):
    return {
        name: run_sql(dirty, get_reference_sql(JOBS[f"load_{name}"])) for name in TABLES
    }


def test_build_stages_follow_dependency_order():
    built_tables = set()
    for stage in get_build_stages():
        assert all(table.parents <= built_tables for table in stage)
        built_tables |= {table.name for table in stage}
    assert len(built_tables) == 17


def test_built_tables_match_load_reference_sql(
    spark, dirty, built_dirty, expected_tables
):
    target, row_counts = built_dirty
    assert row_counts == {
        name: table.num_rows for name, table in expected_tables.items()
    }
    catalogue = open_catalogue(spark, target)
    for name, table in expected_tables.items():
        assert_matches_reference_sql(
            catalogue.read(name, *table.column_names), JOBS[f"load_{name}"], dirty
        )


@pytest.mark.parametrize(
    ("table", "column", "patches"),
    [("species", "genus", "first_genera"), ("moves", "name", "first_move_names")],
)
def test_build_applies_patches(spark, dirty, built_dirty, table, column, patches):
    expected_by_id = dict(query_rows(dirty, f"FROM {patches}"))
    stored_rows = rows_of(
        open_catalogue(spark, built_dirty[0]).read(table, "id", column)
    )
    assert any(text for _, text in stored_rows)
    assert stored_rows == [
        (row_id, expected_by_id.get(row_id)) for row_id, _ in stored_rows
    ]


def test_rejected_rows_match_before_and_after_build(spark, dirty, built_dirty):
    reported = rows_of(rejected_rows(spark, built_dirty[0]))
    assert rows_of(rejected_rows(spark, dirty)) == reported
    rejected_stat_lines = {
        line_no for table, line_no, _ in reported if table == "form_stats"
    }
    assert [(len(rejected_stat_lines) + built_dirty[1]["form_stats"],)] == query_rows(
        dirty, "SELECT count(*) FROM form_stats"
    )


def test_detects_references_to_rejected_parents(
    spark, built_dirty, built_clean, expected_tables
):
    expected = []
    for table in TABLES.values():
        for column in table.foreign_keys:
            keys = expected_tables[table.name][column.name].to_pylist()
            missing = set(keys) - {
                None,
                *expected_tables[column.references]["id"].to_pylist(),
            }
            expected += [
                (table.name, column.name, key, keys.count(key)) for key in missing
            ]
    assert expected
    assert rows_of(dangling_references(spark, built_dirty[0])) == sorted(expected)
    assert dangling_references(spark, built_clean).isEmpty()


def test_reports_on_built_catalogue_match_reference_sql(spark, clean, built_clean):
    def check_report(job):
        assert_matches_reference_sql(job(spark, built_clean), job, clean)

    reports = [
        job
        for job in JOBS.values()
        if get_reference_sql(job) and "folder" in job.__annotations__
    ]
    assert len(map_concurrently(spark, check_report, reports)) > 25


def test_sql_can_query_all_tables_and_form_overview(spark, built_clean):
    statement = """
        SELECT m.name, m.damage_class, m.power, l.learn_method, l.level
        FROM learnsets l JOIN moves m ON m.id = l.move_id JOIN form_overview o ON o.id = l.form_id
        WHERE o.name = :name AND l.version_group_id = 25
        ORDER BY l.learn_method, l.level"""
    result_df = query_catalogue_by_sql(
        spark, built_clean, statement, {"name": "thistlenub"}
    )
    assert list(map(tuple, result_df.collect())) == [
        (None, "status", None, "by-level", 1),
        ("Nudge", "physical", 40, "by-level", 5),
        ("Scorch", "special", 100, "inherited", 0),
    ]
    for name, table in TABLES.items():
        assert spark.table(name).dtypes == [
            (column.name, column.type) for column in table.columns
        ]


def test_default_query_summarises_regions(spark, built_clean):
    assert rows_of(query_catalogue_by_sql(spark, built_clean)) == [
        ("first-age", "fenland", "ember", 1, 0, None, 1),
        ("first-age", "fenland", "moss", 2, 1, 141, 5),
    ]


def test_insert_fills_defaults_and_enforces_constraints(spark, built_clean, target):
    shutil.copytree(built_clean, target)
    copy_moves_sql = "SELECT power, id + 2, identifier || '-plus' FROM moves"
    inserted_df = insert_into(
        spark, target, "moves", copy_moves_sql, ["power", "id", "identifier"]
    )
    assert rows_of(inserted_df, "id", "identifier", "power", "priority", "name") == [
        (4, "move-2-plus", 100, 0, None),
        (5, "move-3-plus", None, 0, None),
    ]
    stats = (
        "VALUES (3, 1, 5, 0), (3, 2, 5, NULL), (9, 1, 5, 0), (1, 1, 5, 0), (3, 1, 5, 0)"
    )
    with pytest.raises(RejectedRowsError) as exc_info:
        insert_into(
            spark,
            target,
            "form_stats",
            f"{stats} t (form_id, stat_id, base_stat, effort)",
        )
    reasons = [
        reason for (reason,) in rows_of(exc_info.value.rejected["form_stats"], "reason")
    ]
    assert reasons == ["null effort", "repeated key", "repeated key", "unknown form_id"]

    query = "SELECT 9 form_id, 1 version_group_id, 4 move_id, 'gift' learn_method, NULL level"
    with pytest.raises(RejectedRowsError, match="unknown form_id; null level"):
        insert_into(spark, target, "learnsets", query)
    with pytest.raises(ValueError, match="no column colour"):
        insert_into(spark, target, "species", "SELECT 'red' AS colour")
    assert Store(spark, target).release() == 2


def test_invalid_sources_fail_build_before_any_write(spark, tmp_path, target):
    tables = raw_tables(CLEAN_SOURCES)
    del tables["moves"]
    tables["forms"] = tables["forms"].drop(["height"])
    tables["form_stats"] = pa.table({"line_no": [1], "form_id": ["one"]})
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    # Simulate a failed download that saved an error page instead of a Parquet file.
    (tmp_path / "species.parquet").write_text("<h1>Service unavailable</h1>")
    with pytest.raises(
        SourceError, match="species is not made of Parquet files"
    ) as exc_info:
        build_catalogue(spark, str(tmp_path), target)
    for message in (
        "moves is missing",
        "forms.height should be int",
        "bigint but is string",
    ):
        assert message in str(exc_info.value)
    assert not Path(target).exists()


def test_resumed_build_reuses_completed_tables(spark, clean, target, monkeypatch):
    def raise_connection_error(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(build, "stage_sprites", raise_connection_error)
        build_catalogue(spark, clean, target)
    assert Store(spark, target).snapshot() == {}
    [completed_dir] = Path(target, "data/species").iterdir()
    [incomplete_dir] = Path(target, "data/forms").iterdir()
    (incomplete_dir / "_SUCCESS").unlink()

    counts = dict(rows_of(build_catalogue(spark, clean, target)))
    assert (
        counts["species"],
        counts["forms"],
        counts["sprites"],
        counts["learnsets"],
    ) == (3, 4, 4, 6)
    assert list(Path(target, "data/species").iterdir()) == [completed_dir]
    assert incomplete_dir.name not in Store(spark, target).published("forms").paths[0]


def test_rebuild_replaces_catalogue_only_on_success(spark, raw, empty, target):
    store = Store(spark, target)
    invalid_source = raw(forms=[form(1), form(2, identifier=None)])
    with pytest.raises(RejectedRowsError, match="forms: 1 x null identifier"):
        build_catalogue(spark, invalid_source, target, strict=True)
    assert store.release() == 0

    build_catalogue(spark, invalid_source, target)
    previous_release_df = store.read("forms")
    assert rows_of(spark.table("form_overview"), "id") == [(1,)]
    assert dict(rows_of(build_catalogue(spark, empty, target))) == dict.fromkeys(
        TABLES, 0
    )
    assert spark.table("form_overview").isEmpty()
    assert rows_of(previous_release_df, "id") == [(1,)]
