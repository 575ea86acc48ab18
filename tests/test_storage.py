"""Tests for publishing, merging and scratch storage."""

from pathlib import Path

import pytest

from bestiary.concurrency import run_concurrently
from bestiary.storage import merge
from bestiary.storage.folder import Folder
from bestiary.storage.scratch import (
    RollingCheckpoint,
    materialize,
    scratch_path,
    scratch_scope,
)
from bestiary.storage.store import ConflictError, MissingTableError, Store
from tests.support.tables import create_df, rows_of


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "data" / "our store"))


def scores(spark, *rows):
    return create_df(spark, "id bigint, score int", rows)


def test_staged_rows_are_invisible_until_published(spark, store):
    change = store.stage("scores", scores(spark, (1, 10)))
    with pytest.raises(MissingTableError):
        store.read("scores")
    store.publish([change])
    store.publish([store.stage("scores", scores(spark, (2, 20)))])
    assert rows_of(store.read("scores")) == [(1, 10), (2, 20)]
    assert rows_of(store.rows_of(store.snapshot(release=1)["scores"])) == [(1, 10)]


def test_conflicting_overwrite_is_rejected_atomically(spark, store):
    store.publish([store.stage("scores", scores(spark, (1, 10)))])
    ours, theirs = (
        store.replacing(store.stage("scores", scores(spark, (1, n)))) for n in (11, 12)
    )
    store.publish(theirs)
    with pytest.raises(ConflictError):
        store.publish([store.stage("others", scores(spark)), *ours])
    assert list(store.snapshot()) == ["scores"]
    assert rows_of(store.read("scores")) == [(1, 12)]


def test_release_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("releases/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("releases/1.json", "second")
    assert folder.read_text("releases/1.json") == "first"


def merge_scores(store, *rows):
    """Upsert and publish rows, keeping the higher score per id. Return the written row count."""
    update = {"score": "new.score"}
    condition = "new.score > old.score"
    change = merge.merge_into(
        store, "scores", scores(store.spark, *rows), ["id"], update, condition
    )
    store.publish([change])
    return store.rows_of(change).count()


def test_merge_writes_only_changed_rows(spark, store):
    store.publish(
        [store.stage("scores", spark.range(0, 40, 1, 4).selectExpr("id", "5 AS score"))]
    )
    assert merge_scores(store, (3, 9), (15, 1), (99, 2)) == 2
    assert merge_scores(store, (25, 7), (99, 3)) == 2
    assert merge_scores(store, (25, 7), (3, 8)) == 0
    assert store.release() == 3
    store.publish([store.stage("scores", scores(spark, (100, 1)))])
    expected = dict.fromkeys(range(40), 5) | {3: 9, 25: 7, 99: 3, 100: 1}
    assert rows_of(store.read("scores")) == sorted(expected.items())


@pytest.mark.parametrize("size", [2, 20_000])
def test_deltas_are_compacted_without_rewriting_larger_base_table(
    spark, store, monkeypatch, size
):
    monkeypatch.setattr(merge, "MAX_FOLDERS", 2)
    store.publish(
        [
            store.stage(
                "scores", spark.range(0, size, 1, 1).selectExpr("id", "0 AS score")
            )
        ]
    )
    for score in range(1, 6):
        assert merge_scores(store, (0, score), (-score, score)) <= 2 + score
        assert len(store.published("scores").paths) <= 4
    expected = (
        dict.fromkeys(range(size), 0)
        | {0: 5}
        | {-score: score for score in range(1, 6)}
    )
    assert rows_of(store.read("scores")) == sorted(expected.items())


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    assert scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    unscoped_df = materialize(scores(spark, (1, 1)))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, lambda: materialize(scores(spark, (2, 2)))
        )
        file = Path.from_uri(scoped_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    assert rows_of(unscoped_df) == [(1, 1)]


def test_rolling_checkpoint_keeps_only_latest_result(spark):
    checkpoint, files = RollingCheckpoint(spark), []

    def double_scores(rows):
        doubled_df = materialize(rows.selectExpr("id", "2 * score AS score"))
        files.extend(map(Path.from_uri, rows.inputFiles() + doubled_df.inputFiles()))
        return doubled_df

    latest_df = checkpoint.store(scores, spark, (1, 1))
    for _ in range(2):
        latest_df = checkpoint.store(double_scores, latest_df)
    with pytest.raises(ZeroDivisionError):
        checkpoint.store(lambda: 1 / 0)
    assert rows_of(latest_df) == [(1, 4)]
    assert files and not any(file.exists() for file in files)
