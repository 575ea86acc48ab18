"""Test that streaming results are independent of row order, batching and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bestiary.jobs import JOBS
from bestiary.plans.build import build_catalogue
from bestiary.plans.loads import load_learnsets, load_moves, load_species
from bestiary.storage.store import Store
from bestiary.streaming.deliveries import stream_csv_deliveries
from bestiary.streaming.forms import stream_sprite_attach
from bestiary.streaming.learnsets import stream_learnset_ingest
from bestiary.streaming.names import stream_name_updates
from bestiary.streaming.runner import TriggerConfig
from tests.support.clean import form
from tests.support.compare import query_rows, assert_matches_reference_sql
from tests.support.tables import timestamp_at_minute, raw_tables, rows_of

FEEDS = {
    "stream_learnset_ingest": "learnsets",
    "stream_learnset_feed_monitor": "learnsets",
    "stream_csv_deliveries": "csv_files",
    "stream_sprite_attach": "sprite_files",
    "stream_stat_pivot": "form_stats",
    "stream_name_updates": "local_texts",
}
FILE_BY_FILE = TriggerConfig(files_per_batch=1)


class LandingZone:
    """A copy of the source tables in which one table starts empty and is loaded incrementally."""

    def __init__(self, source: str, table: str, folder: Path):
        shutil.copytree(
            source, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.source = str(folder)
        self._table = table
        self._feed = folder / f"{table}.parquet"
        self._feed.mkdir()

    def land(self, part) -> None:
        pq.write_table(part, self._feed / f"{len(list(self._feed.iterdir()))}.parquet")

    def land_rows(self, **rows_by_source) -> None:
        self.land(raw_tables(rows_by_source)[self._table])


def shuffled_parts(source, table, num_parts):
    arrow_table = pq.read_table(Path(source, f"{table}.parquet"))
    indices = random.Random(5).sample(range(arrow_table.num_rows), arrow_table.num_rows)
    return [arrow_table.take(indices[start::num_parts]) for start in range(num_parts)]


@pytest.mark.parametrize("name", FEEDS)
def test_exactly_once_across_batches_and_crashes(
    name, spark, dirty, tmp_path, target, monkeypatch
):
    job = JOBS[name]
    landing = LandingZone(dirty, FEEDS[name], tmp_path / "landing")
    first, second, third = shuffled_parts(dirty, FEEDS[name], 3)
    publish = Store.publish

    def crash_before_publishing(*_, **__):
        raise ConnectionError

    def crash_after_publishing(*args, **kwargs):
        publish(*args, **kwargs)
        raise ConnectionError

    landing.land(first)
    for crash in (crash_before_publishing, crash_after_publishing):
        with monkeypatch.context() as patch:
            patch.setattr(Store, "publish", crash)
            with pytest.raises(StreamingQueryException, match="ConnectionError"):
                job(spark, landing.source, target, FILE_BY_FILE)
    landing.land(second)
    landing.land(third)
    assert_matches_reference_sql(
        job(spark, landing.source, target, FILE_BY_FILE), job, dirty
    )
    assert Store(spark, target).release() == 3

    assert_matches_reference_sql(job(spark, landing.source, target), job, dirty)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/scope-*"))


def test_only_accepted_files_are_staged(spark, dirty, target):
    stream_csv_deliveries(spark, dirty, target)
    projections = {
        "form_stats": "longs[1], ints[2], ints[3], ints[4]",
        "form_types": "longs[1], longs[2], ints[3]",
        "learnsets": "longs[1], ints[2], longs[3], longs[4], ints[5], fields[6], fields[7]",
    }
    for name, projection in projections.items():
        accepted_sql = f"FROM accepted_records WHERE file_name = '{name}' ORDER BY 1, 2"
        expected = query_rows(
            dirty, f"SELECT file_no, record_no, {projection} {accepted_sql}"
        )
        assert expected
        assert rows_of(Store(spark, target).read(f"staged_{name}")) == expected


def test_row_with_lower_line_no_replaces_loaded_entry(spark, raw, tmp_path, target):
    def make_row(line_no, level, game=25):
        key = {"form_id": 1, "version_group_id": game, "move_id": 1, "method_id": 1}
        return key | {"line_no": line_no, "level": level}

    source = raw(learnsets=[make_row(50, level=5)])
    load_learnsets(spark, source, target)
    landing = LandingZone(source, "learnsets", tmp_path / "landing")
    landing.land_rows(learnsets=[make_row(7, level=9), make_row(8, level=1, game=None)])
    landing.land_rows(
        learnsets=[make_row(20, level=3), make_row(8, level=1, game=None)]
    )
    learnsets_df = stream_learnset_ingest(spark, landing.source, target, FILE_BY_FILE)
    assert rows_of(learnsets_df) == [(1, 25, 1, "by-level", 9, 7)]
    rejected_df = Store(spark, target).read("learnsets_rejected")
    assert rows_of(rejected_df, "line_no", "reason") == [(8, "null version_group_id")]


def test_name_updates_are_applied_to_stored_species_and_moves(
    spark, raw, tmp_path, target
):
    source, store = raw(), Store(spark, target)
    load_species(spark, source, target)
    load_moves(spark, source, target)
    landing = LandingZone(source, "local_texts", tmp_path / "landing")
    english_key = {"species_id": 1, "move_id": 2, "language_id": 9}
    landing.land_rows(
        species_names=[english_key | {"line_no": 9, "genus": "Newer"}],
        move_names=[english_key | {"line_no": 3, "name": "Old"}],
    )
    landing.land_rows(
        species_names=[english_key | {"line_no": 8, "genus": "Older"}],
        move_names=[english_key | {"line_no": 4, "name": ""}],
    )
    stream_name_updates(spark, landing.source, target, FILE_BY_FILE)
    assert rows_of(store.read("species"), "id", "genus") == [
        (1, "Newer"),
        (2, None),
        (3, None),
    ]
    assert rows_of(store.read("moves"), "power", "name") == [
        (None, None),
        (40, None),
        (100, ""),
    ]


def test_form_rows_exist_before_any_sprite_arrives(spark, raw, tmp_path, target):
    landing = LandingZone(raw(), "sprite_files", tmp_path / "landing")

    def stream_back_sprites():
        sprites_df = stream_sprite_attach(spark, landing.source, target)
        return dict(rows_of(sprites_df, "form_id", "back_default"))

    assert stream_back_sprites() == {1: None, 2: None, 3: None, 10: None}
    landing.land_rows(sprite_files=[("back/1.png", timestamp_at_minute(0), b"back")])
    assert stream_back_sprites() == {1: b"back", 2: None, 3: None, 10: None}


def test_upsert_across_partitions_writes_only_batch_rows(spark, raw, tmp_path, target):
    keys = [
        (form_id, game, move, 1)
        for form_id in range(100)
        for game in range(20)
        for move in (1, 2)
    ]
    source = raw(forms=list(map(form, range(100))), learnsets=keys)
    load_learnsets(spark, source, target)
    existing_files = set(Path(target, "data/learnsets").rglob("*.parquet"))
    assert len(existing_files) >= 20

    landing = LandingZone(source, "learnsets", tmp_path / "landing")
    batch_rows = [
        {
            "line_no": -n,
            "form_id": n // 2,
            "version_group_id": n % 20,
            "move_id": 2 + n % 2,
        }
        for n in range(200)
    ]
    landing.land_rows(
        learnsets=[row | {"method_id": 1, "level": 77} for row in batch_rows]
    )
    learnsets_df = stream_learnset_ingest(spark, landing.source, target)
    assert rows_of(learnsets_df, "count(*)", "count_if(level = 77)") == [
        (len(keys) + 100, 200)
    ]
    new_files = set(Path(target, "data/learnsets").rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 200


def test_stream_reprocesses_input_after_rebuild(spark, raw, target):
    source = raw(species_names=[(1, 9, "n", "First"), (1, 9, "n", "Last")])
    store = Store(spark, target)
    for _ in range(2):
        build_catalogue(spark, source, target)
        assert store.find("name_updates") is None
        assert rows_of(store.read("species"), "max(genus)") == [("First",)]
        updates_df = stream_name_updates(spark, source, target).filter("kind = 'genus'")
        assert rows_of(updates_df, "new_text") == [("Last",)]
        assert rows_of(store.read("species"), "max(genus)") == [("Last",)]
