"""Orphan detection joins on distinct foreign key values, however many rows share them."""

from bestiary.audits.rejections import find_dangling_references
from bestiary.operators.joins import drop_orphans
from bestiary.plans.build import build_catalogue
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.tables import TABLES
from tests.support.plans import get_plan_outline, record_writes, find_shuffles


def test_ids_are_deduplicated_before_shuffle(spark, tmp_path, monkeypatch):
    spark.range(400_000).selectExpr("hash(id % 200000) AS id").write.parquet(
        f"{tmp_path}/rows"
    )
    spark.range(150_000).selectExpr("hash(id) AS id").write.parquet(f"{tmp_path}/ids")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2m")
    child_df, parent_df = (
        session.read.parquet(f"{tmp_path}/{name}") for name in ("rows", "ids")
    )
    written_dfs = record_writes(session, monkeypatch)
    assert drop_orphans(child_df, {"id": parent_df}).count() == 300_000
    [orphans_df] = written_dfs
    assert find_shuffles(orphans_df, "id") == [("hash", "HashAggregate")] * 2
    assert get_plan_outline(orphans_df).index("Join") < get_plan_outline(
        orphans_df
    ).index("HashAggregate")


def test_foreign_keys_are_aggregated_before_joining_parent_tables(spark, raw, target):
    build_catalogue(spark, raw(), target)
    catalogue = open_catalogue(spark, target)
    dangling_df = find_dangling_references(
        {name: catalogue.read(name) for name in TABLES}
    )
    assert get_plan_outline(dangling_df).index("Join") < get_plan_outline(
        dangling_df
    ).index("HashAggregate")
    assert dangling_df.isEmpty()
