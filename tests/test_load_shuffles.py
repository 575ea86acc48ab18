"""Tests that loads shuffle learnsets once, with a partition count based on data size."""

from pathlib import Path

import pyarrow.parquet as pq

from bestiary.deliveries.upgrades import apply_deliveries
from bestiary.operators import shares
from bestiary.plans.build import build_catalogue
from bestiary.plans.loads import load_learnsets
from bestiary.plans.statements import query_catalogue_by_sql
from tests.support.compare import assert_matches_reference_sql
from tests.support.plans import record_writes, find_shuffles


def learnset_shuffles(written_dfs):
    return [
        find_shuffles(df, "learn_method")
        for df in written_dfs
        if "learn_method" in df.columns
    ]


def test_load_deduplicates_and_range_partitions_in_one_shuffle(
    spark, dirty, monkeypatch
):
    monkeypatch.setattr(shares, "SHARE_BYTES", 1000)
    written_dfs = record_writes(spark, monkeypatch)
    assert_matches_reference_sql(load_learnsets(spark, dirty), load_learnsets, dirty)
    [[(kind, child_node)]] = learnset_shuffles(written_dfs)
    assert kind == "range" and "Aggregate" not in child_node
    assert (
        written_dfs[-1].rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    )


def test_build_shuffles_learnsets_once_and_compresses_with_zstd(
    spark, raw, target, monkeypatch
):
    written_dfs = record_writes(spark, monkeypatch)
    build_catalogue(spark, raw(), target)
    assert list(map(len, learnset_shuffles(written_dfs))) == [1]
    footers = map(pq.read_metadata, Path(target, "data/learnsets").rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_deliveries_shuffle_loaded_and_delivered_learnsets_once_each(
    spark, dirty, monkeypatch
):
    written_dfs = record_writes(spark, monkeypatch)
    apply_deliveries(spark, dirty)
    loaded, delivered = (
        [kind for kind, _ in shuffles] for shuffles in learnset_shuffles(written_dfs)
    )
    assert loaded == ["range"]
    assert delivered.count("range") == 1


def test_sql_on_raw_sources_shuffles_learnsets_once(spark, raw, monkeypatch):
    written_dfs = record_writes(spark, monkeypatch)
    source = raw(learnsets=[(1, 25, 1, 1, 7), (1, 25, 1, 1, 9)])
    levels_df = query_catalogue_by_sql(spark, source, "SELECT level FROM learnsets")
    assert levels_df.collect() == [(7,)]
    assert list(map(len, learnset_shuffles(written_dfs))) == [1]
