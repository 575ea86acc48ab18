"""Properties of Spark query plans that affect performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bestiary.operators import sizes
from bestiary.operators.joins import drop_orphans, filter_known_ids, lookup
from bestiary.operators.keyed import keep_first_per_key
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.loads import load_learnsets, load_moves
from bestiary.plans.tables import LEARNSETS
from bestiary.plans.validation import validate
from bestiary.reports.forms import form_card, form_overview, top_forms_by_stat_total
from bestiary.reports.moves import form_moves_in_game, games_by_move, move_reach
from bestiary.reports.stats import top_forms_per_type
from bestiary.reports.types import type_matchups
from bestiary.sources.raw import RawSources
from tests.support.clean import form
from tests.support.compare import assert_matches_reference_sql
from tests.support.tables import create_df, rows_of


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def broadcast_keys(plan):
    return set(re.findall(r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)#", plan))


def test_skew_join_is_applied_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    range_df = session.range(60_000, numPartitions=6)
    skewed_df = range_df.selectExpr("IF(id % 3 = 0, 7, id) AS key", "hash(id) AS x")
    lookup_df = keep_first_per_key(
        session.range(2000).selectExpr("id % 1000 AS key", "id AS line_no"), ["key"]
    )
    totals_df = lookup(skewed_df, lookup_df, ["key"]).groupBy("key").sum("x", "line_no")
    assert len(totals_df.collect()) == 40_000
    assert "SortMergeJoin(skew=true)" in explain_plan(totals_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_prefilters_large_table_with_broadcast_semi_join(spark, how):
    small_df = create_df(spark, "id bigint", [(5,), (5,), (-1,), (None,)])
    lookup_df = spark.range(3_000_000).selectExpr("id", "id * 2 AS twice")
    joined_df = lookup(small_df, lookup_df, ["id"], how)
    assert "BroadcastHashJoin LeftSemi" in explain_plan(joined_df)
    assert rows_of(joined_df) == rows_of(
        small_df.join(lookup_df.filter("id < 9"), "id", how)
    )


def test_filters_small_input_against_large_parent_table(spark):
    child_df = create_df(spark, "id bigint", [(5,), (5,), (-1,), (None,)])
    parent_df = spark.range(3_000_000).selectExpr("id DIV 2")
    assert rows_of(filter_known_ids(child_df, "id", parent_df)) == [(5,), (5,)]
    assert rows_of(drop_orphans(child_df, {"id": parent_df})) == [(5,), (5,)]


def test_only_small_lookup_tables_are_broadcast_at_scale(crowded_spark, dirty):
    assert broadcast_keys(explain_plan(form_overview(crowded_spark, dirty))) == {
        *("color_id", "shape_id", "habitat_id", "growth_rate_id"),
        *("generation_id", "main_region_id", "slot1", "slot2"),
    }
    assert broadcast_keys(explain_plan(move_reach(crowded_spark, dirty))) == {
        "method_id"
    }


def test_move_reach_scans_learnsets_once(spark, dirty):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*method_id", explain_plan(move_reach(spark, dirty))
            )
        )
        == 1
    )


@pytest.mark.parametrize("job", [form_overview, type_matchups])
def test_oversized_lookup_table_falls_back_to_shuffle_join(
    crowded_spark, dirty, job, monkeypatch
):
    monkeypatch.setattr(sizes, "SHORT_LIST_BYTES", 0)
    result_df = job(crowded_spark, dirty)
    assert not re.search("Broadcast|Cartesian|Coalesce|Python", explain_plan(result_df))
    assert_matches_reference_sql(result_df, job, dirty)


def test_top_forms_prunes_unused_inputs_and_avoids_global_sort(spark, dirty):
    plan = explain_plan(top_forms_by_stat_total(spark, dirty))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("sprite_files|local_texts|effort|rangepartitioning", plan)


def test_form_card_pushes_down_filters_to_large_tables(spark, raw):
    scans = re.findall(
        r"/(\w+)\.parquet\]\nPushedFilters: (.*)", explain_plan(form_card(spark, raw()))
    )
    filtered_tables = {
        table for table, filters in scans if re.search(r"EqualTo\(\w*id,1\)", filters)
    }
    assert filtered_tables == {
        "forms",
        "species",
        "memberships",
        "form_stats",
        "local_texts",
    }


def test_learnsets_are_aggregated_before_joining_large_tables(crowded_spark, dirty):
    plan = explain_plan(games_by_move(open_catalogue(crowded_spark, dirty)))
    assert plan.index("partial_bit_or") < plan.index(") SortMergeJoin")
    assert not re.search("level|mastery|sent_at", plan)


def test_rejected_learnset_filter_is_applied_before_shuffle(spark, dirty):
    sources = RawSources(spark, dirty)
    rejected_df = validate(LEARNSETS, sources.file("learnsets"), sources).filter(
        "reason IS NOT NULL"
    )
    before_shuffle, _, after_shuffle = explain_plan(rejected_df).partition(
        "partial_min_by(level"
    )
    assert re.search(r"ondition ?:.*isnull\(version_group_id", before_shuffle)
    assert ") Filter" not in after_shuffle


def test_top_forms_per_type_uses_partial_window_group_limit(spark, dirty):
    assert "row_number(), 10, Partial" in explain_plan(top_forms_per_type(spark, dirty))


def test_large_highly_compressed_key_tables_are_not_broadcast_directly(spark, tmp_path):
    spark.range(5_000_000).selectExpr("id DIV 1000000 AS id").write.parquet(
        f"{tmp_path}/repeated"
    )
    spark.range(1_000_000).write.parquet(f"{tmp_path}/distinct")
    repeated_df, distinct_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("repeated", "distinct")
    )
    assert not sizes.fits_broadcast(distinct_df)
    df = spark.range(3_000_000)
    for matched_df in (
        filter_known_ids(df, "id", repeated_df),
        drop_orphans(df, {"id": repeated_df}),
    ):
        assert re.search(
            r"BroadcastExchange \(\d+\)\n\W+HashAggregate", explain_plan(matched_df)
        )
        assert matched_df.count() == 5


def test_form_moves_in_game_uses_partition_pruning(crowded_spark, raw, target):
    learnset_rows = [
        (1, game, move, method)
        for game in range(12)
        for move in (1, 2, 3)
        for method in (1, 2)
    ]
    learnset_rows += [
        (form_id, game, 1, 1) for form_id in range(2, 14) for game in range(12)
    ]
    source = raw(forms=list(map(form, range(14))), learnsets=learnset_rows)
    load_moves(crowded_spark, source, target)
    load_learnsets(crowded_spark, source, target)
    files = list(Path(target, "data/learnsets").rglob("*.parquet"))
    hot_key_files = [
        file
        for file in files
        if 1 in pq.ParquetFile(file).read()["form_id"].to_pylist()
    ]
    assert len({file.name.split("-")[1] for file in hot_key_files}) == 3

    other_partition_files = [
        file for file in files if file.parent.name != "version_group_id=5"
    ]
    assert len(files) - len(other_partition_files) <= 2
    for file in other_partition_files:
        file.write_bytes(b"made unreadable for the test")
    assert form_moves_in_game(crowded_spark, target, 1, 5).count() == 6
