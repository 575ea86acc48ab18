"""Profile large tables with fixed-size sketches to avoid shuffling individual rows."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.scalars import STATS, all_non_null
from bestiary.operators.relational import aggregate, derive, stack
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.overview import get_primary_types, stat_sheets
from bestiary.sources.raw import RawSources

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error within a group is at most 1 / PERCENTILE_ACCURACY (0.1%).
PERCENTILE_ACCURACY = 1000
PERCENTILES = (10, 50, 90, 99)


def approx_learnset_cardinalities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct forms, moves and form-move pairs per game in the raw learnsets.

    Row counts are exact. The row with a null game is the grand total, computed by merging the
    per-game sketches to avoid a second scan.
    """
    key_exprs = {
        "form": "form_id",
        "move": "move_id",
        "pair": "xxhash64(form_id, move_id)",
    }
    learnsets_df = RawSources(spark, source).table("learnsets")
    sketches_df = aggregate(
        learnsets_df.filter(all_non_null(["form_id", "move_id", "version_group_id"])),
        ["version_group_id"],
        "count(*) AS row_count",
        *(
            f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {name}s"
            for name, expr in key_exprs.items()
        ),
    )
    return aggregate(
        derive(sketches_df, version_group_id="explode(array(version_group_id, NULL))"),
        ["version_group_id"],
        "sum(row_count) AS row_count",
        *(
            f"hll_sketch_estimate(hll_union_agg({name}s)) AS {name}_estimate"
            for name in key_exprs
        ),
    )


def approx_stat_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ``p10`` to ``p99`` per primary type and stat, with an exact ``value_count``."""
    catalogue = open_catalogue(spark, folder)
    forms_df = get_primary_types(catalogue).join(
        catalogue.ids("forms").toDF("form_id"), "form_id"
    )
    stats_df = forms_df.join(stat_sheets(catalogue), "form_id")
    unpivoted_df = stats_df.selectExpr(
        "type_id", stack(STATS.items(), "stat_id", "base_stat")
    )
    quantiles = ", ".join(str(percent / 100) for percent in PERCENTILES)
    summary_df = aggregate(
        unpivoted_df.filter("base_stat IS NOT NULL"),
        ["type_id", "stat_id"],
        "count(*) AS value_count",
        f"percentile_approx(base_stat, array({quantiles}), {PERCENTILE_ACCURACY}) AS found",
    )
    percentile_exprs = (
        f"found[{i}] AS p{percent}" for i, percent in enumerate(PERCENTILES)
    )
    return summary_df.selectExpr("type_id", "stat_id", "value_count", *percentile_exprs)


def approx_heavy_keys(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find forms and moves that account for at least ``share`` of raw learnset rows in one scan.

    ``row_estimate`` comes from a frequent-items sketch with an error below a tenth of the
    threshold. There are no false negatives, but keys just below the threshold may be included.
    """
    top_k = ceil(2 / share)
    max_tracked = ceil(50 / share)
    sketches = (
        f"'{c}', approx_top_k({c}, {top_k}, {max_tracked})"
        for c in ("form_id", "move_id")
    )
    summary_df = (
        RawSources(spark, source)
        .table("learnsets")
        .selectExpr("count(*) AS total_rows", f"map({', '.join(sketches)}) AS tops")
    )
    per_column_df = summary_df.selectExpr(
        "explode(tops) AS (column_name, top)", "total_rows"
    )
    keys_df = per_column_df.selectExpr(
        "column_name", "inline(top) AS (key_value, row_estimate)", "total_rows"
    )
    return keys_df.filter(
        f"key_value IS NOT NULL AND row_estimate >= total_rows * {share} * 0.9"
    )
