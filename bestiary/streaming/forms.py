"""Maintain one row per form by upserting sprites and stats as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.pictures import SPRITE_VARIANTS
from bestiary.functions.scalars import STATS, all_non_null, is_one_of, sum_non_null
from bestiary.operators.joins import filter_known_ids
from bestiary.operators.relational import aggregate, derive
from bestiary.plans.sprites import attach_sprites, match_sprite_files
from bestiary.plans.tables import SPRITES
from bestiary.sources.raw import RawSources
from bestiary.storage.merge import merge_into
from bestiary.storage.store import Change, Store
from bestiary.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_stream

STAT_SHEETS = "stat_sheets"


def stream_sprite_attach(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert incoming sprite files into ``sprites`` without overwriting other variants.

    Returns every form with its three sprite columns, a ``complete`` flag, and the arrival time of
    its latest sprite.
    """
    store = Store(spark, target)
    sprite_columns = [variant.column for variant in SPRITE_VARIANTS]
    update_exprs = {
        column: f"coalesce(new.{column}, old.{column})" for column in sprite_columns
    }
    update_exprs["last_landed_at"] = "greatest(old.last_landed_at, new.last_landed_at)"

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        forms_df = RawSources(spark, source).id_lines("forms").toDF("form_id")
        # The first batch inserts a row for every form; later ones only touch forms with new files.
        if store.last_batch("sprite_attach") >= 0:
            forms_df = filter_known_ids(
                match_sprite_files(batch_df).select("form_id"), "form_id", forms_df
            )
        sprites_df = attach_sprites(forms_df.distinct(), batch_df)
        return [merge_into(store, SPRITES.name, sprites_df, SPRITES.key, update_exprs)]

    stream_df = RawSources(spark, source).stream(
        "sprite_files", trigger.files_per_batch
    )
    run_stream("sprite_attach", stream_df, store, stage_batch, trigger)
    return store.read(SPRITES.name).selectExpr(
        "form_id",
        *sprite_columns,
        f"{all_non_null(sprite_columns)} AS complete",
        "last_landed_at",
    )


def stream_stat_pivot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``stat_sheets``: each form's six base stats, their total and its effort total.

    Each row also stores the source line number of every stat, so the lowest line number takes
    precedence even if it arrives last.
    """
    store = Store(spark, target)
    # Values stored for each stat, as a mapping from pivot column suffix to source column.
    columns_by_suffix = {"": "base_stat", "_effort": "effort", "_line": "line_no"}

    def build_total_exprs(column_exprs: dict[str, str]) -> dict[str, str]:
        return {
            "base_stat_total": sum_non_null(
                column_exprs[stat] for stat in STATS.values()
            ),
            "effort_total": sum_non_null(
                column_exprs[f"{stat}_effort"] for stat in STATS.values()
            ),
        }

    pivot_exprs, merge_exprs = [], {}
    for stat_id, stat in STATS.items():
        line_expr = f"IF(stat_id = {stat_id}, line_no, NULL)"
        is_earlier = f"old.{stat}_line IS NULL OR new.{stat}_line < old.{stat}_line"
        for suffix, source_column in columns_by_suffix.items():
            pivot_column = stat + suffix
            pivot_exprs.append(
                f"min_by({source_column}, {line_expr}) AS {pivot_column}"
            )
            merge_exprs[pivot_column] = (
                f"IF({is_earlier}, new.{pivot_column}, old.{pivot_column})"
            )

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        stats_df = aggregate(batch_df, ["form_id"], *pivot_exprs)
        stats_df = filter_known_ids(
            stats_df, "form_id", RawSources(spark, source).id_lines("forms")
        )
        stats_df = derive(
            stats_df, **build_total_exprs({column: column for column in merge_exprs})
        )
        update_exprs = merge_exprs | build_total_exprs(merge_exprs)
        return [merge_into(store, STAT_SHEETS, stats_df, ["form_id"], update_exprs)]

    stream_df = RawSources(spark, source).stream("form_stats", trigger.files_per_batch)
    run_stream(
        "stat_pivot",
        stream_df.filter(is_one_of("stat_id", STATS)),
        store,
        stage_batch,
        trigger,
    )
    return store.read(STAT_SHEETS).selectExpr(
        "form_id", *STATS.values(), "base_stat_total", "effort_total"
    )
