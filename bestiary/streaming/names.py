"""Apply a feed of corrections to genus and move names."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.joins import filter_known_ids
from bestiary.operators.keyed import keep_last_per_key
from bestiary.operators.relational import union_all
from bestiary.plans.tables import MOVES, SPECIES
from bestiary.sources.raw import RawSources
from bestiary.sources.schemas import source_file_filter
from bestiary.storage.merge import merge_into
from bestiary.storage.store import Change, Store
from bestiary.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_stream

UPDATES = "name_updates"
CORRECTION_TARGETS = {
    "genus": (SPECIES, SPECIES.column("genus")),
    "move_name": (MOVES, MOVES.column("name")),
}


def stream_name_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``name_updates``: the latest English text per ``kind`` and ``id``, by line number.

    An empty genus is ignored, but an empty move name is applied. If ``target`` contains the species
    or moves table, the corrections are also applied there in the same commit.
    """
    store = Store(spark, target)

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        corrections_df = _latest_corrections(batch_df, RawSources(spark, source))
        update_exprs = {"new_text": "new.new_text", "line_no": "new.line_no"}
        is_later = "new.line_no > old.line_no"
        merge_change = merge_into(
            store, UPDATES, corrections_df, ["id", "kind"], update_exprs, when=is_later
        )
        changes = [merge_change]
        for kind, (table, column) in CORRECTION_TARGETS.items():
            if table.name in store.snapshot():
                latest_df = store.rows_of(merge_change).filter(f"kind = '{kind}'")
                text_update = {column.name: "new.new_text"}
                changes.append(
                    merge_into(
                        store, table.name, latest_df, ["id"], text_update, insert=False
                    )
                )
        return changes

    stream_df = RawSources(spark, source).stream("local_texts", trigger.files_per_batch)
    run_stream(
        "name_updates", stream_df.drop("flavor_text"), store, stage_batch, trigger
    )
    return store.read(UPDATES)


def _latest_corrections(texts_df: DataFrame, sources: RawSources) -> DataFrame:
    correction_dfs = []
    for kind, (table, column) in CORRECTION_TARGETS.items():
        patch = column.patch
        candidates_df = texts_df.filter(
            f"{source_file_filter(patch.file)} AND {patch.condition}"
        ).selectExpr(
            f"{patch.id_column} AS id", f"{column.name} AS new_text", "line_no"
        )
        matched_df = filter_known_ids(
            keep_last_per_key(candidates_df, ["id"]), "id", sources.id_lines(table.name)
        )
        correction_dfs.append(matched_df.selectExpr(f"'{kind}' AS kind", "*"))
    return union_all(correction_dfs)
