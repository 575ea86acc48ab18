"""``MERGE INTO`` for stored tables, writing only inserted and updated rows."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from bestiary.operators.joins import prefilter_by_keys
from bestiary.operators.relational import aggregate
from bestiary.storage.folder import Folder
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Change, Store

MAX_RANGES = 32
# When a table has more data directories than this, a merge also compacts the newest ones.
MAX_FOLDERS = 16


def merge_into(
    store: Store,
    table: str,
    source_df: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, str] | None = None,
    when: str = "true",
    insert: bool = True,
) -> Change:
    """Stage an upsert of ``source_df`` (one row per key) into a table for the caller to publish.

    For matched rows that satisfy ``when``, each column in ``assignments`` is set to its expression.
    Both can reference the target row as ``old`` and the source row as ``new``. Unmatched source
    rows are inserted if ``insert`` is true; otherwise, the table must already exist.
    """
    target = store.snapshot().get(table)
    if insert and not (target and target.paths):
        return store.stage(table, source_df.sortWithinPartitions(*key))
    target, key = replace(target, key=tuple(key)), list(key)
    source_df = materialize(source_df)
    predicate = build_range_predicate(source_df, key[0])
    target_df = store.rows_of(
        target,
        lambda df: prefilter_by_keys(df.filter(predicate), source_df, key).select(
            *df.columns
        ),
    )
    changed_df = materialize(
        _changed_rows(target_df, source_df, key, assignments or {}, when, insert)
    )
    if changed_df.isEmpty():
        return replace(target, paths=())
    if compaction_paths := _select_paths_to_compact(store, target.paths):
        unchanged_df = store.rows_of(replace(target, paths=compaction_paths)).join(
            changed_df, key, "left_anti"
        )
        changed_df = changed_df.unionByName(unchanged_df).repartitionByRange(
            *target.partition, *key
        )
    return store.stage_amendment(target, changed_df).superseding(compaction_paths)


def build_range_predicate(df: DataFrame, column: str) -> str:
    """Build a SQL predicate matching a superset of the values of ``column`` in ``df``.

    Integer values are covered by a few ranges, so Parquet can skip files and pages outside them.
    """
    low, high = aggregate(df, [], f"min({column})", f"max({column})").first()
    if not isinstance(low, int):
        return "true"
    bucket = f"{column} DIV {(high - low) // MAX_RANGES + 1}"
    ranges = aggregate(
        df, [bucket], f"min({column}) AS low", f"max({column}) AS high"
    ).collect()
    return " OR ".join(f"{column} BETWEEN {r.low} AND {r.high}" for r in ranges)


def _changed_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: list[str],
    assignments: Mapping[str, str],
    when: str,
    insert: bool,
) -> DataFrame:
    """Return the rows that the merge inserts or updates."""
    old_df = target_df.selectExpr(*key, "struct(*) AS old")
    joined_df = source_df.selectExpr(*key, "struct(*) AS new").join(
        old_df.hint("merge"), key, "left" if insert else "inner"
    )
    is_changed = " OR ".join(
        f"NOT (({expr}) <=> old.{name})" for name, expr in assignments.items()
    )
    exprs = {name: assignments.get(name, f"old.{name}") for name in target_df.columns}
    if insert:
        exprs = {
            name: f"IF(old IS NULL, new.{name}, {expr})" for name, expr in exprs.items()
        }
    return joined_df.filter(
        f"old IS NULL OR (({when}) AND ({is_changed or 'false'}))"
    ).selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))


def _select_paths_to_compact(store: Store, paths: tuple[str, ...]) -> tuple[str, ...]:
    """Select the newest directories for compaction once there are more than ``MAX_FOLDERS``.

    The selection starts at the oldest directory that is no larger than all later ones combined.
    Each rewrite therefore at least doubles a directory, which keeps write amplification low.
    """
    if len(paths) <= MAX_FOLDERS:
        return ()
    sizes = [
        Folder(store.spark, store.folder.path(path)).total_bytes() for path in paths
    ]
    return next(
        (paths[i:] for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), ()
    )
