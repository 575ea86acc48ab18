"""Restore referential integrity in a catalogue built in lenient mode."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.audits.rejections import find_dangling_references
from bestiary.concurrency import map_concurrently
from bestiary.operators.hierarchy import walk_to_roots
from bestiary.operators.joins import lookup
from bestiary.operators.relational import derive, union_all
from bestiary.plans.build import get_build_stages, open_or_build_store
from bestiary.plans.catalogue import BuiltCatalogue
from bestiary.plans.inserts import sort_for_write
from bestiary.plans.model import Column, Table
from bestiary.plans.overview import OVERVIEW_VIEW, build_overview
from bestiary.plans.tables import TABLES
from bestiary.plans.validation import repartition_by_key_range
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Change, Store

_FAILURE_SCHEMA = "failed_reference string, depth int"


def quarantine_dangling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every row that depends on a rejected parent, directly or transitively.

    Removed rows are appended in full to ``<table>_quarantined`` with their ``failed_reference`` and
    ``depth``: 1 if the parent was never loaded, otherwise the parent's depth plus one. All tables
    are published in one release, after a referential integrity check. Raw sources are first built
    into scratch space.

    Return the ``table_name``, ``key_text`` and ``depth`` of the rows quarantined by this run.
    """
    store = open_or_build_store(spark, folder)
    snapshot = store.snapshot()
    retained = {}
    quarantined = {}

    def get_parent_depths(parent: str) -> DataFrame:
        """Return a table's loaded ids, with ``depth`` set for those already quarantined."""
        changes = (
            [retained[parent], quarantined[parent]]
            if parent in retained
            else [snapshot[parent]]
        )
        empty_df = store.rows_of(Change(parent, _FAILURE_SCHEMA))
        return union_all([*map(store.rows_of, changes), empty_df]).select("id", "depth")

    def split_table(table: Table) -> list[Change]:
        df = store.rows_of(snapshot[table.name])
        dangling_ids = {
            fk: _find_dangling_ids(df, fk, get_parent_depths(fk.references))
            for fk in table.foreign_keys
        }
        return _stage_quarantine(
            store,
            table,
            snapshot[table.name],
            {k: v for k, v in dangling_ids.items() if v.head()},
        )

    for stage in get_build_stages():
        for table, result in zip(
            stage, map_concurrently(spark, split_table, stage), strict=True
        ):
            retained[table.name], quarantined[table.name] = result
    if violation := find_dangling_references(
        {name: store.rows_of(retained[name]) for name in TABLES}
    ).head():
        raise RuntimeError(
            f"Nothing was published, because a reference still fails: {violation}"
        )
    store.publish(
        [
            *(retained[n].superseding(snapshot[n].paths) for n in TABLES),
            *quarantined.values(),
        ]
    )
    build_overview(BuiltCatalogue(store)).createOrReplaceTempView(OVERVIEW_VIEW)
    return union_all(
        [
            store.rows_of(quarantined[name]).selectExpr(
                f"'{name}' AS table_name",
                f"concat_ws('|', {', '.join(table.key)}) AS key_text",
                "depth",
            )
            for name, table in TABLES.items()
        ]
    )


def _find_dangling_ids(
    df: DataFrame, fk: Column, parent_depths: DataFrame
) -> DataFrame:
    """Return the small set of dangling foreign key values, each with its rows' quarantine depth."""
    referenced_ids = df.selectExpr(f"{fk.name} AS id").dropna().distinct()
    joined = referenced_ids.join(
        derive(parent_depths, is_kept="depth IS NULL"), "id", "left"
    )
    failure_expr = (
        f"struct(coalesce(depth, 0) + 1 AS depth, '{fk.name}' AS failed_reference)"
    )
    dangling = joined.filter("is_kept IS NOT TRUE")
    return materialize(
        dangling.selectExpr(f"id AS {fk.name}", f"{failure_expr} AS _{fk.name}")
    )


def _stage_quarantine(
    store: Store, table: Table, current: Change, dangling_ids: dict[Column, DataFrame]
) -> list[Change]:
    """Stage a table's retained and quarantined rows. Skip the rewrite if no ids are dangling."""
    quarantine = Change(
        f"{table.name}_quarantined", f"{current.schema}, {_FAILURE_SCHEMA}"
    )
    if not dangling_ids:
        return [current, quarantine]
    df = stored = store.rows_of(current)
    for fk, ids in dangling_ids.items():
        df = lookup(df, ids, [fk.name])
    nearest_failure_expr = f"array_min(array({', '.join(f'_{fk.name}' for fk in dangling_ids)})) AS _failure"
    flagged = df.selectExpr(*stored.columns, nearest_failure_expr).select(
        *stored.columns, "_failure.*"
    )
    for fk in table.foreign_keys:
        if fk.references == table.name:
            flagged = _propagate_to_descendants(materialize(flagged), fk.name)
    flagged = repartition_by_key_range(table, flagged)
    routed = derive(
        flagged, destination=f"IF(depth IS NULL, '{table.name}', '{quarantine.table}')"
    )
    schemas = {table.name: current.schema, quarantine.table: quarantine.schema}
    return store.stage_split(
        sort_for_write(table, routed), schemas, partition=table.partition
    )


def _propagate_to_descendants(df: DataFrame, parent_col: str) -> DataFrame:
    """Propagate reference failures in a self-referencing table to descendants at any depth."""
    edges = df.selectExpr(
        "id AS node", f"IF(depth IS NULL, {parent_col}, NULL) AS parent"
    )
    failed_roots = df.filter("depth IS NOT NULL").selectExpr(
        "id AS root", "depth AS root_depth"
    )
    descendants = lookup(
        walk_to_roots(edges).filter("depth > 0"), failed_roots, ["root"], "inner"
    )
    inherited_depths = descendants.selectExpr(
        "node AS id", "int(root_depth + depth) AS _depth"
    )
    return derive(
        df.join(inherited_depths, "id", "left"),
        failed_reference=f"IF(_depth IS NULL, failed_reference, '{parent_col}')",
        depth="coalesce(depth, _depth)",
    ).drop("_depth")
