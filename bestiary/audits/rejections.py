"""Report rows rejected by a build and the resulting dangling references."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bestiary.concurrency import map_concurrently
from bestiary.operators.joins import anti_join_groups
from bestiary.operators.relational import aggregate, union_all
from bestiary.plans.build import open_or_build_store
from bestiary.plans.catalogue import BuiltCatalogue
from bestiary.plans.model import Table
from bestiary.plans.tables import FILE_TABLES, TABLES
from bestiary.plans.validation import validate
from bestiary.sources.raw import RawSources
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Store


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report ``table_name``, ``line_no`` and ``reason`` for each source line a build rejects.

    There is one row per violated rule, so the result lists every fix needed for a strict build to
    pass. For a built catalogue, the stored reports are returned; raw sources are validated without
    running a build.
    """
    store = Store(spark, folder)
    sources = RawSources(spark, folder)
    snapshot = store.snapshot()

    def get_rejections(table: Table) -> DataFrame:
        if snapshot:
            rejected_df = store.rows_of(snapshot[table.rejected_name])
        else:
            validated_df = validate(table, sources.file(table.source_name), sources)
            rejected_df = materialize(
                validated_df.filter("reason IS NOT NULL").select("line_no", "reason")
            )
        return rejected_df.selectExpr(
            f"'{table.name}' AS table_name", "line_no", "reason"
        )

    tables = [
        table
        for table in FILE_TABLES
        if not snapshot or table.rejected_name in snapshot
    ]
    return union_all(map_concurrently(spark, get_rejections, tables)).selectExpr(
        "table_name", "line_no", "explode(split(reason, '; ')) AS reason"
    )


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report foreign key values in a built catalogue that are missing from the parent table.

    A lenient build keeps the children of a rejected parent, and joins silently drop them. For each
    ``table_name``, ``column_name`` and ``missing_id``, ``row_count`` is the number of orphan rows
    that fixing the parent would recover. A strict build has no orphans. Raw sources are first built
    into scratch space.
    """
    catalogue = BuiltCatalogue(open_or_build_store(spark, folder))
    return find_dangling_references({name: catalogue.read(name) for name in TABLES})


def find_dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``dangling_references`` report from DataFrames for the 17 catalogue tables."""
    orphan_dfs = []
    for parent in sorted(
        {c.references for t in TABLES.values() for c in t.foreign_keys}
    ):
        reference_dfs = [
            tables[table.name].selectExpr(
                f"'{table.name}' AS table_name",
                f"'{column.name}' AS column_name",
                f"{column.name} AS id",
            )
            for table in TABLES.values()
            for column in table.foreign_keys
            if column.references == parent
        ]
        counts_df = aggregate(
            union_all(reference_dfs), reference_dfs[0].columns, "count(*) AS row_count"
        )
        parent_ids_df = tables[parent].select("id")
        orphan_dfs.append(
            anti_join_groups(counts_df.filter("id IS NOT NULL"), "id", parent_ids_df)
        )
    return union_all(orphan_dfs).selectExpr(
        "table_name", "column_name", "id AS missing_id", "row_count"
    )
