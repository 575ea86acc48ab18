"""Recover rows that a load rejected only for nulls in columns that have a default."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.concurrency import map_concurrently
from bestiary.functions.scalars import all_non_null
from bestiary.operators.keyed import keep_first_per_key, missing_from
from bestiary.operators.relational import stack, union_all
from bestiary.plans.inserts import StagedInsert, fill_missing_columns, stage_insert
from bestiary.plans.loads import get_or_load_table
from bestiary.plans.model import Table
from bestiary.plans.tables import FILE_TABLES
from bestiary.plans.validation import validate
from bestiary.sources.raw import RawSources
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Store

# Columns that have a default and can be null during a load, for each table that has any.
DEFAULTABLE_COLUMNS = {
    table: columns
    for table in FILE_TABLES
    if (
        columns := [
            c.name for c in table.columns if c.default != "NULL" and not c.clean
        ]
    )
}


def insert_select_with_defaults(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Retry inserting rows with nulls in defaultable columns, omitting those so defaults apply.

    Only the first source row per key is considered. Rows are converted and validated as in a load,
    and tables missing from ``target`` are loaded first. Existing rows are unchanged. Rows that
    violate another constraint go to ``<table>_still_rejected``.

    Returns one row per inserted row and defaultable column: ``table_name``, ``line_no``,
    ``column_name``, ``stored_value`` as a string, and a ``defaulted`` flag.
    """
    sources = RawSources(spark, source)
    store = Store(spark, target)

    def recover_rows(table: Table) -> tuple[StagedInsert, DataFrame]:
        columns = DEFAULTABLE_COLUMNS[table]
        existing = get_or_load_table(table, sources, store)
        deduplicated = keep_first_per_key(sources.file(table.source_name), table.key)
        incomplete = deduplicated.filter(f"NOT {all_non_null(columns)}")
        incomplete = materialize(missing_from(incomplete, existing, table.key))
        validated = validate(
            table, incomplete, sources, complete=lambda df: _omit_nulls(table, df)
        )
        insert = stage_insert(
            store, table, validated, report=f"{table.name}_still_rejected"
        )
        return insert, _stored_values(table, store.rows_of(insert.accepted), incomplete)

    inserts, values = zip(
        *map_concurrently(spark, recover_rows, DEFAULTABLE_COLUMNS), strict=True
    )
    accepted, rejected = zip(*inserts, strict=True)
    store.publish([*accepted, *store.replacing(*rejected)])
    return union_all(values)


def _omit_nulls(table: Table, df: DataFrame) -> DataFrame:
    """Split rows by which defaultable columns are null, then drop those columns so defaults apply."""
    df = materialize(df)
    name_exprs = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in DEFAULTABLE_COLUMNS[table]
    )
    null_pattern = f"concat_ws(' ', {name_exprs})"
    subsets = [
        df.filter(f"{null_pattern} = '{null_columns}'").drop(*null_columns.split())
        for (null_columns,) in df.selectExpr(null_pattern).distinct().collect()
    ]
    return union_all(
        [fill_missing_columns(table, subset) for subset in subsets or [df]]
    )


def _stored_values(
    table: Table, inserted: DataFrame, source_df: DataFrame
) -> DataFrame:
    columns = DEFAULTABLE_COLUMNS[table]
    source_values = source_df.selectExpr(
        "line_no", f"struct({', '.join(columns)}) AS given"
    )
    unpivot_exprs = (
        (f"'{name}'", f"string({name})", f"given.{name} IS NULL") for name in columns
    )
    return inserted.join(source_values, "line_no").selectExpr(
        f"'{table.name}' AS table_name",
        "line_no",
        stack(unpivot_exprs, "column_name", "stored_value", "defaulted"),
    )
