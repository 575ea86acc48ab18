"""Run ad hoc SQL queries and validated inserts against a built catalogue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.relational import derive
from bestiary.plans.build import open_or_build_store
from bestiary.plans.catalogue import BuiltCatalogue, Catalogue
from bestiary.plans.inserts import (
    fill_missing_columns,
    raise_on_rejected_rows,
    stage_insert,
)
from bestiary.plans.overview import OVERVIEW_VIEW, build_overview
from bestiary.plans.tables import TABLES
from bestiary.plans.validation import check_rules
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Store

REGION_SUMMARY = """
SELECT o.generation, o.region, o.type1,
       count(*) AS form_count,
       count(o.front_default) AS pictured_forms,
       max(o.base_stat_total) AS best_total,
       coalesce(sum(l.entry_count), 0) AS learnset_entries
FROM form_overview o
LEFT JOIN (SELECT form_id, count(*) AS entry_count FROM learnsets GROUP BY form_id) l
       ON l.form_id = o.id
GROUP BY o.generation, o.region, o.type1
"""


def register_views(catalogue: Catalogue) -> None:
    """Register the 17 tables and the overview as temporary views for ``spark.sql``."""
    for name in TABLES:
        catalogue.read(name).createOrReplaceTempView(name)
    build_overview(catalogue).createOrReplaceTempView(OVERVIEW_VIEW)


def query_catalogue_by_sql(
    spark: SparkSession,
    folder: str,
    statement: str = REGION_SUMMARY,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL against the tables and the overview of a catalogue.

    ``parameters`` are bound to the statement's ``:name`` markers. The views stay registered for
    later statements. The default statement summarises the forms of each region by primary type.
    """
    register_views(BuiltCatalogue(open_or_build_store(spark, folder)))
    return spark.sql(statement, args=dict(parameters or {}))


def insert_into(
    spark: SparkSession,
    folder: str,
    table: str,
    statement: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run a ``SELECT`` on a built catalogue, insert into ``table`` and return the inserted rows.

    Values map by position to ``columns``, which may be in any order, or by name if none are listed.
    Omitted columns take their defaults; explicit nulls are preserved. Keys are handled as in a
    load, and foreign keys must exist in the stored parent table (or, for self-references, in the
    new rows). If any row is rejected, nothing is inserted.
    """
    store = Store(spark, folder)
    stored = store.read(table)
    catalogue = BuiltCatalogue(store)
    table_def = TABLES[table]
    register_views(catalogue)
    query_result = (
        spark.sql(statement).toDF(*columns) if columns else spark.sql(statement)
    )
    if unknown_columns := sorted(
        set(query_result.columns) - set(table_def.column_names)
    ):
        raise ValueError(f"{table} has no column {', '.join(unknown_columns)}")

    with_defaults = fill_missing_columns(table_def, query_result)
    new_rows = materialize(
        derive(with_defaults, row_no="monotonically_increasing_id()")
    )
    parent_ids = {
        fk.name: catalogue.ids(fk.references) for fk in table_def.foreign_keys
    }
    for fk in table_def.foreign_keys:
        if fk.references == table:
            parent_ids[fk.name] = (
                parent_ids[fk.name].union(new_rows.select("id")).distinct()
            )
    validated = check_rules(table_def, new_rows, parent_ids, stored, order="row_no")
    staged_insert = stage_insert(store, table_def, validated.drop("row_no"))
    raise_on_rejected_rows(store, [staged_insert])
    store.publish([staged_insert.accepted])
    return store.rows_of(staged_insert.accepted).select(*table_def.column_names)
