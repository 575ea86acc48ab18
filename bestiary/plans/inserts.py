"""Stage validated rows, routing each to its target table or to that table's reject table."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from bestiary.operators.keyed import missing_from
from bestiary.operators.relational import derive
from bestiary.plans.model import Table
from bestiary.plans.sprites import attach_sprites
from bestiary.plans.tables import SPRITES
from bestiary.plans.validation import RejectedRowsError
from bestiary.sources.raw import RawSources
from bestiary.sources.schemas import SOURCE_FILES
from bestiary.storage.store import Change, Store


class StagedInsert(NamedTuple):
    """The result of one insert, written but not yet published."""

    accepted: Change
    rejected: Change


def stage_insert(
    store: Store,
    table: Table,
    validated: DataFrame,
    run: str | None = None,
    report: str | None = None,
) -> StagedInsert:
    """Stage the output of ``validate`` in one pass. Stored rows keep their ``line_no``.

    ``report`` overrides the name of the reject table.
    """
    report = report or table.rejected_name
    routed = derive(
        validated, destination=f"IF(reason IS NULL, '{table.name}', '{report}')"
    )
    schemas = {
        table.name: f"{table.schema}, line_no bigint",
        report: f"line_no bigint, reason string, {table.schema}",
    }
    return StagedInsert(
        *store.stage_split(sort_for_write(table, routed), schemas, run, table.partition)
    )


def sort_for_write(table: Table, routed: DataFrame) -> DataFrame:
    """Sort each partition by ``destination`` and storage order for data skipping on key lookups.

    Does not shuffle, so the input should already be partitioned by ``repartition_by_key_range``.
    """
    return routed.sortWithinPartitions("destination", *table.storage_order)


def fill_missing_columns(table: Table, df: DataFrame) -> DataFrame:
    """Cast to the table's column types, adding missing columns with defaults. Nulls stay null."""
    column_exprs = {
        c.name: f"CAST({c.name if c.name in df.columns else c.default} AS {c.type})"
        for c in table.columns
    }
    return derive(df, **column_exprs)


def stage_sprites(
    store: Store,
    sources: RawSources,
    existing: DataFrame | None = None,
    run: str | None = None,
) -> Change:
    """Stage a sprites row for each form not in ``existing``. These rows are never rejected."""
    form_ids = sources.ids("forms").toDF("form_id")
    if existing is not None:
        form_ids = missing_from(form_ids, existing, SPRITES.key)
    return store.stage(
        SPRITES.name, attach_sprites(form_ids, sources.table("sprite_files")), run
    )


def raise_on_rejected_rows(store: Store, inserts: Iterable[StagedInsert]) -> None:
    """Raise ``RejectedRowsError`` if any of the inserts rejected a row."""
    rejected = {
        insert.accepted.table: store.rows_of(insert.rejected)
        for insert in inserts
        if insert.rejected.paths
    }
    if rejected:
        raise RejectedRowsError(rejected)


def raw_tables_for(tables: Sequence[Table], patched: bool = False) -> list[str]:
    """Return the raw tables needed to load ``tables``, including patch sources if ``patched``."""
    files = {table.source_name for table in tables}
    for table in tables:
        files.update(column.named_by or column.references for column in table.columns)
        files.update(
            column.patch.file for column in table.columns if column.patch and patched
        )
    raw_tables = {SOURCE_FILES[file].table for file in files if file in SOURCE_FILES}
    return sorted(raw_tables | {"sprite_files"} if SPRITES in tables else raw_tables)
