"""Convert source rows to a catalogue table's schema, before validation and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bestiary.operators.joins import drop_orphans, join_list
from bestiary.operators.keyed import keep_first_per_key
from bestiary.plans.model import Column, Table
from bestiary.sources.raw import RawSources
from bestiary.sources.schemas import SOURCE_FILES


def convert(
    table: Table,
    df: DataFrame,
    sources: RawSources,
    columns: Sequence[str] | None = None,
    carry: Sequence[str] = ("line_no",),
    keep_orphans: bool = False,
) -> DataFrame:
    """Apply the table's filters to the source rows and derive the requested ``columns``.

    ``carry`` lists source expressions to pass through. Patched columns are left null. With
    ``keep_orphans``, the caller must drop rows that have no match in ``get_required_parent_ids``.
    """
    selected_columns = [table.column(name) for name in columns or table.column_names]
    if table.where:
        df = df.filter(table.where)
    if not keep_orphans:
        df = drop_orphans(df, get_required_parent_ids(table, sources))

    df = df.selectExpr(
        *(_column_expr(table, column) for column in selected_columns), *carry
    )
    for column in selected_columns:
        if column.named_by:
            names = sources.names(column.named_by).toDF(column.source_name, column.name)
            how = "inner" if column.drop_unknown else "left"
            df = join_list(df, names, [column.source_name], how).drop(
                column.source_name
            )
    return df


def get_required_parent_ids(table: Table, sources: RawSources) -> dict[str, DataFrame]:
    """Return the valid parent ids for each foreign key whose unmatched rows are silently dropped."""
    return {
        column.name: sources.id_lines(column.references)
        for column in table.foreign_keys
        if column.drop_unknown
    }


def get_first_patch_values(column: Column, sources: RawSources) -> DataFrame:
    """Return ``id`` and the patched column's value from the first matching patch row per id."""
    patch = column.patch
    patch_df = sources.file(patch.file).filter(patch.condition)
    patch_df = patch_df.selectExpr(f"{patch.id_column} AS id", column.name, "line_no")
    return keep_first_per_key(patch_df, ["id"]).drop("line_no")


def with_patches(table: Table, df: DataFrame, sources: RawSources) -> DataFrame:
    """Populate the columns of newly converted rows that come from another source file."""
    for column in table.columns:
        if column.patch and column.name in df.columns:
            df = df.drop(column.name).join(
                get_first_patch_values(column, sources), "id", "left"
            )
    return df


def _column_expr(table: Table, column: Column) -> str:
    if column.patch:
        return f"CAST(NULL AS {column.type}) AS {column.name}"
    source_type = SOURCE_FILES[table.source_name].columns[column.source_name]
    expr = source_type.convert(column.source_name)
    if column.clean:
        expr = column.clean(expr)
    return f"{expr} AS {column.source_name if column.named_by else column.name}"
