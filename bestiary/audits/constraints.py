"""Audit all raw source rows, including duplicates, against the constraints in ``plans.tables``."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.scalars import all_non_null, is_malformed_integer
from bestiary.operators.joins import join_list
from bestiary.operators.relational import aggregate, literal_rows, stack, union_all
from bestiary.plans.model import Column, Table
from bestiary.plans.tables import FILE_TABLES
from bestiary.sources.raw import RawSources
from bestiary.sources.schemas import RAW_TABLES, SOURCE_FILES, source_file_filter


class _SourceField(NamedTuple):
    """A column of a source file, and the catalogue column that it feeds."""

    file: str
    column: Column

    @property
    def name(self) -> str:
        return self.column.source_name

    @property
    def label(self) -> str:
        return f"'{self.file}' AS source_name, '{self.name}' AS column_name"

    @property
    def value(self) -> str:
        """SQL expression for the typed value in the raw table; null for rows from other files."""
        typed_expr = SOURCE_FILES[self.file].columns[self.name].convert(self.name)
        return f"IF({source_file_filter(self.file)}, {typed_expr}, NULL)"


def audit_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate primary keys with their ``row_count`` and ``first_line_no``.

    ``first_line_no`` identifies the row that takes precedence in deduplication. ``key_text`` holds
    the key values separated by ``|``. Lookup tables and localised texts are not audited.
    """
    sources = RawSources(spark, source)
    duplicate_dfs = []
    for table in FILE_TABLES:
        if SOURCE_FILES[table.source_name].table in ("lookups", "local_texts"):
            continue
        key = [table.column(name).source_name for name in table.key]
        non_null_df = sources.file(table.source_name).filter(all_non_null(key))
        counts_df = aggregate(
            non_null_df, key, "count(*) AS row_count", "min(line_no) AS first_line_no"
        )
        duplicate_dfs.append(
            counts_df.filter("row_count > 1").selectExpr(
                f"'{table.source_name}' AS source_name",
                f"concat_ws('|', {', '.join(key)}) AS key_text",
                "row_count",
                "first_line_no",
            )
        )
    return union_all(duplicate_dfs)


def audit_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report referential integrity counts for each foreign key.

    ``checked_rows`` counts non-null references, ``orphan_rows`` those without a parent, and
    ``orphan_values`` the distinct missing ids.

    Each raw table is scanned once for all its foreign keys. Rows are pre-aggregated by value
    before the join to the parent ids, so hot keys do not skew the join.
    """
    sources = RawSources(spark, source)
    by_table = dict(
        _group_fields_by_raw_table(lambda _, column: column.references is not None)
    )
    fields = [field for table_fields in by_table.values() for field in table_fields]
    foreign_keys_df = literal_rows(
        spark,
        [
            {
                "link": i,
                "source_name": f.file,
                "column_name": f.name,
                "parent": f.column.references,
            }
            for i, f in enumerate(fields)
        ],
    )

    def unpivot_keys(table: str) -> DataFrame:
        pairs = [(fields.index(field), field.value) for field in by_table[table]]
        return (
            sources.table(table)
            .selectExpr(stack(pairs, "link", "id"))
            .filter("id IS NOT NULL")
        )

    counts_df = aggregate(
        union_all([*map(unpivot_keys, by_table)]), ["link", "id"], "count(*) AS uses"
    )
    parent_id_dfs = [
        sources.id_lines(parent).selectExpr(
            f"'{parent}' AS parent", "id", "true AS known"
        )
        for parent in sorted({field.column.references for field in fields})
    ]
    references_df = join_list(counts_df, foreign_keys_df, ["link"])
    totals_df = aggregate(
        references_df.join(
            union_all(parent_id_dfs).distinct(), ["parent", "id"], "left"
        ),
        ["link"],
        "sum(uses) AS checked_rows",
        "sum(IF(known, 0, uses)) AS orphan_rows",
        "count_if(known IS NULL) AS orphan_values",
    )
    return (
        foreign_keys_df.join(totals_df, "link", "left").drop("link", "parent").fillna(0)
    )


def audit_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Report ``row_count`` and ``null_rows`` per required column, scanning each raw table once."""

    def build_metrics_expr(field: _SourceField) -> str:
        file_filter = source_file_filter(field.file)
        null_count = f"count_if({file_filter} AND {field.name} IS NULL)"
        return f"struct({field.label}, count_if({file_filter}) AS row_count, {null_count} AS null_rows)"

    sources = RawSources(spark, source)
    metric_dfs = [
        sources.table(table).selectExpr(
            f"array({', '.join(map(build_metrics_expr, fields))}) AS figures"
        )
        for table, fields in _group_fields_by_raw_table(_requires_source_value)
    ]
    return union_all(metric_dfs).selectExpr("inline_outer(figures)")


def audit_check_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report rows that violate a check constraint, with the invalid value.

    Stat ids must be between 1 and 6, and type slots must be 1 or 2.
    """
    sources = RawSources(spark, source)
    violation_dfs = [
        sources.file(table.source_name)
        .filter(column.check.broken_by(column.name))
        .selectExpr(
            f"'{column.check.name}' AS rule_name",
            "line_no",
            "form_id",
            f"{column.name} AS bad_value",
        )
        for table in FILE_TABLES
        for column in table.columns
        if column.check
    ]
    return union_all(violation_dfs)


def audit_number_casts(spark: SparkSession, source: str) -> DataFrame:
    """Report malformed integer strings with their source, line and column."""
    sources = RawSources(spark, source)
    violation_dfs = []
    for name, file in SOURCE_FILES.items():
        pairs = [
            (
                f"'{column}'",
                f"IF({is_malformed_integer(column, dtype.meant)}, {column}, NULL)",
            )
            for column, dtype in file.columns.items()
            if dtype.is_number_text
        ]
        if pairs:
            unpivot_expr = stack(pairs, "column_name", "raw_value")
            violation_dfs.append(
                sources.file(name).selectExpr(
                    f"'{name}' AS source_name", "line_no", unpivot_expr
                )
            )
    return union_all(violation_dfs).filter("raw_value IS NOT NULL")


def _requires_source_value(table: Table, column: Column) -> bool:
    """Return whether a column must be non-null in the source.

    A required column may be null in the source if the load replaces nulls during cleaning.
    """
    return table.requires(column) and column.clean is None


def _group_fields_by_raw_table(
    predicate: Callable[[Table, Column], bool],
) -> Iterator[tuple[str, list[_SourceField]]]:
    for raw_table in RAW_TABLES:
        fields = [
            _SourceField(table.source_name, column)
            for table in FILE_TABLES
            for column in table.columns
            if SOURCE_FILES[table.source_name].table == raw_table
            and predicate(table, column)
        ]
        if fields:
            yield raw_table, fields
