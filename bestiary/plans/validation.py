"""Enforce primary key, foreign key, not-null and check constraints, which Parquet does not."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from bestiary.functions.scalars import is_malformed_integer
from bestiary.operators.joins import (
    flag_known_ids,
    join_list,
    prefilter_with_bloom,
    lookup,
)
from bestiary.operators.keyed import (
    flag_duplicates,
    missing_from,
    deduplicate_non_null_keys,
)
from bestiary.operators.relational import derive
from bestiary.operators.shares import range_partition
from bestiary.operators.sizes import fits_broadcast
from bestiary.plans.conversion import convert
from bestiary.plans.model import Table
from bestiary.sources.raw import RawSources
from bestiary.sources.schemas import SOURCE_FILES, is_lookup_file


class RejectedRowsError(RuntimeError):
    """Raised when a strict load finds invalid rows. ``rejected`` maps table names to those rows."""

    def __init__(self, rejected: Mapping[str, DataFrame]):
        self.rejected = dict(rejected)
        counts = {
            name: df.groupBy("reason").count().collect()
            for name, df in rejected.items()
        }
        lines = [
            f"  {name}: {count} x {reason}"
            for name, reasons in counts.items()
            for reason, count in sorted(reasons)
        ]
        super().__init__(
            "\n".join(["Nothing was published, because rows were rejected:", *lines])
        )


def validate(
    table: Table,
    df: DataFrame,
    sources: RawSources,
    stored: DataFrame | None = None,
    order: str = "line_no",
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Convert source rows and apply ``check_rules``, also rejecting rows with malformed numbers.

    Foreign keys are checked against the ids in the parent's source, so a rejection does not cascade
    to dependent rows. ``complete`` may fill in values before validation.
    """
    malformed_checks = {
        name: is_malformed_integer(name, column_type.meant)
        for name, column_type in SOURCE_FILES[table.source_name].columns.items()
        if column_type.is_number_text
    }
    flag_exprs = [
        f"{condition} AS _malformed_{name}"
        for name, condition in malformed_checks.items()
    ]
    converted = complete(convert(table, df, sources, carry=[order, *flag_exprs]))
    rules = {f"malformed {name}": f"_malformed_{name}" for name in malformed_checks}
    # The conversion has already dropped orphan rows for ``drop_unknown`` foreign keys.
    parent_ids = {
        column.name: sources.ids(column.references)
        for column in table.foreign_keys
        if not column.drop_unknown
    }
    return check_rules(table, converted, parent_ids, stored, order, rules)


def check_rules(
    table: Table,
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    stored: DataFrame | None,
    order: str,
    extra_rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Flag rows that violate a table's rules. ``parents`` maps foreign key columns to valid ids.

    The result has the table's columns, the ``order`` column and ``reason``, which lists every
    violation and is null for valid rows. Only the first row per key can be valid, and only if the
    key is not in ``stored``; duplicates are rejected or dropped per ``table.rejects_repeats``.

    Partitioned tables are returned range-partitioned by ``storage_order``, ready to be written.
    Deduplication reuses the range-partitioning shuffle.
    """
    rules = dict(extra_rules or {})
    # Omitting redundant null checks lets a filter for rejected keys run before the shuffle.
    nullable_columns = {field.name for field in df.schema if field.nullable}
    if table.rejects_repeats:
        df = repartition_by_key_range(
            table, _flag_duplicate_keys(table, df, stored, order)
        )
        rules["repeated key"] = "_taken"
    else:
        if stored is not None:
            df = missing_from(df, _prune_stored_rows(table, df, stored), table.key)
        df = deduplicate_non_null_keys(
            repartition_by_key_range(table, df), table.key, order
        )

    for column in table.columns:
        name = column.name
        if table.requires(column) and name in nullable_columns:
            rules[f"null {name}"] = f"{name} IS NULL"
        if column.check:
            rules[f"breaks {column.check.name}"] = column.check.broken_by(name)
        if name in parents:
            join_fn = join_list if is_lookup_file(column.references) else lookup
            df = flag_known_ids(df, name, parents[name], f"_known_{name}", join_fn)
            rules[f"unknown {name}"] = f"{name} IS NOT NULL AND NOT _known_{name}"

    if parents:
        # Restore the range partitioning, since the joins may have shuffled the rows.
        df = repartition_by_key_range(table, df)

    violation_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)" for reason, condition in rules.items()
    )
    has_violation = " OR ".join(f"({condition})" for condition in rules.values())
    reason_expr = (
        f"IF({has_violation}, concat_ws('; ', {violation_exprs}), NULL) AS reason"
    )
    return df.selectExpr(*table.column_names, order, reason_expr)


def repartition_by_key_range(table: Table, df: DataFrame) -> DataFrame:
    """Repartition a partitioned table's rows by key range; return other tables unchanged.

    This keeps the file count low, limits a lookup to one or two files, and still spreads a heavily
    skewed form over several tasks.
    """
    return range_partition(df, *table.storage_order) if table.partition else df


def _prune_stored_rows(table: Table, df: DataFrame, stored: DataFrame) -> DataFrame:
    """Prefilter a partitioned table's scan to avoid a full shuffle when joining it to new rows.

    For learnsets, this keeps the forms and games referenced by ``df``. Broadcastable inputs skip
    this step, because their own keys filter the scan.
    """
    if not table.partition or fits_broadcast(df.select(*table.key)):
        return stored
    return prefilter_with_bloom(stored, df, [*table.partition, table.key[0]])


def _flag_duplicate_keys(
    table: Table, df: DataFrame, stored: DataFrame | None, order: str
) -> DataFrame:
    df = flag_duplicates(df, table.key, "_taken", order)
    if stored is None:
        return df
    df = lookup(df, stored.selectExpr(*table.key, "true AS _stored"), table.key)
    return derive(df, _taken="_taken OR _stored IS NOT NULL")
