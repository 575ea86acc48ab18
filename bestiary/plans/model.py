"""Dataclasses for declaring catalogue tables, columns and constraints."""

from collections.abc import Callable
from dataclasses import dataclass

from bestiary.functions.scalars import is_one_of


@dataclass(frozen=True)
class CheckConstraint:
    """A named constraint listing a column's allowed values. Nulls always pass."""

    name: str
    allowed: tuple[int, ...]

    def broken_by(self, expr: str) -> str:
        """Return a SQL predicate that is true when ``expr`` violates the constraint."""
        return f"NOT {is_one_of(expr, self.allowed)}"


@dataclass(frozen=True)
class Patch:
    """The source of a column that is populated after its table is loaded.

    Rows of ``file`` that match ``condition`` supply the value, joined on ``id_column`` = ``id``.
    """

    file: str
    id_column: str
    condition: str


@dataclass(frozen=True)
class Column:
    """A catalogue column definition, including its derivation and constraints.

    Attributes:
        source: the source column name, if different.
        clean: a transformation applied to the source value after type conversion.
        named_by: the lookup source file used to resolve the value from an id to a name.
        patch: set if the column is not in the table's own source file.
        required: reject rows where the value is null. Key columns are always required.
        references: the parent table whose source must contain the value as an id.
        drop_unknown: silently drop rows with an unknown or null id instead of rejecting them.
        default: the SQL expression used when an insert omits the column. It never replaces null.
    """

    name: str
    type: str
    source: str | None = None
    clean: Callable[[str], str] | None = None
    named_by: str | None = None
    patch: Patch | None = None
    required: bool = False
    references: str | None = None
    drop_unknown: bool = False
    check: CheckConstraint | None = None
    default: str = "NULL"

    @property
    def source_name(self) -> str:
        """The name of the column in the source file."""
        return self.source or self.name


@dataclass(frozen=True)
class Table:
    """A catalogue table definition.

    Attributes:
        source: the source file name, if different.
        where: a filter predicate. Source rows that do not match are silently dropped.
        rejects_repeats: reject rows after the first per key instead of silently dropping them.
        partition: the columns by which the stored table is partitioned into folders.
    """

    name: str
    key: tuple[str, ...]
    columns: tuple[Column, ...]
    source: str | None = None
    where: str | None = None
    rejects_repeats: bool = False
    partition: tuple[str, ...] = ()

    @property
    def source_name(self) -> str:
        """The name of the source file."""
        return self.source or self.name

    @property
    def rejected_name(self) -> str:
        """The name of the table that stores this table's rejected rows."""
        return f"{self.name}_rejected"

    @property
    def column_names(self) -> list[str]:
        """The column names, in schema order."""
        return [column.name for column in self.columns]

    @property
    def storage_order(self) -> list[str]:
        """The sort order of stored rows: partition columns, then the remaining key columns."""
        return list(dict.fromkeys([*self.partition, *self.key]))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def foreign_keys(self) -> list[Column]:
        """The columns that reference a table."""
        return [column for column in self.columns if column.references]

    @property
    def parents(self) -> set[str]:
        """The names of the referenced tables, excluding self-references."""
        return {column.references for column in self.foreign_keys} - {self.name}

    def column(self, name: str) -> Column:
        """Return the column with the given name."""
        return self.columns[self.column_names.index(name)]

    def requires(self, column: Column) -> bool:
        """Check whether the column is non-nullable, so that rows with a null in it are rejected."""
        return column.required or column.name in self.key
