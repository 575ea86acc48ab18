"""One way to read the catalogue's tables, whether they are built or still raw."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.pictures import SPRITE_VARIANTS
from bestiary.functions.scalars import all_non_null, is_one_of
from bestiary.operators.joins import filter_known_ids
from bestiary.operators.keyed import keep_first_per_key
from bestiary.operators.relational import aggregate, stack
from bestiary.operators.shares import hash_partition
from bestiary.plans.conversion import convert, get_required_parent_ids, with_patches
from bestiary.plans.model import Table
from bestiary.plans.sprites import attach_sprites, match_sprite_files
from bestiary.plans.tables import SPRITES, TABLES
from bestiary.sources.raw import RawSources
from bestiary.storage.store import MissingTableError, Store


class Catalogue(ABC):
    """Read access to the 17 catalogue tables, each with one row per key."""

    def __init__(self) -> None:
        self._conditions: Mapping[str, str] = {}

    def read(self, table: str, /, *columns: str, **aliases: str) -> DataFrame:
        """Read the given columns, or all by default. ``form_id="id"`` aliases ``id`` as ``form_id``."""
        definition = TABLES[table]
        projection = {name: name for name in columns} | aliases
        projection = projection or {name: name for name in definition.column_names}
        df = self._keyed(definition, _with_key(definition, list(projection.values())))
        return df.selectExpr(
            *(f"{column} AS {name}" for name, column in projection.items())
        )

    def lines(self, table: str, *columns: str) -> DataFrame:
        """Read columns like ``read``, but without deduplicating by key.

        This saves a shuffle when the caller already groups by part of the key.
        """
        definition = TABLES[table]
        return self._lines(definition, _with_key(definition, columns)).selectExpr(
            *columns
        )

    def pivot(
        self, table: str, labels: Mapping[int, object], **patterns: str
    ) -> DataFrame:
        """Group by the first key column and pivot on the values of the second listed in ``labels``.

        ``pivot("form_stats", {1: "hp"}, effort="ev_{}")`` returns the effort of stat 1 as ``ev_hp``.
        The same aggregation keeps the first row per key, so only one shuffle is needed.
        """
        group_key, pivot_key = TABLES[table].key
        # Rows stored by a delivery have a null line_no, but no duplicates to be ordered against.
        df = self._lines(TABLES[table], [group_key, pivot_key, *patterns]).fillna(
            {"line_no": 0}
        )
        agg_exprs = (
            f"min_by({column}, IF({pivot_key} = {value}, line_no, NULL)) AS {pattern.format(label)}"
            for column, pattern in patterns.items()
            for value, label in labels.items()
        )
        return aggregate(
            df.filter(is_one_of(pivot_key, labels)), [group_key], *agg_exprs
        )

    def narrowed(self, **conditions: str) -> Self:
        """Return a copy of the catalogue with per-table filters on the id columns of their keys."""
        filtered = copy(self)
        filtered._conditions = conditions
        return filtered

    @abstractmethod
    def summarise(
        self, table: str, group_keys: Sequence[str], *agg_exprs: str
    ) -> DataFrame:
        """Aggregate a table's key columns by ``group_keys``.

        ``group_keys`` must include the table's foreign keys, and ``agg_exprs`` must be insensitive
        to duplicates. Raw rows can then be aggregated first, with foreign keys checked per group.
        """

    @abstractmethod
    def gathered(self, table: str, *keys: str) -> DataFrame:
        """Read a table backed by a source file, in small partitions hashed on part of its key.

        One shuffle covers both deduplication and any later grouping that includes ``keys``.
        """

    @abstractmethod
    def ids(self, table: str) -> DataFrame:
        """Return the ``id`` column of the unfiltered table."""

    @abstractmethod
    def picture_sizes(self) -> DataFrame:
        """Return ``form_id``, ``variant`` and ``byte_count`` per image, without its content."""

    @abstractmethod
    def _lines(self, table: Table, columns: Sequence[str]) -> DataFrame: ...

    @abstractmethod
    def _keyed(self, table: Table, columns: Sequence[str]) -> DataFrame: ...

    def _narrow(self, table: Table, df: DataFrame) -> DataFrame:
        return (
            df.filter(self._conditions[table.name])
            if table.name in self._conditions
            else df
        )


class DraftCatalogue(Catalogue):
    """A catalogue read directly from the raw sources.

    Keeps the first row per key, even if a load would reject it. Malformed numbers are read
    as null.
    """

    def __init__(self, sources: RawSources):
        super().__init__()
        self._sources = sources

    def summarise(
        self, table: str, group_keys: Sequence[str], *agg_exprs: str
    ) -> DataFrame:
        definition = TABLES[table]
        df = self._converted(definition, definition.key, keep_orphans=True)
        groups = aggregate(
            df.filter(all_non_null(definition.key)), group_keys, *agg_exprs
        )
        valid_groups = groups
        for column, ids in get_required_parent_ids(definition, self._sources).items():
            valid_groups = filter_known_ids(valid_groups, column, ids)
        return valid_groups.select(*groups.columns)

    def gathered(self, table: str, *keys: str) -> DataFrame:
        definition = TABLES[table]
        partitioned = hash_partition(
            self._lines(definition, definition.column_names), *keys
        )
        df = with_patches(
            definition, keep_first_per_key(partitioned, definition.key), self._sources
        )
        return df.select(*definition.column_names)

    def ids(self, table: str) -> DataFrame:
        return self._sources.ids(table)

    def picture_sizes(self) -> DataFrame:
        files = match_sprite_files(self._sources.table("sprite_files"))
        sizes = files.selectExpr("form_id", "variant", "length(content) AS byte_count")
        return sizes.filter("byte_count > 0")

    def _lines(self, table: Table, columns: Sequence[str]) -> DataFrame:
        return self._converted(table, columns).filter(all_non_null(table.key))

    def _keyed(self, table: Table, columns: Sequence[str]) -> DataFrame:
        if table is SPRITES:
            return attach_sprites(
                self.ids("forms"), self._sources.table("sprite_files")
            )
        df = keep_first_per_key(self._converted(table, columns), table.key)
        return with_patches(table, df, self._sources)

    def _converted(
        self, table: Table, columns: Sequence[str], keep_orphans: bool = False
    ) -> DataFrame:
        df = self._narrow(table, self._sources.file(table.source_name))
        return convert(table, df, self._sources, columns, keep_orphans=keep_orphans)


class BuiltCatalogue(Catalogue):
    """A store's published tables, pinned to the latest release at the time of opening."""

    def __init__(self, store: Store):
        super().__init__()
        self._store = store
        self._snapshot = store.snapshot()

    def summarise(
        self, table: str, group_keys: Sequence[str], *agg_exprs: str
    ) -> DataFrame:
        return aggregate(self.read(table), group_keys, *agg_exprs)

    def gathered(self, table: str, *keys: str) -> DataFrame:
        return hash_partition(self.read(table), *keys)

    def ids(self, table: str) -> DataFrame:
        return self._stored(table).selectExpr("id")

    def picture_sizes(self) -> DataFrame:
        lengths = (
            (f"'{variant.name}'", f"length({variant.column})")
            for variant in SPRITE_VARIANTS
        )
        sizes = stack(lengths, "variant", "byte_count")
        return (
            self._stored(SPRITES.name)
            .selectExpr("form_id", sizes)
            .filter("byte_count > 0")
        )

    def _lines(self, table: Table, columns: Sequence[str]) -> DataFrame:
        return self._keyed(table, columns)

    def _keyed(self, table: Table, columns: Sequence[str]) -> DataFrame:
        return self._narrow(table, self._stored(table.name))

    def _stored(self, table: str) -> DataFrame:
        if table not in self._snapshot:
            raise MissingTableError(f"{self._store.folder.root} has no table {table}")
        return self._store.rows_of(self._snapshot[table])


def open_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """Open a folder that holds either a built catalogue or raw sources."""
    store = Store(spark, folder)
    return (
        BuiltCatalogue(store)
        if store.release()
        else DraftCatalogue(RawSources(spark, folder))
    )


def _with_key(table: Table, columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*table.key, *columns]))
