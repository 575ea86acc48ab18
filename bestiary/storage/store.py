"""A Parquet table store with atomic multi-table commits.

Each change is staged in a new directory under ``data/``, invisible to readers. Publishing adds a
small manifest to ``releases/`` that lists every table's directories, and readers use the latest
manifest. A failed job therefore never exposes partial writes, and nothing is ever overwritten or
deleted. Rows in an *amendment* directory replace earlier rows with the same key (merge-on-read).
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from threading import Lock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DataType

from bestiary.operators.joins import lookup
from bestiary.operators.keyed import keep_last_per_key
from bestiary.operators.relational import union_all
from bestiary.storage.folder import Folder
from bestiary.storage.scratch import scratch_path

_log = logging.getLogger(__name__)
_publish_lock = Lock()
_AMENDMENT = "amendment"


class MissingTableError(LookupError):
    """Raised when the store has no published table with the requested name."""


class ConflictError(RuntimeError):
    """Raised when another job modified the table after this change was staged."""


@dataclass(frozen=True)
class Change:
    """The data directories written for a table, oldest first, and the published ones they replace.

    ``key`` is the merge key for amendments. Each directory is partitioned by ``partition``.
    """

    table: str
    schema: str
    paths: tuple[str, ...] = ()
    superseded: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    partition: tuple[str, ...] = ()

    def superseding(self, paths: Sequence[str]) -> Self:
        """Return a copy of this change that replaces the given published paths."""
        return replace(self, superseded=tuple(paths))


class Store:
    """A table store under ``root``, defaulting to scratch space. Supports one writer per table."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_path(spark, "store"))

    def release(self) -> int:
        """Return the latest release number (1-based), or 0 if nothing has been published."""
        latest_file = self.folder.last_match("releases/[0-9]*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    def snapshot(self, release: int | None = None) -> dict[str, Change]:
        """Return the schema and paths of every table in a release, defaulting to the latest."""
        tables = self._listing(self.release() if release is None else release)["tables"]
        return {name: _as_change(name, **entry) for name, entry in tables.items()}

    def stream_folder(self, stream: str) -> str:
        """Return a stream's checkpoint location, which changes after each ``fresh`` release."""
        reset_release = self._listing(self.release()).get("fresh_start")
        return self.folder.path(
            f"streams/{stream}-{reset_release}"
            if reset_release
            else f"streams/{stream}"
        )

    def last_batch(self, stream: str) -> int:
        """Return the ID of the last batch a stream published, or -1 if there is none."""
        return self._listing(self.release())["batches"].get(stream, -1)

    def published(self, table: str) -> Change:
        """Return the schema and paths of a table in the latest release."""
        snapshot = self.snapshot()
        if table not in snapshot:
            raise MissingTableError(f"{self.folder.root} has no table {table}")
        return snapshot[table]

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later releases do not affect the DataFrame."""
        return self.rows_of(self.published(table))

    def find(self, table: str) -> DataFrame | None:
        """Read a table, or return ``None`` if it has not been published."""
        return self.read(table) if table in self.snapshot() else None

    def rows_of(
        self,
        change: Change,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the rows of a staged or published change.

        ``key_filter`` may filter rows by key. It is applied before amendments are merged.
        """
        if not change.paths:
            # The always-false filter lets the optimizer treat this as an empty relation.
            return self.spark.createDataFrame([], change.schema).filter("false")
        amendments = [path for path in change.paths[1:] if f"/{_AMENDMENT}-" in path]
        if not amendments:
            return key_filter(self._scan(change, change.paths))
        amendment_dfs = [
            self._scan(change, [path]).selectExpr("*", f"{version} AS _age")
            for version, path in enumerate(amendments)
        ]
        base_df = self.rows_of(
            replace(change, paths=_without(change.paths, amendments)), key_filter
        )
        latest_df = keep_last_per_key(
            key_filter(union_all(amendment_dfs)), change.key, "_age"
        ).drop("_age")
        unchanged_df = lookup(
            base_df, latest_df.select(*change.key), change.key, "left_anti"
        )
        return unchanged_df.unionByName(latest_df).select(*base_df.columns)

    def stage(self, table: str, df: DataFrame, run_id: str | None = None) -> Change:
        """Stage rows to be appended to a table.

        If an earlier attempt with the same ``run_id`` completed this write, its files are reused.
        """
        schema = ", ".join(f"{name} {column_type}" for name, column_type in df.dtypes)
        return Change(table, schema, (self._write(table, df.write, run_id),))

    def stage_amendment(self, table: Change, df: DataFrame) -> Change:
        """Stage rows to be upserted into a table. ``df`` must have one row per key."""
        sorted_df = df.sortWithinPartitions(*table.partition, *table.key)
        folder = f"data/{table.table}/{_AMENDMENT}-{uuid4().hex}"
        sorted_df.write.partitionBy(*table.partition).parquet(self.folder.path(folder))
        return replace(table, paths=(folder,))

    def stage_split(
        self,
        df: DataFrame,
        schemas: Mapping[str, str],
        run_id: str | None = None,
        partition: tuple[str, ...] = (),
    ) -> list[Change]:
        """Stage multiple tables in one pass, routing rows by the ``destination`` column.

        A table that receives no rows gets a change with no paths.
        """
        writer = df.write.option("compression", "zstd").partitionBy(
            "destination", *partition
        )
        folder = self._write(next(iter(schemas)), writer, run_id)
        changes = []
        for table, schema in schemas.items():
            partition_path = f"{folder}/destination={table}"
            paths = (partition_path,) if self.folder.exists(partition_path) else ()
            changes.append(Change(table, schema, paths, partition=partition))
        return changes

    def replacing(self, *changes: Change) -> list[Change]:
        """Return copies of the changes that fully replace their tables' current contents."""
        published = {name: table.paths for name, table in self.snapshot().items()}
        return [
            change.superseding(published.get(change.table, ())) for change in changes
        ]

    def publish(
        self,
        changes: Sequence[Change],
        batch: tuple[str, int] | None = None,
        fresh: bool = False,
    ) -> None:
        """Commit the changes atomically, along with the (stream, batch ID) that produced them.

        A ``fresh`` release contains only these tables and restarts streams from their first file.
        """
        with _publish_lock:
            release = self.release()
            manifest = self._listing(release)
            if fresh:
                manifest = self._listing(0) | {"fresh_start": release + 1}
            tables = dict(manifest["tables"])
            for change in changes:
                tables[change.table] = _apply_change(change, tables.get(change.table))
            batches = manifest["batches"] | dict([batch] if batch else [])
            new_manifest = manifest | {"tables": tables, "batches": batches}
            if new_manifest != manifest:
                self.folder.create_text(
                    _release_file(release + 1), json.dumps(new_manifest, indent=1)
                )
                _log.info("Published release %d of %s", release + 1, self.folder.root)

    def _scan(self, table: Change, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        folders = map(self.folder.path, paths)
        if not table.partition:
            return reader.parquet(*folders)
        # Partition discovery handles one base path at a time and puts partition columns last.
        columns = DataType.fromDDL(table.schema).names
        return union_all(
            [reader.parquet(folder).select(*columns) for folder in folders]
        )

    def _listing(self, release: int) -> dict:
        if release == 0:
            return {"tables": {}, "batches": {}}
        return json.loads(self.folder.read_text(_release_file(release)))

    def _write(self, table: str, writer: DataFrameWriter, run_id: str | None) -> str:
        for attempt in self.folder.children(f"data/{table}") if run_id else ():
            attempt_path = f"data/{table}/{attempt}"
            if attempt.startswith(f"{run_id}-") and self.folder.exists(
                f"{attempt_path}/_SUCCESS"
            ):
                _log.info("Keeping %s from an earlier attempt", attempt_path)
                return attempt_path
        folder = f"data/{table}/{run_id or 'rows'}-{uuid4().hex}"
        writer.parquet(self.folder.path(folder))
        _log.info("Wrote %s", folder)
        return folder


def _release_file(release: int) -> str:
    return f"releases/{release:010d}.json"


def _as_change(table: str, schema: str, **list_fields: list[str]) -> Change:
    return Change(
        table, schema, **{field: tuple(values) for field, values in list_fields.items()}
    )


def _without(paths: Sequence[str], excluded_paths: Sequence[str]) -> tuple[str, ...]:
    excluded = set(excluded_paths)
    return tuple(path for path in paths if path not in excluded)


def _apply_change(change: Change, entry: dict | None) -> dict:
    published_paths = entry["paths"] if entry else []
    if _without(change.superseded, published_paths):
        raise ConflictError(
            f"{change.table} was changed by another job; run this one again"
        )
    retained_paths = _without(published_paths, change.superseded)
    layout = {"key": list(change.key), "partition": list(change.partition)}
    return {
        **(entry if retained_paths else {"schema": change.schema}),
        **{field: columns for field, columns in layout.items() if columns},
        "paths": [*retained_paths, *change.paths],
    }
