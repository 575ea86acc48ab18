"""Expose landed CSV and sprite files as the raw tables that all other jobs read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from bestiary.concurrency import map_concurrently
from bestiary.operators.relational import row_counts
from bestiary.sources.files import read_sprite_folder, read_source_files
from bestiary.sources.raw import RawSources, SourceError, raw_schema
from bestiary.sources.schemas import RAW_TABLES, SOURCE_FILES, source_files_for
from bestiary.storage.folder import Folder


class LandedSources(RawSources):
    """Reader for the 27 source files in a landing folder, plus optional sprites.

    Each source is ``<name>.csv``, a file or a folder of parts, unless overridden by ``file_names``.
    ``pictures`` is a folder of sprite files, or a ``sprite_files.parquet`` table that lists them.
    Raises ``SourceError`` listing any missing source files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pictures: str | None = None,
        file_names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder)
        landing = Folder(spark, folder)
        source_files = {name: f"{name}.csv" for name in SOURCE_FILES} | dict(
            file_names or {}
        )
        if missing := [
            file for file in source_files.values() if not landing.exists(file)
        ]:
            raise SourceError(f"Missing from {folder}: {', '.join(missing)}")
        self._paths = {name: landing.path(file) for name, file in source_files.items()}
        self._pictures = pictures

    def verify(self, tables: Sequence[str]) -> None:
        """Parse the source files of these tables, and raise ``SourceError`` if any is malformed."""
        map_concurrently(self.spark, self.table, tables)

    def _locations(self, table: str) -> list[str]:
        if table == "sprite_files":
            return [self._pictures] if self._pictures else []
        return [self._paths[name] for name in source_files_for(table)]

    def _read(self, table: str) -> DataFrame:
        if table != "sprite_files":
            paths = {name: self._paths[name] for name in source_files_for(table)}
            return read_source_files(self.spark, paths).select(*RAW_TABLES[table])
        if not self._pictures:
            return self.spark.createDataFrame([], raw_schema(table)).filter("false")
        if self._pictures.rstrip("/").endswith(".parquet"):
            return self.spark.read.schema(raw_schema(table)).parquet(self._pictures)
        return read_sprite_folder(self.spark, self._pictures)


def import_landed_sources(
    spark: SparkSession,
    folder: str,
    target: str,
    pictures: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest the 27 source files in ``folder`` as raw tables in ``target`` and return row counts.

    Each source is read from ``<name>.csv``, a file or a folder of parts, unless overridden by
    ``file_names``. Nothing is written to ``target`` if any is missing or malformed. ``line_no``
    preserves record order. If given, the files under ``pictures`` are loaded into ``sprite_files``.
    """
    landed = LandedSources(spark, folder, pictures, file_names)
    imported = RawSources(spark, target)
    csv_tables = [table for table in RAW_TABLES if source_files_for(table)]
    landed.verify(csv_tables)
    tables = {table: landed.table(table) for table in csv_tables}
    if pictures:
        tables["sprite_files"] = landed.table("sprite_files").hint("rebalance")
    map_concurrently(
        spark, lambda table: tables[table].write.parquet(imported.path(table)), tables
    )
    return row_counts({table: imported.table(table) for table in tables})
