"""Read raw tables with explicit schemas. Each is a file or directory named ``<table>.parquet``."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bestiary.concurrency import map_concurrently
from bestiary.operators.relational import aggregate, union_all
from bestiary.operators.sizes import is_small_table
from bestiary.sources.schemas import (
    LOOKUP_TABLES,
    RAW_TABLES,
    SOURCE_FILES,
    STACKED_TABLES,
    source_file_filter,
)
from bestiary.storage.folder import Folder


class SourceError(RuntimeError):
    """Raised when a source is missing or does not match its declared schema."""


class RawSources:
    """Reader for the raw tables in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._further_ids: dict[str, list[DataFrame]] = {}

    def path(self, table: str) -> str:
        """Return the path of a raw table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Return a full raw table. Its files are listed once, so every read sees the same set."""
        if name not in self._tables:
            df = self._read(name)
            if name in LOOKUP_TABLES and is_small_table(df):
                # A single-partition lookup table can be aggregated without a shuffle.
                df = df.coalesce(1)
            self._tables[name] = df
        return self._tables[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in a raw table."""
        reader = self.spark.readStream.schema(raw_schema(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so the path can be either a directory or a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def file(self, name: str) -> DataFrame:
        """Return the rows of one source file."""
        table = SOURCE_FILES[name].table
        df = self.table(table)
        return df.filter(source_file_filter(name)) if table in STACKED_TABLES else df

    def id_lines(self, name: str) -> DataFrame:
        """Return a source file's known IDs, including duplicates and IDs from invalid rows."""
        source_ids_df = self.file(name).filter("id IS NOT NULL").selectExpr("id")
        return union_all([source_ids_df, *self._further_ids.get(name, ())])

    def also_knowing(self, name: str, *dfs: DataFrame) -> Self:
        """Return a copy that also treats the IDs in ``dfs`` as known IDs of a source file."""
        extended = copy(self)
        extended._further_ids = self._further_ids | {
            name: [df.select("id") for df in dfs]
        }
        return extended

    def ids(self, name: str) -> DataFrame:
        """Return the distinct known IDs of a source file."""
        return self.id_lines(name).distinct()

    def names(self, name: str) -> DataFrame:
        """Return ``id`` and ``identifier`` from the first row for each ID in a source file."""
        return aggregate(
            self.file(name), ["id"], "min_by(identifier, line_no) AS identifier"
        )

    def delivered(self, file_name: str) -> DataFrame:
        """Return the unparsed CSV deliveries with the given file name."""
        return self.table("csv_files").filter(f"file_name = '{file_name}'")

    def verify(self, tables: Sequence[str]) -> None:
        """Raise ``SourceError`` listing any missing tables, missing columns or type mismatches."""
        errors_by_table = map_concurrently(self.spark, self._problems, tables)
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise SourceError(f"Unusable sources in {self.folder}: {'; '.join(errors)}")

    def fingerprint(self, tables: Sequence[str]) -> str:
        """Return a hash of the paths, sizes and modification times of the tables' files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(
            [path for table in tables for path in self._locations(table)]
        )
        digest_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        return files_df.selectExpr(digest_expr).first()[0]

    def _locations(self, table: str) -> list[str]:
        return [self.path(table)]

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(raw_schema(table)).parquet(self.path(table))

    def _problems(self, table: str) -> list[str]:
        if not Folder(self.spark, self.folder).exists(f"{table}.parquet"):
            return [f"{table} is missing"]
        try:
            actual_types = dict(
                self.spark.read.parquet(self.path(table), mergeSchema=True).dtypes
            )
        except (AnalysisException, Py4JJavaError):
            return [f"{table} is not made of Parquet files with one schema"]
        return [
            f"{table}.{column} should be {expected} but is {actual_types.get(column, 'missing')}"
            for column, expected in RAW_TABLES[table].items()
            if actual_types.get(column, "").removesuffix("_ntz") != expected
        ]


def raw_schema(table: str) -> str:
    """Return the declared schema of a raw table as a DDL string."""
    return ", ".join(
        f"{name} {column_type}" for name, column_type in RAW_TABLES[table].items()
    )
