"""Helpers for writing small raw tables without Spark and collecting results as Python values."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bestiary.sources.schemas import RAW_TABLES, SOURCE_FILES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after midnight on a fixed date."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def raw_tables(sources: Mapping[str, Sequence]) -> dict[str, pa.Table]:
    """Build all raw tables from each source file's rows, given as dicts or tuples in column order.

    Line numbers follow input order unless a row sets ``line_no``. Rows are then shuffled.
    """
    tables = {table: [] for table in RAW_TABLES}
    for name, rows in sources.items():
        file = SOURCE_FILES.get(name)
        table_rows = tables[file.table if file else name]
        for row in rows:
            metadata = {
                "line_no": len(table_rows) + 1,
                "file_name": name,
                "sent_at": timestamp_at_minute(0),
            }
            table_rows.append(
                metadata | as_dict(row, file.columns if file else RAW_TABLES[name])
            )
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    return {
        t: pa.Table.from_pylist(rows, _schema(RAW_TABLES[t]))
        for t, rows in tables.items()
    }


def as_dict(row: dict | tuple, columns: Iterable[str]) -> dict:
    """Return a row as a dict keyed by column name. Tuples may omit trailing columns."""
    return row if isinstance(row, dict) else dict(zip(columns, row, strict=False))


def write_sources(folder: Path, sources: Mapping[str, Sequence]) -> str:
    """Write the output of ``raw_tables`` to a folder as Parquet and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, table in raw_tables(sources).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def delivered(name: str, *contents: str | None) -> list[tuple]:
    """Build ``csv_files`` rows that share a file name, numbered from 1."""
    return [
        (n, n, name, timestamp_at_minute(n), content)
        for n, content in enumerate(contents, start=1)
    ]


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame whose size is known to Spark's query planner."""
    columns = dict(column.split() for column in schema.split(", "))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _schema(columns)))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _schema(columns: Mapping[str, str]) -> pa.Schema:
    return pa.schema(
        {name: ARROW_TYPES[column_type] for name, column_type in columns.items()}
    )
