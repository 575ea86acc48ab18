"""Helpers for comparing job results with reference SQL and with each other."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bestiary.sources.schemas import RAW_TABLES
from bestiary.twins import get_reference_sql, with_shared_ctes


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in RAW_TABLES:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table)
        return connection.sql(query).to_arrow_table()


def query_rows(folder: str | Path, query: str) -> list[tuple]:
    """Run a query that may use the shared reference SQL CTEs and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(folder, with_shared_ctes(query)).to_pylist()
    ]


def assert_matches_reference_sql(
    df: DataFrame, job: Callable, folder: str | Path
) -> None:
    """Assert that columns, types and rows match the job's reference SQL run on ``folder``."""
    assert_tables_equal(
        df.toArrow(),
        run_sql(folder, get_reference_sql(job)),
        f"{job.__name__} on {folder}",
    )


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, context: str = ""
) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order."""
    assert _columns(actual) == _columns(expected), f"{context}: {actual.schema}"
    actual_rows, expected_rows = (
        Counter(map(repr, t.to_pylist())) for t in (actual, expected)
    )
    extra = sorted(actual_rows - expected_rows)
    missing = sorted(expected_rows - actual_rows)
    assert not extra + missing, f"{context}: surplus {extra[:3]}, lacking {missing[:3]}"


def _columns(table: pa.Table) -> list[tuple]:
    return [(column.name, column.type.id) for column in table.schema]
