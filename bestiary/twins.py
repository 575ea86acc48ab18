"""Load reference queries that express each job's result over raw sources in plain DuckDB SQL.

A job's reference query is ``sql/<job>.sql`` next to its module. It reads views named after the raw
tables and may use the shared CTEs in ``sources/sql/terms.sql``. This module does not execute the
queries; the tests compare each job's output with that of its reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).parent / "sources" / "sql" / "terms.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query and return a single SQL statement."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference query as one statement, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
