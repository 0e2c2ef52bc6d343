"""Reference DuckDB SQL that defines each query's result independently of the Spark implementation.

A query's definition is in ``sql/<query name>.sql`` next to its module. It references the tables in
a data directory by name and may use the shared CTEs in ``sql/common_steps.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_CTES_PATH = Path(__file__).parent / "sql" / "common_steps.sql"


def get_query_sql(query: Callable) -> str | None:
    """Return a query function's SQL as a single statement, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_common_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_common_ctes(sql: str) -> str:
    """Wrap ``sql`` in a statement that defines the shared CTEs."""
    return f"{_COMMON_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n)"
