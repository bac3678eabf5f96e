"""SQL statements of what jobs return, kept as ``<job>.sql`` files beside the job modules.

They are written in the DuckDB dialect over the source tables and serve as independent
statements of each job's result for tests.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_PACKAGE.rglob("*.sql"))}


def result_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return _files()[name].read_text()


def result_sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted(_files())
