"""Reference SQL kept beside the queries it states, as plain ``.sql`` files.

Each file states, in DuckDB SQL over views named like the tables, what one query
returns. The tests run it next to the Spark job and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Map of query name to its ``.sql`` file anywhere in the package."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()


def all_reference_sql() -> dict[str, str]:
    return {k: p.read_text() for k, p in sql_files().items()}
