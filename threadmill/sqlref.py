"""Reference statements in DuckDB SQL.

Several jobs keep a second, independent statement of their result as DuckDB
SQL next to their Spark code (``*.sql`` files or ``*_SQL`` constants). The
tests run these over the same tables and compare. This module loads the files
and chains statements into one query with common table expressions.
"""

from __future__ import annotations

from importlib import resources


def load(module: str, name: str) -> str:
    """The text of ``name`` (a ``.sql`` file) in the package ``module``."""
    return resources.files(module).joinpath(name).read_text(encoding="utf-8")


def chain(views: list[tuple[str, str]], final: str) -> str:
    """``WITH v1 AS (sql1), v2 AS (sql2), ... final`` as one statement."""
    if not views:
        return final
    body = ",\n".join(f"{name} AS (\n{_strip(sql)}\n)" for name, sql in views)
    return f"WITH {body}\n{final}"


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).rstrip().rstrip(";")
