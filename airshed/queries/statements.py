"""DuckDB reference SQL for cross-checking the queries that can be expressed in SQL.

Each file in ``sql/`` is a single SELECT over the raw tables. A ``-- uses:`` header lists the files
it references as tables. A ``-- replaces:`` header lets a file substitute for another one.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build the full SQL statement for the named file, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    sql = _collect_ctes(name, ctes)
    if not ctes:
        return sql
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


def _collect_ctes(name: str, ctes: dict[str, str]) -> str:
    """Add a file's dependencies to ``ctes`` in topological order and return its own SQL."""
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in _parse_header(sql, "uses"):
        body = _collect_ctes(dependency, ctes)
        cte_name, *_ = _parse_header(body, "replaces") or [dependency]
        ctes.setdefault(cte_name, body)
    return sql


def _parse_header(sql: str, key: str) -> list[str]:
    match = re.search(rf"^-- {key}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []
