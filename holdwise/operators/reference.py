"""Reference SQL of the queries, for checking the Spark plans against another engine.

Each ``sql/<name>.sql`` file is one relation, written over the raw tables and
other relations by name, usually in a different formulation from the Spark
operator (correlated subqueries, self-joins and run numbering where the
operators use aggregates and windows).  :func:`reference_sql` inlines the
relations a query needs as common table expressions, in dependency order, so
the result runs on any engine where the raw tables are registered under
their own names (DuckDB dialect).  The SQL uses the default settings.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources


@lru_cache(maxsize=None)
def _relations() -> dict[str, str]:
    folder = resources.files("holdwise.operators") / "sql"
    return {
        entry.name[:-4]: entry.read_text().strip()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


def available() -> list[str]:
    return sorted(_relations())


def _dependencies(name: str) -> list[str]:
    text = re.sub(r"--[^\n]*", "", _relations()[name])
    return [other for other in _relations() if other != name and re.search(rf"\b{other}\b", text)]


def _order(name: str, seen: list[str]) -> None:
    for dep in _dependencies(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """One self-contained statement computing relation ``name``."""
    order: list[str] = []
    _order(name, order)
    ctes = [f"{rel} AS (\n{_relations()[rel]}\n)" for rel in order if rel != name]
    body = _relations()[name]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS {name}_result"
