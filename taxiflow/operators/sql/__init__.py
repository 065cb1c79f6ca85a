"""Oracle SQL of the warehouse queries, written for DuckDB over the raw tables.

Each `<name>.sql` file is one SELECT computing the query of that name; it may
read the raw tables (`taxi_trips`, `trip_records_json`, `row_expectations`)
and the results of other files by their names.  `statement(name)` resolves
those references into one self-contained `WITH ... SELECT` statement.

The SQL states what each query returns, independently of the DataFrame code;
tests run both on small inputs and compare.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _bodies() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def names() -> list[str]:
    """Every query that has oracle SQL."""
    return [n for n in _bodies() if not n.startswith("_")]


def _strip_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)


def _dependencies(name: str) -> list[str]:
    body = _strip_comments(_bodies()[name])
    return [other for other in _bodies() if other != name and re.search(rf"\b{re.escape(other)}\b", body)]


def statement(name: str) -> str:
    """One DuckDB statement returning the rows of query `name`."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"oracle SQL refers to itself: {' -> '.join(path + (n,))}")
        for dep in _dependencies(n):
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    ctes = ",\n".join(f"{n} AS (\n{_strip_comments(_bodies()[n]).strip()}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"
