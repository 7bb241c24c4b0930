"""Equivalent SQL of the queries, for checking the Spark plans with another engine.

Each file in ``sql/`` holds one SELECT over the staging tables (registered
under their feed names) or over other files' results, referenced by file
name. ``compose`` turns a file into one self-contained statement by adding
every referenced result as a common table expression, dependencies first.
The SQL is written for DuckDB and states what each query returns in plain
relational terms; it is a cross-check for tests, not an execution path.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@cache
def available() -> tuple[str, ...]:
    return tuple(sorted(p.stem for p in SQL_DIR.glob("*.sql")))


@cache
def text(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    lines = [line for line in body.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


@cache
def dependencies(name: str) -> tuple[str, ...]:
    body = text(name)
    return tuple(other for other in available() if other != name and re.search(rf"\b{other}\b", body))


def compose(name: str) -> str:
    """One statement computing ``name``, with its referenced results as CTEs."""
    order: list[str] = []

    def visit(n: str, trail: tuple[str, ...]) -> None:
        if n in trail:
            raise ValueError(f"circular reference: {' -> '.join(trail + (n,))}")
        for dep in dependencies(n):
            visit(dep, trail + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{text(n)}\n)" for n in order[:-1]]
    final = text(name)
    if not ctes:
        return final
    if re.match(r"(?i)^with\s", final):
        return f"WITH {', '.join(ctes)},\n" + final[4:].lstrip()
    return f"WITH {', '.join(ctes)}\n" + final
