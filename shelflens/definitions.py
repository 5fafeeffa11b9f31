"""Reference SQL definitions of job results.

The ``sql`` directory next to a job contains a DuckDB query over the source tables that defines the
job's expected output and is not optimized for scale. It documents the job, and the tests compare the
Spark output against it. A file declares its dependencies in a ``-- uses:`` line, where
``other AS table`` substitutes another definition for a source table.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def has_definition(name: str) -> bool:
    """Return whether the job has a reference SQL definition. Estimates and trained models have none."""
    return name in _load_sql_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained DuckDB query for the named job, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        file_name, _, alias = reference.partition(" AS ")
        statement = _load_sql_statements()[file_name]
        for line in _USES_PATTERN.findall(statement):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or file_name, statement)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
