"""Reference DuckDB SQL for validating query results on small datasets.

Each statement is a file in the ``sql`` folder next to its query, and is written for clarity rather
than scale. It reads the input tables by name. A ``-- uses: a, b`` comment declares dependencies on
other statements, whose results it can then also read by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> frozenset[str]:
    return frozenset(_texts())


def build_statement(name: str) -> str:
    """Build a self-contained SELECT with the statement's dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in resolve_statement_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def resolve_statement_steps(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name in dependency order."""
    steps: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.*)", _texts()[name], re.MULTILINE):
        for dependency in line.split(", "):
            steps |= resolve_statement_steps(dependency)
    return steps | {name: _texts()[name]}


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
