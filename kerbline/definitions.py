"""Reference SQL queries for verifying job results on data that fits on one machine.

Each package stores DuckDB statements in its `sql` directory, one per file. A statement references the
input tables by name, and declares the statements it depends on in a `-- uses:` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order, followed by its own."""
    match = re.search(r"^-- uses: (.+)$", statements()[name], re.MULTILINE)
    deps = [
        dep
        for direct_dep in (match[1].split(", ") if match else ())
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
