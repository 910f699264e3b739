"""Reference SQL for validating query results with DuckDB.

Each package keeps its statements in a `sql` folder, one file per result. A file may start with
`-- uses: a, b as c` to include other files as CTEs, under their own name or an alias.
The first CTE with a given name takes precedence, including for subsequent files.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_ctes(file_stem: str, cte_name: str, ctes: dict[str, str]) -> None:
    """Add a file's SQL and its transitive dependencies to `ctes`, keyed by name, in dependency order."""
    if cte_name in ctes:
        return
    body = _SQL_FILES[file_stem].read_text(encoding="utf-8")
    if header := re.match(r"-- uses: (.+)", body):
        for dependency in header.group(1).split(", "):
            dependency_stem, _, alias = dependency.partition(" as ")
            _collect_ctes(dependency_stem, alias or dependency_stem, ctes)
    ctes[cte_name] = body


def names() -> list[str]:
    """List the names of the results that have reference SQL."""
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the result `name` that reads only the input tables."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, name, ctes)
    ctes_sql = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
