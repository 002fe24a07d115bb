"""Reference SQL definitions for validating Spark job results on another engine.

Definitions live in the `sql` directory next to each job and target DuckDB, using views named after
the input tables. A definition declares dependencies on other definitions in a `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_sources() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    uses_lines = re.findall(
        r"^-- uses: (.+)$", _load_sql_sources()[name], flags=re.MULTILINE
    )
    direct_deps = [dep for line in uses_lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_sql_sources()


def build_definition_sql(name: str) -> str:
    """Build a single query over the input tables for a definition, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_sources()[cte_name]}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
