"""Reference SQL that specifies the expected output of each job.

Each package stores the simplest DuckDB query for a job's result in ``specs/<name>.sql``, written
for clarity rather than scale. The tests validate the Spark jobs against these queries. A statement may
reference the raw tables and any other statement by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    folders = (package / "specs" for package in files("orderlens").iterdir())
    paths = (path for folder in folders if folder.is_dir() for path in folder.iterdir())
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8").strip()
        for path in paths
        if path.name.endswith(".sql")
    }


def with_dependencies(statement: str) -> str:
    """Make a statement self-contained by prepending its transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def get_specification(name: str) -> str:
    """Return the self-contained SQL for the job ``name``. It expects views named after the raw tables."""
    return with_dependencies(_load_statements()[name])


def has_specification(name: str) -> bool:
    return name in _load_statements()
