"""Reference SQL definitions of the reports, used to validate their results with DuckDB.

Each package stores its statements in ``sql/<name>.sql``. A statement references source tables by
name and can depend on other statements by declaring them in a ``-- uses: name, name`` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def build_sql_definition(name: str) -> str:
    """Build a single query for ``name``, with its dependencies as CTEs in topological order."""
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = [
            dep
            for line in _USES_PATTERN.findall(statements[cte_name])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
