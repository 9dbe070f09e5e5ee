"""Independent reference implementations of the queries in DuckDB SQL. Tests validate the queries against these.

``sql/<name>.sql`` can reference the source tables and the results of other statements by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_bodies() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(_load_sql_bodies())


def build_statement(name: str) -> str:
    """Build the named statement with its transitive dependencies as CTEs, so it needs only the source tables."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_bodies()[current])
        dependencies[current] = sorted(set(tables) & set(_load_sql_bodies()))
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_bodies()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
