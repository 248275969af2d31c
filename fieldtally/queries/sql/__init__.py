"""Equivalent SQL implementations of the built-in queries, for DuckDB with its time zone set to UTC.

Each file contains one SELECT over the tables. A `-- uses: a, b` line declares other files that it reads as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)", re.MULTILINE)


def list_sql_names() -> list[str]:
    """List the names of all SQL files, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Return a self-contained SQL statement, with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    sql_by_name: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql}
