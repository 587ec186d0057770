"""DuckDB SQL reference implementations of the queries, used to cross-check the Spark code.

Each statement is stored as ``sql/NAME.sql`` in its query's package. It can reference the tables in
a data directory, and any other statement by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _FILES


def build_statement(name: str) -> str:
    """Build the SQL for the named statement, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _FILES[cte_name].read_text(encoding="utf-8")
            for dependency in filter(
                has_statement, re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
            ):
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
