"""Reference SQL definitions of the queries, run in DuckDB against the raw tables.

Definitions are stored in the ``sql`` folder of each query's package and favor clarity over scalability.
The tests compare every query with its definition.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_definitions() -> list[str]:
    return sorted(_SQL_FILES)


def get_definition_sql(name: str) -> str:
    """Return a SQL statement that computes ``name`` using only the raw tables."""
    return inline_definitions(f"SELECT * FROM {name}")


def inline_definitions(statement: str) -> str:
    """Prepend the definitions that a statement depends on as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            if name in _SQL_FILES and name not in dependencies:
                definition = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                dependencies[name] = definition

    collect_dependencies(statement)
    ctes = [
        f"{name} AS (\n{definition})"
        for name, definition in {**dependencies, "result": statement}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
