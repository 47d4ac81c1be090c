"""Reference SQL definitions of job results, run in DuckDB against views of the input tables.

A package's ``sql`` directory holds one file per result. The queries favour clarity over scalability, and the tests
compare the Spark jobs' output against them. A definition may reference other definitions by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend all definitions that the query depends on, directly or transitively, as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(query)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
        + f"\nSELECT * FROM ({query})"
    )
