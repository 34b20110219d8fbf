"""DuckDB reference queries used to verify the Spark results in tests.

Each package defines its queries in ``sql/<result>.sql``; one-liners for individual steps are in ``plans/step_sql.py``.
A query can reference the input tables and other results by name.
"""

import re
from functools import cache
from pathlib import Path

from starloom.plans import step_sql


@cache
def statements() -> dict[str, str]:
    """Return the SQL of every reference query, keyed by result name."""
    sql_by_name = {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
    return sql_by_name | {
        name.lower(): sql for name, sql in vars(step_sql).items() if name.isupper()
    }


def build_standalone_sql(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs so that it needs only the input tables."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statements() and name not in ctes:
                collect_dependencies(statements()[name])
                ctes[name] = f"{name} AS (\n{statements()[name]})"

    collect_dependencies(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def crosscheck_sql(name: str) -> str:
    """Return the standalone reference SQL for the named result."""
    return build_standalone_sql(statements()[name])
