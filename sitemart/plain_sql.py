"""Plain SQL equivalents of the queries, for cross-checking their results in DuckDB.

Each package keeps its statements in ``sql/<name>.sql``. A statement reads the source tables and
may reference another statement by name, like a view.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    sql_by_name = _load_sql_statements()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql_statement(name: str) -> bool:
    """Return whether the named query has a SQL equivalent. Estimates and file handling do not."""
    return name in _load_sql_statements()


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    sql_by_name = _load_sql_statements()
    dependencies = [
        dependency
        for relation in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[name])
        if relation in sql_by_name
        for dependency in _resolve_dependencies(relation)
    ]
    return list(dict.fromkeys([*dependencies, name]))
