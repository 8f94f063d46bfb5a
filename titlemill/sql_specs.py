"""DuckDB reference queries that document each job's expected output and are used to validate it.

The statements are stored in the ``sql`` folder next to their jobs. Each references raw feeds by feed name
and other statements by file name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files
from string import Template

from titlemill.functions.text import MISSING_MARKERS

_PLACEHOLDERS = {
    "markers": "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")",
    "space": r"\t-\r\x{85}\p{Z}",
    "number": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
}


def build_duckdb_sql(name: str) -> str:
    """Build a single query over the raw feeds for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def statements() -> dict[str, str]:
    """Return all SQL statements keyed by name, with placeholders substituted."""
    sql_files = [
        file
        for package in ("plans", "streaming")
        for file in (files("titlemill") / package / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): Template(
            file.read_text(encoding="utf-8")
        ).substitute(_PLACEHOLDERS)
        for file in sql_files
    }


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table_name
        for table_name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements()[name])
        if table_name in statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )
