"""Reference DuckDB SQL queries over ``documents`` that define the expected output of some corpus jobs."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
