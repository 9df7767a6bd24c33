"""Reference SQL of the queries whose results SQL can state.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the tables
registered as views under their names.  Tests compare every query with its
file; the SQL is a second, independent statement of the same definition."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    if not folder.is_dir():
        return {}
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
