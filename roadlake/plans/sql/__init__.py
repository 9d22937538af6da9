"""DuckDB SQL stating what each report returns, written by hand as an independent check.

Each ``<report>.sql`` reads the tables as views named after them and must return the same rows
as the Spark report of the same name.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    """SQL text of report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
