"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is a self-contained query over the feed tables
registered as views under their table names. Tests run it beside the Spark
job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
