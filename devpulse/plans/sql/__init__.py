"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the dataset's tables as views named after
them and is used by the test suite to check the Spark job independently.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
