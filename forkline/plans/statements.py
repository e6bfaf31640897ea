"""DuckDB statements that state, independently of the Spark jobs, what
several packaged jobs return.  Each reads the landed tables registered as
views under their table names and is used to test the job of the same name.
"""

from __future__ import annotations

from importlib import resources


_HERE = "forkline.plans"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(_HERE).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(_HERE).joinpath(f"{name}.sql").read_text()
