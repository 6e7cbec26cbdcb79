"""Reference SQL for the jobs, one file per query, in DuckDB's dialect.

Each file states what a job returns over the raw tables, registered as
views under their own names (daily_bars, forecasts, quote_files,
quote_lines). The tests run each file next to its Spark job and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
