"""DuckDB check queries that state what each job returns.

Every query is written over views named like the input tables and shares the
definitions in ``_prelude.sql`` (clean history, route-day totals, calendar,
dense panel). They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "_prelude.sql"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a check query."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def check_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _read(f"{name}.sql").strip().rstrip(";")
    return f"WITH {_read(_PRELUDE).strip()}\nSELECT * FROM (\n{body}\n) AS result"
