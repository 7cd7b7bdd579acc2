"""Query plans of the warehouse: staging, detail loads, ledger, checks, reports.

Some plans have a reference statement in standard SQL next to them
(``<name>.sql``), written over the input tables by name; the test suite runs
it in DuckDB and compares its rows with the Spark plan's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of plan ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
