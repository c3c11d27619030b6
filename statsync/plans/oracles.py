"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the plans is a DuckDB statement over the raw tables,
registered as views under their table names. The tests run it next to the Spark job
and compare the two results.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    out = {}
    for entry in resources.files("statsync.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
