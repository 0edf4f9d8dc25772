"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside the job modules computes the same rows as the
job of that name, over the input tables registered as views under their own
names.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("heatspell.plans").joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("heatspell.plans").iterdir()
        if p.name.endswith(".sql")
    )
