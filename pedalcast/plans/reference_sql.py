"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

Each ``sql/<name>.sql`` file is the final SELECT of one result over the raw tables,
appended to the shared chain in ``sql/hourly_master_ctes.sql``.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for ``name``: the master chain followed by its own SELECT."""
    body = _read(name).strip()
    ctes = _read("hourly_master_ctes").strip()
    if body.startswith(","):
        return f"WITH {ctes}\n{body}"
    return f"WITH {ctes}\n{body}"
