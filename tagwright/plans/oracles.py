"""Reference SQL for the jobs, one .sql file per query beside the job modules.

Each file states in DuckDB SQL what its job returns, over the input tables
registered as views under their own names. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL. Files starting with '_' hold shared CTEs, spliced in
    where a query says {sheet}."""
    shared = (SQL_DIR / "_sheet.sql").read_text()
    return {
        p.stem: p.read_text().replace("{sheet}", shared)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.name.startswith("_")
    }
