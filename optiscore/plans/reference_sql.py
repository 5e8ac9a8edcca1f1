"""Independent DuckDB statements for reports whose result SQL can state.

Each ``sql/<report>.sql`` file computes one report from the raw warehouse
tables (registered as views under their table names) with the default run
parameters.  Tests run them in DuckDB and compare with the Spark reports.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Report name -> complete DuckDB statement (shared CTEs + final select)."""
    base = (SQL_DIR / "_base.sql").read_text()
    return {p.stem: f"WITH\n{base}\n{p.read_text()}"
            for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
