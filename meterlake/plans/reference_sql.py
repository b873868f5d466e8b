"""Reference SQL (DuckDB dialect) stating what each report returns.

Each `sql/<query>.sql` body reads from the common layers in `sql/_layers.sql`
(and, for ledger-derived queries, `sql/_loads.sql`) over the input tables
`taxi_trips`, `landing_files` and `load_requests`. The tests compare every job
that has such a body with DuckDB's answer on the same tables. Audit stamps
(load and transform times) are open and appear as NULL here.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Bodies that also need the ledger-derived load order.
_NEEDS_LOADS = {
    "load_ledger",
    "load_history",
    "growth_summary",
    "version_status",
    "read_as_of",
    "gold_as_of_load",
    "peak_hours_as_of_load",
    "loaded_files",
    "warehouse_history",
    "zone_demand_stream",
    "load_rollback",
}


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def sql_for(name: str) -> str:
    """Full, runnable statement for one query."""
    parts = [(SQL_DIR / "_layers.sql").read_text()]
    if name in _NEEDS_LOADS:
        parts.append((SQL_DIR / "_loads.sql").read_text())
    body = (SQL_DIR / f"{name}.sql").read_text()
    parts.append(body)
    return "\n".join(parts)


def all_sql() -> dict[str, str]:
    return {n: sql_for(n) for n in names()}
