"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

# Audit stamps are taken when a load runs; the reference SQL leaves them NULL.
OPEN_COLUMNS = {"_ingested_at", "_transformed_at", "_created_at", "committed_at", "committed_utc"}
TABLES = ("taxi_trips", "landing_files", "load_requests", "delivery_controls", "shared_files")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    ref_cols, ref_rows = duckdb_rows(tables_dir, sql)
    cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in ref_cols]:
        return f"columns differ: {cols} vs {ref_cols}"
    keep = [i for i, c in enumerate(cols) if c not in OPEN_COLUMNS]
    ours = Counter(tuple(_norm(r[i]) for i in keep) for r in spark_df.collect())
    theirs = Counter(tuple(_norm(r[i]) for i in keep) for r in ref_rows)
    if ours == theirs:
        return None
    only_ours = list((ours - theirs).elements())[:limit]
    only_theirs = list((theirs - ours).elements())[:limit]
    return (
        f"{sum(ours.values())} vs {sum(theirs.values())} rows; "
        f"only in Spark: {only_ours}; only in reference: {only_theirs}"
    )
