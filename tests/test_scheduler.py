"""Replay of requested runs against a brute-force re-simulation in plain Python
over the same small tables."""

from __future__ import annotations

import re

import pandas as pd

from meterlake.plans import jobs
from meterlake.schemas import STANDARD_FILE_COLUMNS

MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def _expected(small: str, silver_rows_per_file: dict[str, int]) -> dict[int, tuple[str, int]]:
    landing = pd.read_parquet(f"{small}/landing_files.parquet")
    trips = pd.read_parquet(f"{small}/taxi_trips.parquet", columns=["arrival_id"])
    rows_per_delivery = trips.groupby("arrival_id").size().to_dict()
    requests = pd.read_parquet(f"{small}/load_requests.parquet").sort_values(["requested_at", "request_id"])
    standard = set(STANDARD_FILE_COLUMNS)
    bronze: set[str] = set()
    silver: set[str] = set()
    out = {}
    for req in requests.itertuples():
        month = req.month_arg
        valid = isinstance(month, str) and MONTH.fullmatch(month) is not None
        status, written = "done", 0
        if req.task in ("ingest_bronze", "ingest_silver") and not valid:
            status = "invalid_month"
        elif req.task == "ingest_bronze":
            name = f"yellow_tripdata_{month}.parquet"
            visible = landing[(landing.file_name == name) & (landing.arrived_at <= req.requested_at)]
            visible = visible.sort_values(["arrived_at", "arrival_id"])
            conforming = [r for r in visible.itertuples() if set(r.file_columns) == standard]
            if name in bronze:
                status = "skipped"
            elif visible.empty:
                status = "no_file"
            elif conforming:
                status, written = "loaded", rows_per_delivery.get(conforming[0].arrival_id, 0)
                bronze.add(name)
            else:
                status = "rejected"
        elif req.task == "ingest_silver":
            name = f"yellow_tripdata_{month}.parquet"
            if name in silver:
                status = "skipped"
            elif name not in bronze:
                status = "no_input"
            else:
                status, written = "loaded", silver_rows_per_file.get(name, 0)
                silver.add(name)
        out[req.request_id] = (status, written)
    return out


def test_replay_matches_brute_force(spark, small):
    silver = jobs.silver_trips(spark, small).groupBy("_source_file").count().collect()
    expected = _expected(small, {r["_source_file"]: r["count"] for r in silver})
    got = {r["request_id"]: (r["status"], r["rows_written"]) for r in jobs.scheduled_load_requests(spark, small).collect()}
    assert got == expected
    statuses = {s for s, _ in got.values()}
    assert {"loaded", "skipped", "invalid_month", "done"} <= statuses
