"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

from meterlake.__main__ import available_jobs, main


def test_runner_lists_jobs_and_writes_results(spark, small, tmp_path):
    jobs = available_jobs()
    assert {"peak_hours", "gold_refresh", "silver_trips", "trips_by_route"} <= set(jobs)
    out = str(tmp_path / "peak_hours")
    main(["peak_hours", small, "--out", out])
    assert spark.read.parquet(out).count() == 24
