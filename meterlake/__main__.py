"""Run one job from the command line.

    python -m meterlake <job> <tables_dir> [--out PATH] [--show N]

Without --out the first rows are shown; with --out the result is written as
Parquet. Loading jobs need `spark.checkpoint.dir` (pass it with
`--conf spark.checkpoint.dir=...` through spark-submit, or set it here with
--checkpoint-dir).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from meterlake.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if callable(fn)
        and not name.startswith("_")
        and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="meterlake", description="Run one meterlake job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir", help="folder holding taxi_trips, landing_files and load_requests")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--checkpoint-dir", help="shared folder for loading jobs, if the session has none")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"meterlake-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = catalog[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if "passed" in result.columns and not result.where("not passed").isEmpty():
        sys.exit("data tests failed; all tables were kept")


if __name__ == "__main__":
    main()
