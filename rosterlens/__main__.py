"""Run one roster job from the command line.

    python -m rosterlens dept_understaffing /data/roster --show 20
    python -m rosterlens dept_summary /data/roster --output /data/reports/dept_summary
    python -m rosterlens shift_corrections_merge /data/roster --table /data/tables/shifts

The Spark session comes from the environment (``spark-submit`` settings or
local defaults). ``--output`` writes the result as Parquet to a new folder.
``--table`` names the folder of the table that the job maintains.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rosterlens import jobs


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rosterlens", description="Run one roster report or job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("roster_dir", help="folder holding <table>.parquet for the roster tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--table", help="folder of the maintained table, for jobs that keep one current")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.table and "table_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} maintains no table")

    spark = SparkSession.builder.appName(f"rosterlens-{args.job}").getOrCreate()
    result = job(spark, args.roster_dir, *([args.table] if args.table else []))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
