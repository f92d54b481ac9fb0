"""Run one job from the command line.

    python -m ratelens --list
    python -m ratelens market_summary /data/reviews-2022 --out /data/out/market_summary
    python -m ratelens top_markets_by_reviews /data/reviews-2022 --show 10

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are taken
from the Spark configuration (``spark-defaults.conf`` or ``spark-submit --conf``); on a
cluster, submit this file with ``spark-submit`` and the same arguments.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ratelens.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="python -m ratelens", description="Run a ratelens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--state", help="folder that a streaming job resumes from")
    parser.add_argument("--order-by", help="columns to order the printed rows by, separated by commas")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}\t{summary[0] if summary else ''}")
        return 0
    if not args.job or not args.base_dir:
        parser.error("job and base_dir are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.state and "state_dir" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} is no streaming job and keeps no state")
    spark = SparkSession.builder.appName(f"ratelens-{args.job}").getOrCreate()
    options = {"state_dir": args.state} if args.state else {}
    result = jobs[args.job](spark, args.base_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        ordered = result.orderBy(*args.order_by.split(",")) if args.order_by else result
        ordered.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
