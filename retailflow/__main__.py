"""Run one job from the command line.

    python -m retailflow JOB TABLES_DIR [--out PATH] [--show N]
    spark-submit --py-files retailflow.zip -m retailflow ...   (on a cluster)

The job's result is written as Parquet to ``--out`` (a new folder) or, without
it, its first rows are printed.  ``python -m retailflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from retailflow.plans import demand, fashion, grocery, images, mining, next_basket, recommender, segments, streams

_MODULES = [grocery, next_basket, fashion, demand, segments, mining, recommender, images, streams]


def available_jobs() -> dict:
    """Public job functions ``(spark, tables_dir)`` of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="retailflow", description="Run a retailflow job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    from pyspark.sql import SparkSession

    # Jobs report their counts (rows written, rows per reason) through this logger.
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("retailflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"retailflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
