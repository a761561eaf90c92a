"""Run one job from the command line and print its result.

    python -m sensorlake list
    python -m sensorlake sensor_stats /data/landing [--rows 20] [--out /data/out/sensor_stats]

The session comes from the environment (``spark-submit`` settings or a local
default). With ``--out`` the result is written as Parquet instead of printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sensorlake.jobs import analytics, history, lake, readings, streams, submissions

_MODULES = (readings, analytics, history, submissions, lake, streams)


def available_jobs() -> dict:
    """Every job of :mod:`sensorlake.jobs` by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run or list jobs."""
    parser = argparse.ArgumentParser(prog="python -m sensorlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = SparkSession.builder.appName(f"sensorlake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
