"""Registry of the end-to-end jobs by name, and a command line to run one.

    python -m quarry --list
    python -m quarry <job> <input folder> <output folder> [--master local[8]]

The input folder holds the job's tables as ``<table>.parquet``; the result is
written as Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MODULES = ["rentals", "arrays", "calories", "census", "salaries", "reviews", "rooms", "flights", "retail",
           "availability", "flight_history", "landing", "review_reports"]


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` job of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        mod = importlib.import_module(f"quarry.plans.{module}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == mod.__name__:
                jobs[name[len("run_"):]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description="Run one quarry job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = registry()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.input or not args.output:
        parser.error("give a known job, an input folder and an output folder")
    from quarry.session import build_session, checkpoint_root

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    checkpoint_root(spark)
    jobs[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
