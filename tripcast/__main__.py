"""Command line: ``python -m tripcast JOB TABLES_DIR [--show N]``.

Runs one job over the raw tables in TABLES_DIR (outputs go below
``spark.checkpoint.dir``) and prints its first rows. ``python -m tripcast list``
names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripcast.plans import cleaning, demand, ingest, pipeline, star, weather
from tripcast.streaming import scoring, trips
from tripcast.streaming import weather as stream_weather

MODULES = (ingest, cleaning, weather, star, demand, pipeline, trips, stream_weather, scoring)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            required = [p for p, v in sig.parameters.items() if v.default is inspect.Parameter.empty]
            returns_rows = sig.return_annotation in ("DataFrame", "DataFrame | None")
            if required == ["spark", "tables_dir"] and returns_rows and not name.endswith("_stream"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="tripcast")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing TABLES_DIR; jobs: {', '.join(sorted(registry))}")
    spark = SparkSession.builder.appName(f"tripcast-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
