"""Command line: run a job over a lake folder and write or show its result.

    python -m paddock.cli list
    python -m paddock.cli run gold_lap_analysis /data/lake --out /data/marts/lap_analysis
    python -m paddock.cli show race_results_view /data/lake --rows 20
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import (
    analytics,
    calendar,
    charts,
    gold,
    labels,
    listings,
    name_links,
    pace,
    pipeline,
    pit_lane,
    ratings,
    records,
    seeds,
    silver,
    studies,
    telemetry,
    views,
    weekend,
)
from paddock.streaming import incremental, live, races

JOB_MODULES = (
    silver, gold, seeds, views, analytics, calendar, charts, labels, pipeline, studies, telemetry,
    listings, name_links, pace, pit_lane, ratings, records, weekend, live, incremental, races,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of the library: public functions whose first parameters are (spark, root)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def find_job(name: str) -> Callable[..., DataFrame]:
    """The job called ``name``."""
    all_jobs = jobs()
    if name not in all_jobs:
        raise KeyError(f"unknown job {name!r}")
    return all_jobs[name]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    show = sub.add_parser("show")
    show.add_argument("job")
    show.add_argument("root")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = SparkSession.builder.getOrCreate()
    df = find_job(args.job)(spark, args.root)
    if args.command == "run":
        df.write.format(args.format).mode("overwrite").save(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
