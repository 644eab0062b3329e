"""Run one job over a data folder from the command line.

    python -m cinelake top_rated_movie /data/catalog
    python -m cinelake load_movies /data/catalog --output /shared/results/movies

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to that new location (an existing location is an error).
Jobs that follow each other on one store run by ``python -m cinelake.plans.runs``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import backfill, files, load, lookups, models, refresh, reports, runs, script, store
from cinelake.session import build_session
from cinelake.streaming import ratings as streams


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes a session and a data folder, by name."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (files, lookups, load, backfill, refresh, runs, script, store, reports, models, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m cinelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="one of: " + ", ".join(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet to this new location")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--n", type=int, help="movie lines to take, for jobs that take the first n")
    parser.add_argument("--batch", type=int, help="movies in a round, for backfill jobs")
    args = parser.parse_args(argv)
    given = {k: v for k in ("n", "batch") if (v := getattr(args, k)) is not None}
    unknown = given.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(args.master, app_name=f"cinelake-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **given)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
