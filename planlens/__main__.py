"""Command line: ``python -m planlens JOB ROOT [--out PATH] [--store PATH]``.

Runs one job of :mod:`planlens.jobs` over the tables in ROOT.  With ``--out``
the result is written as Parquet; otherwise the first rows are printed.  Jobs that
store datasets of their own put them in the ``--store`` folder and replace what is there.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .session import build_session


# Functions of the job module that read inputs for jobs rather than answer a question.
INPUT_READERS = {
    "curated_plans", "curated_services", "curated_county_names", "curated_star_ratings",
    "valid_plan_rows", "valid_geography_rows", "raw_feeds", "prior_services",
}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "root"] \
                and name not in INPUT_READERS:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m planlens", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the tables ({root}/raw_benefit.parquet ...)")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the cluster")
    parser.add_argument("--store", help="where the job keeps the datasets it stores")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    places = [p for p in inspect.signature(job).parameters if p in ("out_root", "path", "location")]
    if args.store and not places:
        parser.error(f"{args.job} stores no datasets")
    stored = {places[0]: args.store} if args.store else {}
    spark = build_session(f"planlens-{args.job}", master=args.master)
    df = job(spark, args.root, **stored)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
