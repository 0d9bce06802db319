"""Command line: python -m viewpulse (or spark-submit with this file) and one of the jobs below."""

from __future__ import annotations

import argparse

from viewpulse.plans import features, ingest, jobs, rebuild
from viewpulse.plans.common import Tables
from viewpulse.plans.registry import QUERIES
from viewpulse.session import get_session


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewpulse", description=__doc__)
    job = parser.add_subparsers(dest="job", required=True)
    cycle = job.add_parser("ingest-cycle", help="apply one landed cycle to the stored tables")
    cycle.add_argument("root", help="folder of the stored tables")
    cycle.add_argument("landing", help="folder of the landed responses")
    cycle.add_argument("--cycle", type=int, help="default: the first one after the stored history")
    build = job.add_parser("build-features", help="publish the feature table")
    build.add_argument("root")
    build.add_argument("out")
    build.add_argument("--view", help="catalog view that leads to the newest build")
    anew = job.add_parser("rebuild", help="rebuild all tables from the legacy extracts and every landed response")
    anew.add_argument("landing")
    anew.add_argument("root", help="a new folder for the tables")
    query = job.add_parser("query", help="show or save the result of a query")
    query.add_argument("name", choices=sorted(QUERIES))
    query.add_argument("root")
    query.add_argument("--out", help="write Parquet there instead of showing rows")
    args = parser.parse_args(arguments)
    spark = get_session()
    if args.job == "ingest-cycle":
        number = args.cycle if args.cycle is not None else ingest.next_cycle(Tables(spark, args.root, landing=args.landing))
        jobs.ingest_cycle(spark, args.root, args.landing, number).show(100, truncate=False)
    elif args.job == "build-features":
        features.feature_job(spark, args.root, args.out, args.view)
    elif args.job == "rebuild":
        rebuild.rebuild(spark, args.landing, args.root)
    else:
        result = QUERIES[args.name](spark, args.root)
        result.write.parquet(args.out) if args.out else result.show(100, truncate=False)


if __name__ == "__main__":
    main()
