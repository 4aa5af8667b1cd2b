"""Command line: run a report or a job against a folder of landed tables.

    python -m strata report monthly_avg_fare --root s3a://lake/raw --out s3a://lake/reports/q1
    python -m strata build-star --root s3a://lake/raw --out s3a://lake
    python -m strata refresh --landing s3a://lake/landing --lake s3a://lake --checkpoint s3a://lake/_refresh \\
        --zones s3a://lake/raw
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from strata.plans import analysis, assistant, corpus, dashboard, jobs
from strata.session import read_table
from strata.streaming.refresh import refresh_on_arrival

REPORT_MODULES = (analysis, dashboard, assistant, corpus, jobs)


def find_report(name: str):
    """The report function ``name`` of the plan modules (it takes a session and a root)."""
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run one report and write it as Parquet (or show it)")
    report.add_argument("name")
    report.add_argument("--root", required=True, help="folder of landed tables")
    report.add_argument("--out", help="Parquet folder for the result; shown on the console when omitted")
    star = sub.add_parser("build-star", help="write the trusted and refined layers")
    star.add_argument("--root", required=True)
    star.add_argument("--out", required=True, help="lake folder receiving trusted/ and refined/")
    refresh = sub.add_parser("refresh", help="rebuild the lake from newly landed days")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--checkpoint", required=True)
    refresh.add_argument("--zones", required=True, help="folder holding taxi_zones.parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "report":
        result = find_report(args.name)(spark, args.root)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    elif args.command == "build-star":
        jobs.build_refined_star(spark, args.root, args.out).show(truncate=False)
    elif args.command == "refresh":
        refresh_on_arrival(spark, args.landing, args.lake, args.checkpoint, read_table(spark, args.zones, "taxi_zones"))


if __name__ == "__main__":
    main()
