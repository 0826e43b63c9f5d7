"""Command-line entry points for scheduled runs.

    python -m strata ingest-racing --lake URI --data-source NAME --file-date YYYY-MM-DD
    python -m strata build-reports --lake URI [--replace]
    python -m strata clean-lending --lake URI [--delivery-id ID]

Each command runs one pipeline on the lake rooted at ``--lake`` and prints
its summary rows. Any failing step fails the command with a non-zero exit.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.layout import Layout
from strata.plans import lending, racing


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest-racing", help="load all eight racing feeds of one run")
    ingest.add_argument("--lake", required=True)
    ingest.add_argument("--data-source", required=True)
    ingest.add_argument("--file-date", required=True)
    daily = sub.add_parser("daily-results", help="load one day's results and refresh its seasons' reports")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--data-source", required=True)
    daily.add_argument("--file-date", required=True)
    reports = sub.add_parser("build-reports", help="race results, then driver and team standings")
    reports.add_argument("--lake", required=True)
    reports.add_argument("--replace", action="store_true", help="replace existing standings")
    clean = sub.add_parser("clean-lending", help="clean customers, loans and accounts")
    clean.add_argument("--lake", required=True)
    clean.add_argument("--delivery-id", help="restartable load tagged with this delivery id")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata {args.command}").getOrCreate()
    lake = Layout.under(args.lake)
    if args.command == "ingest-racing":
        summary = racing.ingest_all(spark, lake, args.data_source, args.file_date)
    elif args.command == "daily-results":
        summary = racing.run_daily_results(spark, lake, args.data_source, args.file_date)
    elif args.command == "build-reports":
        racing.build_race_results(spark, lake)
        standings = racing.build_standings(spark, lake, mode="overwrite" if args.replace else "errorifexists")
        summary = None
        for name, df in standings.items():
            one = df.groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS row_count")
            summary = one if summary is None else summary.unionByName(one)
    elif args.delivery_id:
        summary = lending.load_lending_delivery(spark, lake, args.delivery_id)
    else:
        summary = lending.clean_lending_all(spark, lake)
    for row in summary.collect():
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
