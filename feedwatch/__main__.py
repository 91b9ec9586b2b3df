"""Command line: list the jobs, or run one over a folder of feed tables.

    python -m feedwatch list
    python -m feedwatch run late_distributors --tables /data/feeds --show 20
    python -m feedwatch run daily_volume --tables /data/feeds --out /data/reports/daily_volume
    python -m feedwatch daily --tables /data/feeds --root /data/runs --as-of 2025-01-07
    python -m feedwatch daily --roster /data/roster.xlsx --deliveries-table feeds.deliveries --root /data/runs

``--out`` must not exist yet: results are never written over existing data.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedwatch.plans import jobs
from feedwatch.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedwatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the feed tables as Parquet")
    run.add_argument("--out", help="new folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    day = sub.add_parser("daily", help="run the daily check: late set, reminders, dispatch, audit, summary")
    day.add_argument("--tables", help="folder holding the feed tables as Parquet")
    day.add_argument("--roster", help="roster workbook, or folder of workbooks, instead of the roster table")
    day.add_argument("--sheet", default="Distributors", help="sheet of the roster workbooks")
    given = day.add_mutually_exclusive_group()
    given.add_argument("--deliveries", help="CSV file or folder of deliveries, instead of the delivery table")
    given.add_argument("--deliveries-table", help="catalog table of deliveries, instead of the delivery table")
    day.add_argument("--source-names", action="store_true",
                     help="workbook, CSV and catalog columns carry the source systems' names")
    day.add_argument("--root", required=True, help="folder for the run's payloads, audit log and summary")
    day.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default: today)")
    day.add_argument("--sla-days", type=int, default=3)
    day.add_argument("--mode", default="test", choices=["test", "production"])
    day.add_argument("--test-address", default=None, help="recipient of every message in test mode")
    day.add_argument("--endpoint", default=None, help="send for real to this webhook (default: dry run)")
    day.add_argument("--skip", nargs="*", default=[], help="distributor ids to leave out of this run")
    day.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    if args.command == "daily":
        if not args.tables and not (args.roster and (args.deliveries or args.deliveries_table)):
            parser.error("daily needs --tables, or both a roster and deliveries")
        return run_daily(args)
    todo = available_jobs()
    if args.command == "list":
        for name, fn in todo.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in todo:
        parser.error(f"unknown job {args.job!r}; see 'python -m feedwatch list'")
    spark = build_session(master=args.master)
    result = todo[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


def daily_inputs(spark, args) -> tuple:
    """Roster, deliveries and exemptions, each from where the arguments say; without tables nobody is exempt."""
    from feedwatch import schemas
    from feedwatch.sources import catalog, files, tables, workbook

    names = schemas.DELIVERY_SOURCE_NAMES if args.source_names else None
    if args.roster:
        roster = workbook.scan_roster_workbook(
            spark, args.roster, sheet=args.sheet,
            headers=schemas.ROSTER_SOURCE_NAMES if args.source_names else None).drop("source_file")
    else:
        roster = tables.roster(spark, args.tables)
    if args.deliveries:
        deliveries = files.scan_delivery_csv(spark, args.deliveries, rename=names)
    elif args.deliveries_table:
        deliveries = catalog.scan_table(spark, args.deliveries_table, rename=names)
    else:
        deliveries = tables.deliveries(spark, args.tables)
    exemptions = tables.exemptions(spark, args.tables) if args.tables else spark.createDataFrame([], schemas.EXEMPTIONS)
    return roster, deliveries, exemptions


def run_daily(args) -> int:
    import datetime as dt

    from feedwatch.operators.transport import WebhookTransport
    from feedwatch.plans import daily
    from feedwatch.policy import Policy, today

    extra = {"test_address": args.test_address} if args.test_address else {}
    policy = Policy(as_of=dt.date.fromisoformat(args.as_of) if args.as_of else today(),
                    sla_days=args.sla_days, mode=args.mode, skip=tuple(args.skip), **extra)
    spark = build_session(master=args.master)
    transport = WebhookTransport(args.endpoint) if args.endpoint else None
    summary = daily.daily_sla_run(*daily_inputs(spark, args), args.root, policy,
                                  dry_run=transport is None, transport=transport)
    summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
