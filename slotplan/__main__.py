"""Command line: run one job of the library over a folder of Parquet tables.

    python -m slotplan list
    python -m slotplan run serial_report --tables /data/drive --out /data/reports/serial
    python -m slotplan run density_ranking --tables /data/drive --show 20
    python -m slotplan drive /data/roster.csv --out /data/plan --copies 100 --capacity 100 --start 25/08/2021
    python -m slotplan campaigns --tables /data/drive --out /data/campaigns

With ``--out`` the result is written as Parquet (or CSV with ``--csv``), replacing any
earlier output; with ``--show`` the first rows are printed. ``drive`` plans a whole drive from
roster files, both with one shared queue and with one queue per city. ``campaigns`` plans every
valid campaign; run again into the same folder, it only makes what is missing or has changed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from slotplan.jobs import attendance, blocks, campaigns, checkins, drive, drive_jobs, roster, sites
from slotplan.session import build_session
from slotplan.sources import tables
from slotplan.sources.csv import write_csv

MODULES = (drive, checkins, campaigns, roster, blocks, attendance, sites)


def _jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m slotplan", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    run.add_argument("--show", type=int, default=0, help="print the first rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; spark-submit sets it otherwise")
    plan = sub.add_parser("drive", help="plan a drive from roster files")
    plan.add_argument("roster", help="CSV file, folder or glob with a header that names the columns")
    plan.add_argument("--out", required=True, help="folder for the reports, replaced on a rerun")
    plan.add_argument("--copies", type=int, default=drive_jobs.COPIES, help="copies of the roster to plan")
    plan.add_argument("--capacity", type=int, default=drive_jobs.CAPACITY, help="people a day, in all or per city")
    plan.add_argument("--start", default=drive_jobs.START, help="first day, as 25/08/2021 or 2021-08-25")
    plan.add_argument("--schedules", action="store_true", help="also write the day of every copy of every row")
    batch = sub.add_parser("campaigns", help="plan every valid campaign")
    batch.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    batch.add_argument("--out", required=True, help="folder for the reports, kept on a rerun")
    for command in (plan, batch):
        command.add_argument("--master", default=None, help="Spark master, as for run")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:34s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.command == "run" and args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    existing = SparkSession.getActiveSession()
    spark = build_session(args.master, f"slotplan-{args.job if args.command == 'run' else args.command}")
    if args.command == "run":
        _run(jobs[args.job](spark, args.tables), args)
    elif args.command == "campaigns":
        campaigns.run_campaigns(tables.employees(spark, args.tables), tables.campaigns(spark, args.tables), args.out)
    else:
        options = {"copies": args.copies, "capacity": args.capacity, "start": args.start}
        drive_jobs.run_roster_file(spark, args.roster, args.out, **options)
        if args.schedules:
            drive_jobs.run_serial_drive(spark, args.roster, f"{args.out}/serial-schedule", **options)
            drive_jobs.run_parallel_drive(spark, args.roster, f"{args.out}/parallel-schedule", **options)
    if existing is None:
        spark.stop()
    return 0


def _run(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        if args.csv:
            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    sys.exit(main())
