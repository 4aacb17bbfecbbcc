"""Command line for the scheduled jobs.

    python -m starmart.cli daily --tables DIR --warehouse DIR --batch-date 2026-06-30
    python -m starmart.cli backfill --tables DIR --warehouse DIR

``daily`` runs the load of one batch into the warehouse at ``--warehouse``
(on top of the existing tables of ``--tables``) and exits
non-zero when the batch is refused or the load fails. ``backfill`` replays
every landed batch set-wise into a new warehouse. Both print a JSON summary.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from starmart.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    daily_p = sub.add_parser("daily", help="load one landed batch")
    daily_p.add_argument("--tables", required=True, help="folder with landed_users.parquet and the existing warehouse tables")
    daily_p.add_argument("--warehouse", required=True, help="warehouse folder (created on first use)")
    daily_p.add_argument("--batch-date", required=True, type=dt.date.fromisoformat)
    daily_p.add_argument("--as-of", type=dt.datetime.fromisoformat, help="default: the day after the batch, 00:00")
    daily_p.add_argument("--days-to-keep", type=int, default=3)
    fill_p = sub.add_parser("backfill", help="replay every landed batch into a new warehouse")
    fill_p.add_argument("--tables", required=True)
    fill_p.add_argument("--warehouse", required=True)
    for p in (daily_p, fill_p):
        p.add_argument("--master", default=None, help="Spark master; default: whatever spark-submit provides")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    from starmart.plans import daily
    from starmart.sources import tables

    if args.command == "backfill":
        wh = daily.load_history(daily.open_warehouse(spark, args.tables, args.warehouse), tables.landed_users(spark, args.tables))
        print(json.dumps({"command": "backfill", "loads": len(wh.loads(daily.FACT))}))
        return 0

    wh = daily.open_warehouse(spark, args.tables, args.warehouse)
    as_of = args.as_of or dt.datetime.combine(args.batch_date + dt.timedelta(days=1), dt.time())
    try:
        result = daily.run_daily_load(
            spark, wh, tables.landed_users(spark, args.tables), args.batch_date, as_of,
            files=tables.landing_files(spark, args.tables), days_to_keep=args.days_to_keep,
        )
    except Exception as exc:
        print(json.dumps({"command": "daily", "batch_date": str(args.batch_date), "status": "failed", "error": str(exc)}))
        return 1
    print(json.dumps({
        "command": "daily", "batch_date": str(result.batch_date), "status": result.status,
        "failed_checks": result.failed_checks, "audit_failures": result.audit_failures,
        "load_date": result.load_date and str(result.load_date), "expired": [str(d) for d in result.expired],
    }))
    return 0 if result.status == "loaded" else 2


if __name__ == "__main__":
    sys.exit(main())
