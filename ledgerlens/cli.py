"""Command line for the scheduled jobs and for running a query into Parquet.

    python -m ledgerlens.cli generate STORE --users 50 --seed 1
    python -m ledgerlens.cli monitor STORE --run-ts 2026-06-01T00:00:00
    python -m ledgerlens.cli watch STORE 2026-05-31
    python -m ledgerlens.cli load-feeds FEED_DIR STORE
    python -m ledgerlens.cli incremental FEED_DIR STORE
    python -m ledgerlens.cli query DATA_DIR OUT_DIR MODULE.FUNCTION
"""

from __future__ import annotations

import argparse
import importlib
from datetime import date, datetime, timezone

from ledgerlens.session import build_session
from ledgerlens.sources.store import TableStore


def run_time(text: str | None) -> datetime:
    """The run time given as ISO text, or the current UTC time in whole seconds."""
    return datetime.fromisoformat(text) if text else datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    gen = sub.add_parser("generate", help="generate users and transactions into a store")
    gen.add_argument("store")
    gen.add_argument("--users", type=int, default=50)
    gen.add_argument("--seed", type=int, default=0)
    mon = sub.add_parser("monitor", help="daily monitoring run of one rule over a store")
    mon.add_argument("store")
    mon.add_argument("--run-ts", default=None, help="ISO time; defaults to now (UTC)")
    mon.add_argument("--rule", default="rolling_volume_30d", help="rule name, see jobs.monitoring.RULES")
    load = sub.add_parser("load-feeds", help="all-or-nothing load of user_feed and txn_feed")
    load.add_argument("feed_dir")
    load.add_argument("store")
    day = sub.add_parser("day", help="load the valid rows of both feeds, then run all rules over the merged store")
    day.add_argument("feed_dir")
    day.add_argument("store")
    day.add_argument("--run-ts", default=None, help="ISO time; defaults to now (UTC)")
    watch = sub.add_parser("watch", help="report a day's transactions far above what their users usually move")
    watch.add_argument("store")
    watch.add_argument("day", type=date.fromisoformat)
    inc = sub.add_parser("incremental", help="append new feed transactions and upsert changed alerts")
    inc.add_argument("feed_dir")
    inc.add_argument("store")
    inc.add_argument("--run-ts", default=None, help="ISO time; defaults to now (UTC)")
    q = sub.add_parser("query", help="run a query function of ledgerlens.jobs and write its result")
    q.add_argument("data_dir")
    q.add_argument("out_dir")
    q.add_argument("function", help="for example monitoring.rule_rolling_volume")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "generate":
        from ledgerlens.jobs.synthetic import run_generate_monitoring_data
        from ledgerlens.plans.synthetic import generate_users
        users = generate_users(spark, args.users, args.seed)
        run_generate_monitoring_data(spark, users, TableStore(spark, args.store), seed=args.seed).show()
    elif args.command == "monitor":
        from ledgerlens.jobs.monitoring import RULES, run_monitoring
        counts = run_monitoring(spark, TableStore(spark, args.store), run_time(args.run_ts), RULES[args.rule]())
        print(f"processed {counts.rows_processed} transactions; flagged {counts.rows_flagged}")
    elif args.command == "load-feeds":
        from ledgerlens.jobs.loading import run_load_feeds
        for row in run_load_feeds(spark, args.feed_dir, TableStore(spark, args.store)):
            print(row.asDict())
    elif args.command == "day":
        from ledgerlens.jobs.daily import run_daily
        for line in run_daily(spark, args.feed_dir, TableStore(spark, args.store), run_time(args.run_ts)):
            print(f"{line.table}: received {line.received}, rejected {line.rejected}, inserted {line.inserted}")
    elif args.command == "watch":
        from ledgerlens.jobs.watch import run_watch
        print(f"{run_watch(TableStore(spark, args.store), args.day).count()} unusual transactions")
    elif args.command == "incremental":
        from ledgerlens.jobs.incremental import run_incremental_monitoring
        print(run_incremental_monitoring(spark, args.feed_dir, TableStore(spark, args.store), run_time(args.run_ts)))
    else:
        module, func = args.function.rsplit(".", 1)
        job = getattr(importlib.import_module(f"ledgerlens.jobs.{module}"), func)
        job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
