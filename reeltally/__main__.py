"""Command line: run a job on a snapshot table, or write a query's result.

    python -m reeltally import  --landing DIR --table PATH
    python -m reeltally ingest  --landing DIR --table PATH [--staging DIR]
    python -m reeltally refresh --landing DIR --table PATH [--staging DIR]
    python -m reeltally backfill --landing DIR --table PATH [--staging DIR]
    python -m reeltally cycle   --landing DIR --table PATH [--staging DIR]
    python -m reeltally compact --table PATH
    python -m reeltally merge-landed --landing DIR --table PATH --quarantine DIR [--staging DIR]
    python -m reeltally remove-gone --landing DIR --table PATH [--staging DIR]
    python -m reeltally reattribute --landing DIR --table PATH [--staging DIR]
    python -m reeltally restore --landing DIR --table PATH --at 2024-06-25T01:30:00
    python -m reeltally query NAME --landing DIR --out PATH

Staging defaults to a folder under ``spark.checkpoint.dir``.  The session is
created with the recommended settings; pass Spark options with spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from datetime import datetime

from reeltally.plans import jobs, queries
from reeltally.plans.table import import_snapshot_export
from reeltally.session import build_session
from reeltally.sources.tables import Landing

QUERIES = {
    name: fn
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reeltally")
    parser.add_argument("command", choices=[
        "import", "ingest", "refresh", "backfill", "cycle", "compact", "merge-landed", "remove-gone", "reattribute",
        "restore", "query",
    ])
    parser.add_argument("name", nargs="?", help="query name for the 'query' command")
    parser.add_argument("--landing", help="folder of landed tables")
    parser.add_argument("--table", help="snapshot table path")
    parser.add_argument("--staging", default=None, help="staging root (shared storage)")
    parser.add_argument("--quarantine", help="where unusable pages are kept")
    parser.add_argument("--at", type=datetime.fromisoformat, help="moment to restore, in UTC")
    parser.add_argument("--out", help="output path for a query result (Parquet)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    spark = build_session()
    landing = Landing(spark, args.landing) if args.landing else None
    if args.command == "import":
        import_snapshot_export(spark, landing.snapshot_export_path, args.table)
    elif args.command == "ingest":
        jobs.ingest_daily(landing, args.table, args.staging)
    elif args.command == "refresh":
        jobs.refresh_recent(landing, args.table, args.staging)
    elif args.command == "backfill":
        jobs.backfill_missing(landing, args.table, args.staging)
    elif args.command == "cycle":
        jobs.daily_cycle(landing, args.table, args.staging)
    elif args.command == "compact":
        jobs.compact_snapshots(spark, args.table)
    elif args.command == "merge-landed":
        jobs.merge_landed_pages(landing, args.table, args.staging, args.quarantine)
    elif args.command == "remove-gone":
        jobs.remove_gone_videos(landing, args.table, args.staging)
    elif args.command == "reattribute":
        jobs.reattribute_playlists(landing, args.table, args.staging)
    elif args.command == "restore":
        jobs.restore_snapshots(landing, args.table, args.at)
    else:
        if args.name not in QUERIES:
            parser.error(f"unknown query {args.name!r}; choose from {sorted(QUERIES)}")
        QUERIES[args.name](spark, args.landing).write.mode("errorifexists").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
