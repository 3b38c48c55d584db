"""Command line for scheduled runs.

    python -m pitchline update  TABLES_DIR [--out DIR] [--previous DIR]
                                                                 one run from landed pages; with
                                                                 the previous run's folder, only
                                                                 newer load batches are parsed
    python -m pitchline refresh TABLES_DIR [--tables a b ...]     rebuild chosen warehouse tables
    python -m pitchline export  TABLES_DIR [--out DIR]            write the CSV reports
    python -m pitchline run     JOB TABLES_DIR [--out DIR]        any job, its rows written as Parquet

The session comes from the environment (spark-submit or a configured builder); outputs go
to ``--out`` or, by default, to a new run folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from pitchline.plans import queries
from pitchline.sources.store import Store


SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
#: Pages compress about 16 to 1, so this much of a file is as much text as other tables have in a usual split.
PAGE_SPLIT = "8m"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitchline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("update", "refresh", "export"):
        p = sub.add_parser(name)
        p.add_argument("tables_dir")
        p.add_argument("--out")
        if name == "refresh":
            p.add_argument("--tables", nargs="*")
        if name == "update":
            p.add_argument("--previous")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pitchline-{args.command}").getOrCreate()
    if not spark.sparkContext.getConf().contains(SPLIT_CONF):
        spark.conf.set(SPLIT_CONF, PAGE_SPLIT)
    store = Store(spark, args.out)
    now = dt.datetime.now().replace(microsecond=0)
    if args.command == "update":
        previous = Store(spark, args.previous) if args.previous else None
        log = queries.update_warehouse(spark, args.tables_dir, store=store, run_time=now, previous=previous)
    elif args.command == "refresh":
        log = queries.refresh_warehouse(spark, args.tables_dir, tables=args.tables, store=store, run_time=now)
    elif args.command == "export":
        log = queries.export_reports(spark, args.tables_dir, store=store)
    else:
        job = getattr(queries, args.job, None)
        if job is None or args.job.startswith("_") or not callable(job):
            parser.error(f"unknown job {args.job}")
        log = store.write(job(spark, args.tables_dir), args.job)
    log.show(truncate=False)
    print(f"written below {store.root}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
