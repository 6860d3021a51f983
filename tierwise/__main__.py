"""Command line: ``python -m tierwise`` (or the same module through
``spark-submit``).

    python -m tierwise run TABLES OUT [--jdbc-url URL] [--jdbc-table NAME]
        The full scoring run: member CSV snapshots and histories, range
        summary rows, totals line and statuses under OUT.

    python -m tierwise run-catalog ACTIVITY_TABLE OUT --weights-url URL --summary-url URL
        The same run on a catalog table, with weights from a database.
        --option KEY=VALUE (repeatable) is passed to both connections.

    python -m tierwise job NAME TABLES OUT [--format parquet|csv]
        Any named job of tierwise.jobs (or tierwise.streaming.jobs), its
        result written to OUT.

TABLES is a folder holding member_activity.parquet, weight_config.parquet
and, for some jobs, brand_shards.parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tierwise import jobs
from tierwise.sinks.files import CSV_WRITE_OPTIONS
from tierwise.streaming import jobs as stream_jobs


def _named_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tierwise", description="Engagement scoring and tiering on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="score, tier and publish every subject")
    run.add_argument("tables")
    run.add_argument("out")
    run.add_argument("--jdbc-url", default=None)
    run.add_argument("--jdbc-table", default="range_summary")
    run.add_argument("--brand-id", type=int, default=61)
    run.add_argument("--sharding-id", type=int, default=47)
    run.add_argument("--run-id", default=None, help="reuse to resume a stopped run")
    cat = sub.add_parser("run-catalog", help="the same run on a catalog table and databases")
    cat.add_argument("activity_table")
    cat.add_argument("out")
    cat.add_argument("--weights-url", required=True)
    cat.add_argument("--weights-table", default="weight_config")
    cat.add_argument("--summary-url", required=True)
    cat.add_argument("--summary-table", default="range_summary")
    cat.add_argument("--brand-id", type=int, default=61)
    cat.add_argument("--sharding-id", type=int, default=47)
    cat.add_argument("--run-id", default=None, help="reuse to resume a stopped run")
    cat.add_argument("--option", action="append", default=[], metavar="KEY=VALUE")
    job = sub.add_parser("job", help="run one named job and write its result")
    job.add_argument("name", choices=sorted(_named_jobs()))
    job.add_argument("tables")
    job.add_argument("out")
    job.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tierwise").getOrCreate()
    if args.command == "run":
        url = args.jdbc_url or jobs.LOCAL_SUMMARY_DB
        results = jobs.engagement_run(
            spark, args.tables, args.out, url, args.jdbc_table, args.brand_id, args.sharding_id, args.run_id
        )
        print(f"published {results.count()} member results to {args.out}")
        return 0
    if args.command == "run-catalog":
        options = dict(o.split("=", 1) for o in args.option)
        rows = jobs.catalog_engagement_run(
            spark, args.activity_table, args.weights_url, args.weights_table, args.summary_url, args.summary_table,
            args.out, args.brand_id, args.sharding_id, args.run_id, options, options,
        )
        print(f"the summary table holds {rows.count()} rows; files are in {args.out}")
        return 0
    df = _named_jobs()[args.name](spark, args.tables)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
