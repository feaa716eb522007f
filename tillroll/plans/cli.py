"""Command line: the batch run, publishing, reports, the stream, or one query.

    python -m tillroll check-manifest --tables DIR --out DIR
    python -m tillroll clean-and-analyse --tables DIR --out DIR
    python -m tillroll publish --out DIR --database NAME
    python -m tillroll reports --database NAME
    python -m tillroll stream --landing DIR --state DIR [--files-per-trigger N] [--running TABLE ...]
    python -m tillroll query NAME --tables DIR [--show N]

Under spark-submit the session comes from the submission (master, executors,
``spark.checkpoint.dir``); run directly, it is a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillroll.plans import batch, jobs
from tillroll.sources import tables
from tillroll.streaming.ingest import RUNNING_TABLES, ExportStream

QUERIES = sorted(
    name
    for name, value in vars(jobs).items()
    if callable(value) and not name.startswith("_") and value.__module__ == jobs.__name__
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description="Invoice-line cleaning and sales analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("check-manifest", help="reconcile delivered export files with the manifest")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("clean-and-analyse", help="clean the lines and write every output table")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("publish", help="register the written outputs as catalog tables")
    p.add_argument("--out", required=True)
    p.add_argument("--database", required=True)
    p.add_argument("--location")

    p = sub.add_parser("reports", help="run the eight reports over published tables")
    p.add_argument("--database", required=True)

    p = sub.add_parser("stream", help="clean the export files that have landed, then stop")
    p.add_argument("--landing", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--files-per-trigger", type=int, default=16)
    p.add_argument("--running", nargs="*", default=[], choices=RUNNING_TABLES)

    p = sub.add_parser("query", help="run one query over a tables folder and show its rows")
    p.add_argument("name", choices=QUERIES)
    p.add_argument("--tables", required=True)
    p.add_argument("--show", type=int, default=20, help="rows to print (the query itself is not limited)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    if args.command == "check-manifest":
        exported = tables.invoice_lines(spark, args.tables)
        batch.check_manifest(tables.export_files(spark, args.tables), exported, f"{args.out}/_manifest_problems").show(
            truncate=False
        )
    elif args.command == "clean-and-analyse":
        lines = tables.raw_lines(spark, args.tables)
        batch.clean_and_analyse(spark, lines, args.out).show(truncate=False)
        batch.write_sales_raw(lines, args.out)
    elif args.command == "publish":
        batch.publish_run(spark, args.out, args.database, args.location).show(truncate=False)
    elif args.command == "reports":
        batch.sql_reports(spark, args.database).show(200, truncate=False)
    elif args.command == "stream":
        stream = ExportStream(
            spark, args.landing, args.state, files_per_trigger=args.files_per_trigger, running=tuple(args.running)
        ).run()
        stream.cleaning_log().show(truncate=False)
    elif args.command == "query":
        getattr(jobs, args.name)(spark, args.tables).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
