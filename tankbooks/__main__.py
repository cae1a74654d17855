"""Run one report over a folder of tables and write the result.

    spark-submit --py-files tankbooks.zip tankbooks/__main__.py daily_summary /data/books /data/out/ds
    python -m tankbooks daily_summary /data/books /tmp/daily_summary --local
    python -m tankbooks list

The session comes from ``spark-submit`` (or a local one with ``--local``); the
result is written as Parquet (or CSV / JSON with ``--format``), replacing any
previous output at that path.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tankbooks.plans import reports, streams
from tankbooks.plans.books import TypedBooks


def available() -> list[str]:
    names = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
             and getattr(getattr(reports, n), "__module__", "") == reports.__name__]
    names += [n for n in ("stream_journal_ingest", "stream_tank_level", "stream_daily_summary")]
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tankbooks", description="Run one report and write it.")
    parser.add_argument("report", help="report name, e.g. daily_summary; 'list' shows them all")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--typed", help="folder of typed tables written by ingest_all_job, read in place of the exports")
    parser.add_argument("--local", action="store_true", help="use a local session")
    args = parser.parse_args(argv)
    if args.report == "list":
        print("\n".join(available()))
        return 0
    if args.typed and args.report.startswith("stream_"):
        parser.error("streaming reports read exports only")
    if args.report not in available() or not args.folder or not args.output:
        parser.error("give a known report, a folder and an output path")
    if args.local:
        from tankbooks.session import local_session

        spark = local_session()
    else:
        spark = SparkSession.builder.appName(f"tankbooks-{args.report}").getOrCreate()
    fn = getattr(reports, args.report, None) or getattr(streams, args.report)
    source = TypedBooks(spark, args.typed, args.folder) if args.typed else args.folder
    writer = fn(spark, source).write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
