"""Command line: build the archive from raw files, and query it by date range.

Run with ``python -m heatspell`` or ``spark-submit`` on this module; the
session comes from the usual Spark configuration (master, checkpoint folder).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from heatspell.operators import records
from heatspell.params import EpisodeRule
from heatspell.plans import archive_jobs
from heatspell.sources import archive_store


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="heatspell", description=__doc__)
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build-archive", help="build the episode archive from gzip observation files")
    b.add_argument("--root", required=True, help="folder holding 1.0/1.0/YYYY/MM/<batch>/*.gz")
    b.add_argument("--output", required=True, help="archive folder to write")
    b.add_argument("--station", action="append", help="keep only this station (repeatable)")
    b.add_argument("--warm", type=float, default=25.0, help="a day is warm at this maximum or more")
    b.add_argument("--tropical", type=float, default=30.0, help="a day is tropical at this maximum or more")
    b.add_argument("--min-days", type=int, default=5, help="least observed days in an episode")
    b.add_argument("--min-tropical", type=int, default=3, help="least tropical days in an episode")
    b.add_argument("--refresh", action="store_true", help="rebuild even if a matching build exists")

    q = sub.add_parser("query", help="records wholly inside an optional date range")
    q.add_argument("--archive", required=True)
    q.add_argument("--from", dest="start", help="first day, yyyy-MM-dd (inclusive)")
    q.add_argument("--to", dest="end", help="last day, yyyy-MM-dd (inclusive)")
    q.add_argument("--json-out", help="write the records as JSON lines into this folder")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "query":
        # Refuse a bad range before any session or data is touched.
        records.check_range(args.start, args.end)
    spark = SparkSession.builder.appName("heatspell").getOrCreate()
    if args.command == "build-archive":
        rule = EpisodeRule(args.warm, args.tropical, args.min_days, args.min_tropical)
        archive = archive_jobs.archive_once(
            spark, args.root, args.output, stations=args.station, rule=rule, refresh=args.refresh
        )
        print(f"archive at {args.output}: {archive.count()} records")
    else:
        found = records.records_between(
            archive_store.read_records(spark, args.archive), args.start, args.end
        )
        if args.json_out:
            archive_store.export_records_json(found.drop("position"), args.json_out)
            print(f"records written to {args.json_out}")
        else:
            found.orderBy("position").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
