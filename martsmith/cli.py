"""Command line: run one job and save or show its result.

    spark-submit martsmith/cli.py refresh_marts --raw s3a://raw/dump --out s3a://marts
    python -m martsmith nation_yearly_revenue --raw /data/raw --save /data/reports/nation_yearly

The session comes from ``spark-submit`` (or a local default when run with
``python -m``); cluster settings such as ``spark.checkpoint.dir`` are passed
there, not here.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from martsmith import jobs
from martsmith.sources.s3 import apply_s3_options


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "write_processed"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martsmith", description="Run one martsmith job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--raw", required=True, help="folder holding the raw_* Parquet tables")
    parser.add_argument("--out", help="output root for jobs that write (marts, processed tables, streams)")
    parser.add_argument("--database", help="SQL database to publish marts in")
    parser.add_argument("--marts", nargs="+", metavar="MART", help="marts to refresh (all by default)")
    parser.add_argument("--processed", help="output root of the clean_* jobs, for reports to read cleaned tables from")
    parser.add_argument("--endpoint", help="address of an S3-compatible store for s3a:// folders")
    parser.add_argument("--save", help="write the job's result DataFrame here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    for option, name, value in (
        ("--database", "database", args.database),
        ("--marts", "only", args.marts),
        ("--processed", "processed_root", args.processed),
    ):
        if value is not None:
            if name not in params:
                parser.error(f"{args.job} takes no {option}")
            kwargs[name] = value
    builder = SparkSession.builder.appName(f"martsmith-{args.job}")
    if args.endpoint:
        builder = apply_s3_options(builder, endpoint=args.endpoint)
    spark = builder.getOrCreate()
    if args.out:
        for name in ("out_root", "work_root", "location_root"):
            if name in params:
                kwargs[name] = args.out
    result = fn(spark, args.raw, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
