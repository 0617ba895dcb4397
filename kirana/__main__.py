"""Command line: list the jobs, or run one over a data folder.

    python -m kirana list
    python -m kirana run revenue_by_status /data/shop --out /data/reports/revenue --format parquet
    python -m kirana run count_orders /data/shop --show 20

A run uses ``spark.checkpoint.dir`` from the environment's Spark settings
for jobs that write; ``--master`` picks the cluster (default: the one
``spark-submit`` or the environment provides, else local).
"""

from __future__ import annotations

import argparse
import sys

from kirana.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kirana")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here (a new folder)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:38} {doc}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m kirana list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from kirana.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"kirana-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        getattr(writer, args.format)(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
