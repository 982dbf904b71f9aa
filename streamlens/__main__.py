"""Run a job from the command line.

    python -m streamlens list
    python -m streamlens run JOB TABLE_FOLDER OUTPUT [--format parquet] [--master local[8]]

The session must name a shared ``spark.checkpoint.dir`` (for example in
spark-defaults.conf or with ``--conf``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from streamlens.jobs import catalogue
from streamlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.cmd == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    existing = SparkSession.getActiveSession()
    spark = build_session(master=args.master, app_name=f"streamlens-{args.job}")
    jobs[args.job](spark, args.tables).write.mode("errorifexists").format(args.format).save(args.output)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
