"""Command line: run one job over a tables folder and write or show its result.

    python -m bucketeer list
    python -m bucketeer run hot_bucket_detection /data/tables --out /data/reports/hot --format parquet
    python -m bucketeer run full_pipeline /data/tables --show 20

The session comes from ``spark-submit`` when there is one; otherwise a local
session is built (``--master``, default ``local[*]``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bucketeer.plans import log_jobs, store_jobs, stream_jobs, topology_jobs, trace_jobs, tuple_jobs, write_jobs

JOB_MODULES = (store_jobs, tuple_jobs, log_jobs, topology_jobs, trace_jobs, write_jobs, stream_jobs)


def jobs() -> dict:
    """Every public function of (spark, tables folder) in the job modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bucketeer")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m bucketeer list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from bucketeer.session import build_session

    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=60)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
