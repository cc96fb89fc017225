"""Command line: run the build or any query over a folder of raw extracts.

    python -m orderlens list
    python -m orderlens build DATA_DIR OUT_DIR
    python -m orderlens run QUERY DATA_DIR [--show N] [--output PATH --format parquet|json|csv]

The session comes from ``orderlens.session.get_spark`` (``--master`` to choose
one); on a cluster, submit with ``spark-submit -m orderlens`` equivalents or
call the same functions from a job script.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs():
    from orderlens.plans import jobs

    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description="Marketplace order and experiment analytics on Spark.")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available queries")
    build = sub.add_parser("build", help="validate and write the curated tables and dashboard artifacts")
    build.add_argument("data_dir")
    build.add_argument("out_dir")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--output", default=None, help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0

    from orderlens.session import get_spark

    spark = get_spark("orderlens", args.master)
    if args.command == "build":
        from orderlens.plans.pipeline import build_curated_tables

        build_curated_tables(spark, args.data_dir, args.out_dir).show(truncate=False)
        return 0
    if args.query not in jobs:
        print(f"unknown query {args.query!r}; see 'python -m orderlens list'", file=sys.stderr)
        return 2
    result = jobs[args.query](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
