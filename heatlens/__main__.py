"""Command line: list the queries, or run one over a folder of tables.

    python -m heatlens list
    python -m heatlens run latest_heat /data/tables --out /data/out/latest --format parquet
    python -m heatlens run top_heat_titles /data/tables --show 10
"""

from __future__ import annotations

import argparse
import sys

from heatlens.plans.catalog import all_queries
from heatlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="heatlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    queries = all_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()[0:1]
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see 'python -m heatlens list'")
    spark = build_session(args.master)
    df = queries[args.name](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
