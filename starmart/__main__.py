"""Command line: build the warehouse or run any query over a staging folder.

    python -m starmart list
    python -m starmart build STAGING_DIR WAREHOUSE_DIR [--format csv] [--corrected] [--database DB]
    python -m starmart run QUERY STAGING_DIR [--output PATH] [--show N]

Under spark-submit the cluster's session is used; otherwise a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import jobs
from starmart.plans.catalog import publish_catalog
from starmart.plans.warehouse import build_warehouse, publish_views, table_row_counts
from starmart.session import local_session
from starmart.sources.feeds import open_feeds


def query_names() -> list[str]:
    """Every query job of ``starmart.plans.jobs``: public functions of (spark, staging_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        needed = [n for n, p in signature.parameters.items() if p.default is p.empty]
        if needed == ["spark", "staging_dir"] and signature.return_annotation in (
                "DataFrame", DataFrame):
            names.append(name)
    return sorted(names)


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    build = sub.add_parser("build", help="build and write the star schema")
    build.add_argument("staging_dir")
    build.add_argument("warehouse_dir")
    build.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the feeds")
    build.add_argument("--corrected", action="store_true", help="build the corrected variant")
    build.add_argument("--database", help="also publish the tables and reports in this lasting database")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("staging_dir")
    run.add_argument("--output", help="write the result as Parquet to this path instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    spark = _session()
    if args.command == "build":
        wh = build_warehouse(spark, open_feeds(spark, args.staging_dir, args.format), args.warehouse_dir,
                             corrected=args.corrected)
        publish_views(wh)
        if args.database:
            publish_catalog(wh, args.database)
        table_row_counts(wh).show(truncate=False)
        return 0
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; see 'python -m starmart list'")
    result = getattr(jobs, args.query)(spark, args.staging_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
