"""Command line: run one report, or build the whole warehouse.

    python -m staylake list
    python -m staylake report top_listings /data/rental --show 20
    python -m staylake report popular_cities /data/rental --output /reports/popular_cities
    python -m staylake warehouse /data/rental /warehouse/rental
    python -m staylake warehouse jdbc:postgresql://host/rental /warehouse/rental --user reader

``report`` prints the first rows or writes the report as Parquet to a new
folder; ``warehouse`` runs the extract, raw, curated and presentation stages
into a warehouse root and prints the rows written per table.  Its source is a folder or a
database; the database password is read from the environment variable STAYLAKE_DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from staylake import jobs


def _reports() -> dict:
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == jobs.__name__
            and list(inspect.signature(f).parameters) == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staylake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name")
    rep.add_argument("source_dir")
    rep.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    rep.add_argument("--output", help="write the report as Parquet to this new folder")
    wh = sub.add_parser("warehouse", help="build landing, raw, curated and presentation layers")
    wh.add_argument("source", help="folder of Parquet tables, or JDBC URL")
    wh.add_argument("warehouse_root")
    wh.add_argument("--user", help="database user")
    wh.add_argument("--driver", help="class name of the JDBC driver")
    wh.add_argument("--cluster", action="store_true", help="use the large-cluster sizing profile")
    args = parser.parse_args(argv)

    reports = _reports()
    if args.command == "list":
        for name, fn in sorted(reports.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    from staylake.session import build_session
    spark = build_session(cluster=getattr(args, "cluster", False))
    if args.command == "report":
        if args.name not in reports:
            parser.error(f"unknown report {args.name}; see 'list'")
        df = reports[args.name](spark, args.source_dir)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0

    from staylake.plans.layers import SLICE_KEYS, Warehouse, run_all_layers
    from staylake.sources import jdbc, tables
    if args.source.startswith("jdbc:"):
        login = {"user": args.user, "driver": args.driver, "password": os.environ.get("STAYLAKE_DB_PASSWORD")}
        sources = {table: jdbc.jdbc_scan_evenly(spark, args.source, table, key, **login) for table, key in SLICE_KEYS.items()}
    else:
        sources = tables.read_tables(spark, args.source)
    for layer, table, rows in run_all_layers(sources, Warehouse.at(spark, args.warehouse_root)):
        print(f"{layer:13s} {table:24s} {rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
