"""Command line: run a pipeline or write one report.

    python -m sandgrid pipeline sales   --source /data/landed --out /data/clean
    python -m sandgrid pipeline rentals --source /data/landed --out /data/clean
    python -m sandgrid pipeline fx      --source /data/landed --out /data/exports
    python -m sandgrid report city_rent_summary --source /data/landed --out /data/reports
    python -m sandgrid pipeline sales   --source /data/exports/valuations.csv --out /data/clean
    python -m sandgrid list

Under ``spark-submit`` the session comes from the submit settings; run directly, a local session
is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sandgrid.jobs import fx, market, models, rentals, sales, stores, streams
from sandgrid.session import table_path

_JOB_MODULES = (sales, rentals, fx, market, stores, streams, models)
_HELPERS = {"scraped_listings", "staged_listings", "cleaned_listings", "listing_stream", "valuation_stream", "fx_wide"}


def reports() -> dict:
    """Every job of the form ``job(spark, source_dir) -> DataFrame``, by name."""
    found = {}
    for module in _JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def _delivery(source: str, name: str) -> str:
    return source if source.endswith(".csv") else table_path(source, name)


def _pipeline(spark: SparkSession, name: str, source: str, out: str) -> dict:
    if name == "sales":
        return sales.run_sales_pipeline(spark, _delivery(source, "valuations"), out)
    if name == "rentals":
        return rentals.run_rental_pipeline(spark, _delivery(source, "rent_listings"), out)
    if name == "fx":
        rows = fx.run_fx_history(spark, table_path(source, "fx_obs"), f"{out}/usd_monthly_fx")
        return {"usd_monthly_fx": f"{out}/usd_monthly_fx", "rows": str(rows)}
    raise SystemExit(f"unknown pipeline {name!r}; choose sales, rentals or fx")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sandgrid", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("pipeline", help="run a whole pipeline and write its tables")
    run.add_argument("name", choices=["sales", "rentals", "fx"])
    report = sub.add_parser("report", help="write one job's result as Parquet")
    report.add_argument("name")
    for p in (run, report):
        p.add_argument("--source", required=True, help="folder with the landed Parquet tables, or a headed .csv export")
        p.add_argument("--out", required=True, help="folder to write into")
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    spark = SparkSession.builder.appName(f"sandgrid-{args.command}-{args.name}").getOrCreate()
    if args.command == "pipeline":
        for table, path in _pipeline(spark, args.name, args.source, args.out).items():
            print(f"{table}\t{path}")
        return 0
    jobs = reports()
    if args.name not in jobs:
        raise SystemExit(f"unknown report {args.name!r}; see `python -m sandgrid list`")
    target = f"{args.out.rstrip('/')}/{args.name}"
    jobs[args.name](spark, args.source).write.mode("overwrite").parquet(target)
    print(f"{args.name}\t{target}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
