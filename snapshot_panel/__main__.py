"""Command line: run the panel jobs against a folder of landed tables.

    python -m snapshot_panel build    --tables DIR --out DIR
    python -m snapshot_panel refresh  --tables DIR --store DIR --out DIR [--max-pages N]
    python -m snapshot_panel run      --tables DIR --store DIR --out DIR [--max-pages N]
    python -m snapshot_panel resolve  --tables DIR
    python -m snapshot_panel pages    --tables DIR
    python -m snapshot_panel status   --tables DIR

``build`` rebuilds the panel and summary from the landed history; ``refresh``
first lands the newest pull's pages into ``--store``; ``run`` resolves dataset
ids from the newest catalog fetch and refreshes with the matching pages only.
The other commands print small reports. The Spark session comes from the
environment (spark-submit or a cluster's defaults).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from . import jobs
from .plans import refresh
from .plans.build import build_from_snapshots
from .sources import catalogs
from .sources.tables import read_table


def _history(spark: SparkSession, tables: str) -> dict:
    return {
        "hha_quality": read_table(spark, tables, "quality_history"),
        "hha_owners": read_table(spark, tables, "owner_history"),
        "hha_enrollments": read_table(spark, tables, "enrollment_history"),
    }


def _rebuild(spark: SparkSession, landed: dict, out: str) -> None:
    panel = build_from_snapshots(
        spark, landed["hha_quality"], landed.get("hha_owners"), landed.get("hha_enrollments"), out
    )
    print(f"panel: {panel.count()} rows written to {out}/panel; summary in {out}/panel_summary")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="snapshot_panel", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["build", "refresh", "run", "resolve", "pages", "status"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--store", help="snapshot store for landed pulls (refresh, run)")
    parser.add_argument("--out", help="output folder for panel and summary (build, refresh, run)")
    parser.add_argument("--max-pages", type=int, default=0, help="pages per request series, 0 = all")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"snapshot_panel {args.command}").getOrCreate()

    if args.command in ("build", "refresh", "run") and not args.out:
        parser.error("--out is required")
    if args.command in ("refresh", "run") and not args.store:
        parser.error("--store is required")

    if args.command == "build":
        _rebuild(spark, _history(spark, args.tables), args.out)
    elif args.command in ("refresh", "run"):
        pages = read_table(spark, args.tables, "api_pages")
        if args.command == "run":
            fetches = read_table(spark, args.tables, "catalog_fetches")
            newest = fetches.select(F.max("run_date")).scalar()
            resolved = catalogs.resolve_sources(
                read_table(spark, args.tables, "source_registry"), fetches.where(F.col("run_date") == newest)
            )
            wanted = resolved.select(F.col("key").alias("source_key"), "dataset_id", "run_date")
            skipped = pages.join(wanted, ["source_key", "dataset_id", "run_date"], "left_anti")
            for row in skipped.groupBy("source_key", "dataset_id", "run_date").count().collect():
                print(f"skipped {row['count']} stored responses of {row['source_key']} ({row['dataset_id']}): id not resolved")
            pages = pages.join(wanted, ["source_key", "dataset_id", "run_date"], "left_semi")
        landed = refresh.refresh_history(spark, pages, _history(spark, args.tables), args.store, args.max_pages)
        _rebuild(spark, landed, args.out)
    elif args.command == "resolve":
        jobs.resolve_sources(spark, args.tables).orderBy("run_date", "key").show(2**31 - 1, truncate=False)
    elif args.command == "pages":
        jobs.page_validation(spark, args.tables).orderBy("source_key", "request_key").show(2**31 - 1, truncate=False)
        jobs.header_collision_check(spark, args.tables).show(2**31 - 1, truncate=False)
    elif args.command == "status":
        jobs.snapshot_inventory(spark, args.tables).orderBy("key").show(2**31 - 1, truncate=False)


if __name__ == "__main__":
    main()
