"""Command-line entry point, for ``spark-submit`` or ``python -m ordersmith``.

    python -m ordersmith extract    --out ROOT --base-url URL [--page-size 100]
    python -m ordersmith ingest     --tables DIR --out ROOT [--run-id N]
    python -m ordersmith enrich     (--tables DIR | --raw ROOT) --interim ROOT
    python -m ordersmith synthesize --tables DIR --interim ROOT [--target-rows 10000]
    python -m ordersmith publish    --tables DIR --processed ROOT [--source auto] [--as-of DATE]
    python -m ordersmith load       --tables DIR --warehouse ROOT [--full-refresh] [--source auto] [--as-of ...]
    python -m ordersmith crawl      --tables DIR --out ROOT --warehouse ROOT [--run-id N] [--as-of DATE]
    python -m ordersmith report     NAME --tables DIR --out PATH

The session comes from ``spark-submit`` (or a local one when run directly);
``spark.checkpoint.dir`` must name a folder every executor can reach. The as-of
date is today (UTC) unless given. ``load`` starts from the warehouse tables in
the folder of tables if there are any, else from empty ones.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from ordersmith.session import prepare


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ordersmith", description="Order analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    e = sub.add_parser("extract", help="page through the REST collections and write raw snapshots")
    e.add_argument("--out", required=True)
    e.add_argument("--base-url")
    e.add_argument("--transport", default="http")
    e.add_argument("--page-size", default="100")

    ing = sub.add_parser("ingest", help="rebuild a recorded crawl run as raw snapshots")
    ing.add_argument("--tables", required=True)
    ing.add_argument("--out", required=True)
    ing.add_argument("--run-id", type=int)

    for name, help_text in (("enrich", "write a new enriched order dataset"), ("synthesize", "write a new synthetic dataset")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--tables", required=name == "synthesize")
        s.add_argument("--interim", required=True)
        if name == "synthesize":
            s.add_argument("--target-rows", type=int, default=10_000)
        else:
            s.add_argument("--raw", help="root of written snapshots to read instead of the raw tables")

    pub = sub.add_parser("publish", help="build both analytics tables and publish them as one snapshot")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--processed", required=True)

    load = sub.add_parser("load", help="upsert (or fully refresh) the warehouse tables")
    load.add_argument("--tables", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--full-refresh", action="store_true")

    chain = sub.add_parser("crawl", help="take a recorded crawl run all the way to the warehouse")
    chain.add_argument("--tables", required=True)
    chain.add_argument("--out", required=True)
    chain.add_argument("--warehouse", required=True)
    chain.add_argument("--run-id", type=int)

    for s in (pub, load):
        s.add_argument("--source", default="auto", choices=("auto", "synthetic", "enriched"))
    for s in (pub, load, chain):
        s.add_argument("--as-of", help="YYYY-MM-DD; today by default")

    rep = sub.add_parser("report", help="run one query and write its result as Parquet")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    return p


def _warehouse(spark: SparkSession, root: str, tables_dir: str):
    """The warehouse under ``root``, seeded from the stored warehouse tables where there are any."""
    from ordersmith.session import path_exists
    from ordersmith.sources.tables import read_table
    from ordersmith.sources.warehouse import Warehouse

    names = ("warehouse_customers", "warehouse_orders")
    return Warehouse(spark, root, *[read_table(spark, tables_dir, n) if path_exists(spark, f"{tables_dir}/{n}.parquet") else None for n in names])


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = prepare(spark or SparkSession.builder.appName(f"ordersmith-{args.command}").getOrCreate())
    if args.command == "extract":
        from ordersmith.plans.crawl import extract_all

        options = {"transport": args.transport, "page_size": args.page_size}
        if args.base_url:
            options["base_url"] = args.base_url
        result = {"snapshots": extract_all(spark, options, args.out)}
    elif args.command == "ingest":
        from ordersmith.plans.crawl import run_ingest

        result = {"snapshots": [r.asDict() for r in run_ingest(spark, args.tables, args.out, args.run_id).collect()]}
    elif args.command == "enrich":
        from ordersmith.plans.enrichment import write_enriched_dataset

        if not (args.tables or args.raw):
            raise SystemExit("enrich needs --tables or --raw")
        result = write_enriched_dataset(spark, args.tables, args.interim, args.raw)
    elif args.command == "synthesize":
        from ordersmith.plans.scaleout import write_synthetic_dataset

        result = write_synthetic_dataset(spark, args.tables, args.interim, args.target_rows)
    elif args.command == "publish":
        from ordersmith.plans.loading import publish_analytics

        rows = publish_analytics(spark, args.tables, args.processed, args.source, args.as_of).collect()
        result = {"tables": [r.asDict() for r in rows]}
    elif args.command == "load":
        from ordersmith.plans.loading import full_refresh_load, load_analytics

        wh = _warehouse(spark, args.warehouse, args.tables)
        if args.full_refresh:
            result = {"tables": [r.asDict() for r in full_refresh_load(spark, args.tables, wh, args.source, args.as_of).collect()]}
        else:
            result = load_analytics(spark, args.tables, wh, args.source, args.as_of).summary()
    elif args.command == "crawl":
        from ordersmith.plans.chain import crawl_to_warehouse
        from ordersmith.sources.tables import read_table

        pages, users = (read_table(spark, args.tables, name) for name in ("api_pages", "users"))
        wh = _warehouse(spark, args.warehouse, args.tables)
        result = crawl_to_warehouse(pages, users, args.out, wh, args.run_id, args.as_of).summary()
    else:
        from ordersmith.catalog import QUERIES

        if args.name not in QUERIES:
            raise SystemExit(f"unknown query {args.name!r}; choose one of {', '.join(sorted(QUERIES))}")
        df = QUERIES[args.name](spark, args.tables)
        df.write.mode("errorifexists").parquet(args.out)
        result = {"query": args.name, "out": args.out}
    print(json.dumps(result, default=str))
    return result
