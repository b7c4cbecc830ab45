"""Command line: run a report or a pipeline over a folder of Parquet tables.

    python -m tidewater list
    python -m tidewater report top_category_by_revenue --tables /data/tables --out /data/out/top_category
    python -m tidewater retail-pipeline --tables /data/tables --lake /data/lake
    python -m tidewater flower-pipeline --tables /data/tables --warehouse /data/warehouse
    python -m tidewater food-statistics --tables /data/tables --reports /data/reports
"""

from __future__ import annotations

import argparse
import sys

from tidewater.plans import corpus, flowers, food, rental, retail

MODULES = (rental, retail, food, flowers, corpus)


def reports() -> dict:
    """Every ``<name>_job(spark, tables_dir)`` in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                name = attr[:-4] if attr != "food_statistics_job" else attr
                found[name] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    rp = sub.add_parser("retail-pipeline")
    rp.add_argument("--tables", required=True)
    rp.add_argument("--lake", required=True)
    fp = sub.add_parser("flower-pipeline")
    fp.add_argument("--tables", required=True)
    fp.add_argument("--warehouse", required=True)
    fs = sub.add_parser("food-statistics")
    fs.add_argument("--tables", required=True)
    fs.add_argument("--reports", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0

    from tidewater.session import build_session, read_table

    spark = build_session()
    if args.command == "report":
        # refuses an existing --out folder rather than replacing it
        reports()[args.name](spark, args.tables).write.parquet(args.out)
    elif args.command == "retail-pipeline":
        retail.run_retail_pipeline(spark, args.tables, args.lake).show(truncate=False)
    elif args.command == "flower-pipeline":
        flowers.run_flower_pipeline(spark, args.tables, args.warehouse).show(truncate=False)
    elif args.command == "food-statistics":
        food.run_food_statistics(read_table(spark, args.tables, "food_records"), args.reports)
    return 0


if __name__ == "__main__":
    sys.exit(main())
