"""Run one job from the command line and store or show its result.

    python -m capstan forecast.capacity_forecast_job /data/landing
    python -m capstan bom.bom_items_job /data/landing --table spare_parts.bom_items

The job is named as ``<module>.<function>`` inside :mod:`capstan.plans`,
:mod:`capstan.streaming` or :mod:`capstan.sources`, and takes ``(spark, source_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from capstan.operators.tables import ensure_database, replace_table
from capstan.session import build_session

PACKAGES = ("capstan.plans", "capstan.streaming", "capstan.sources")


def resolve(name: str):
    module, _, function = name.rpartition(".")
    for package in PACKAGES:
        try:
            found = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(found, function):
            return getattr(found, function)
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="capstan", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. bom.bom_items_job")
    parser.add_argument("source_dir", help="folder with one <table>.parquet per landing table")
    parser.add_argument("--table", help="store the result as this table (db.name)")
    parser.add_argument("--show", type=int, default=20, help="rows to print otherwise")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"capstan {args.job}")
    result = resolve(args.job)(spark, args.source_dir)
    if args.table:
        if "." in args.table:
            ensure_database(spark, args.table.split(".")[0])
        replace_table(result, args.table)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
