"""Command line: run one job over a folder of landed tables.

    python -m shelfwise <job> <source_dir> [--tables DIR] [--show N] [--output PATH] [--explain]

``<job>`` is a job name such as ``transform_reviews`` or ``refresh_marts``
(any ``<name>_job`` function of the plan and streaming modules).  The result
is shown, or written as Parquet to ``--output``.  Jobs that write tables put
them under the session's checkpoint folder (``spark.checkpoint.dir``), or in the
lasting folder ``--tables``.  For ``incremental_load_<entity>`` the source is the
landing folder of CSV files; run it again to load what has landed since.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["shelfwise.plans.transforms", "shelfwise.plans.load", "shelfwise.plans.marts",
           "shelfwise.plans.reports", "shelfwise.plans.checks", "shelfwise.plans.recommend",
           "shelfwise.plans.readers", "shelfwise.plans.catalogue", "shelfwise.plans.daily",
           "shelfwise.streaming.daily_counts", "shelfwise.streaming.incremental"]


def find_job(name: str):
    for module_name in MODULES:
        fn = getattr(importlib.import_module(module_name), f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--tables", help="shared folder that keeps published tables from run to run")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan of the result")
    args = parser.parse_args(argv)
    from shelfwise.session import TABLES_SETTING, build_session
    spark = build_session(args.master)
    if args.tables:
        spark.conf.set(TABLES_SETTING, args.tables)
    result = find_job(args.job)(spark, args.source_dir)
    if args.explain:
        result.explain("formatted")
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
