"""Run one ready-made query and write its result as Parquet.

    python -m tessera.plans exam.exam_cube_report /data/tables /results/cube

The query is named ``<module>.<function>`` inside ``tessera.plans``; the output folder must
not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import sys


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera.plans")
    parser.add_argument("query",
                        help="module.function in tessera.plans, e.g. route.route_global_totals")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="Parquet folder for the result")
    args = parser.parse_args(argv if argv is not None else sys.argv[1:])
    module_name, _, function_name = args.query.partition(".")
    query = getattr(importlib.import_module(f"tessera.plans.{module_name}"), function_name)

    from tessera.session import build_session
    spark = build_session(f"tessera-{function_name}")
    try:
        query(spark, args.tables_dir).write.parquet(args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
