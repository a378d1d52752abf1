"""Run one job from the command line: ``python -m rehome <module>:<job> <data_dir> [--show N]``.

``<module>`` is relative to the package, for example
``plans.staffing:remap_desired_locations``. The job's result is computed in
full and its row count printed; ``--show`` also prints the first rows.
With ``spark-submit``, pass this file as the application and the same
arguments after it.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rehome", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function relative to the package, e.g. plans.staffing:merge_skill_lists")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"rehome.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"rehome {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
