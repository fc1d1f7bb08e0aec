"""Run one report over a store folder and write it out.

    python -m varejo REPORT BASE_DIR OUT [--format parquet|csv] [--master URL]
    spark-submit --py-files varejo.zip -m varejo ...   (or a small launcher)

REPORT is the name of a function in ``varejo.plans.reports`` taking
``(spark, base_dir)``; ``python -m varejo --list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import reports


def report_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"] and name not in ("fact_of", "selection_of"):
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="varejo", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = report_names()
    if args.list:
        print("\n".join(names))
        return 0
    if not (args.report and args.base_dir and args.out) or args.report not in names:
        parser.error(f"give REPORT BASE_DIR OUT; REPORT is one of: {', '.join(names)}")
    from pyspark.sql import SparkSession

    from .session import RECOMMENDED_CONF
    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"varejo-{args.report}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    df = getattr(reports, args.report)(spark, args.base_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
