"""Run one job from the command line and write or show its result.

    python -m thermolog list
    python -m thermolog run temp_range_on_day --tables hdfs:///data/telemetry \\
        --param day=2024-03-05 --out hdfs:///reports/range_2024_03_05

With ``spark-submit``, pass this module's package with ``--py-files`` and run
``-m thermolog`` through a small launcher, or call ``main()`` from one. The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
(including ``spark.checkpoint.dir``) are taken from the submit command.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from thermolog.plans import maintenance, models, sql_reports, store, streams, topics, upkeep

MODULES = [store, sql_reports, models, topics, maintenance, upkeep, streams]


def jobs() -> dict:
    """Every public job function ``(spark, base_dir, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def _parse_params(items: list[str]) -> dict:
    out = {}
    for item in items:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param expects key=value, got {item!r}")
        out[key] = int(value) if value.isdigit() else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="thermolog")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--param", action="append", default=[], help="job parameter key=value")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (inspect.getdoc(catalog[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in catalog:
        raise SystemExit(f"unknown job {args.job!r}; see `thermolog list`")
    spark = SparkSession.builder.appName(f"thermolog-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.tables, **_parse_params(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
