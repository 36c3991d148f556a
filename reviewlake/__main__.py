"""Run one job from the command line.

    python -m reviewlake list
    python -m reviewlake run report_rating_by_state /data/reviews --out /out/rating_by_state
    python -m reviewlake run top_reviewers /data/reviews --show 20

``run`` reads the feed's tables from the given folder, runs the job, and writes its result as
Parquet to ``--out`` (replacing it) or prints ``--show`` rows. Session settings come from
``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewlake.plans import analytics, exploration, history, layers, products, quality, streams

MODULES = [exploration, layers, history, quality, analytics, products, streams]


def jobs() -> dict:
    """Every ``job(spark, tables_dir)`` defined in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reviewlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet, replacing it")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"reviewlake {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
