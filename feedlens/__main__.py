"""Run one job from the command line.

    python -m feedlens JOB TABLES_DIR [--out PATH] [name=value ...]

Parameters are passed by name; values that look like dates (YYYY-MM-DD),
integers or decimals are converted.  Without ``--out`` the first rows are
shown; with it the result is written as Parquet.  The session comes from
``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import re
import sys
from datetime import date


def _value(text: str):
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return date.fromisoformat(text)
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def jobs() -> dict:
    from feedlens.plans import analytics, etl, experiments, forecasts, reports, streams

    found = {}
    for module in (analytics, etl, experiments, forecasts, reports, streams):
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedlens", description="Run one feedlens job.")
    parser.add_argument("job", help="job name, for example feed_daily_metrics")
    parser.add_argument("tables_dir", help="folder holding feed_actions.parquet and the other tables")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; choose from: {', '.join(sorted(available))}")
    kwargs = {}
    for item in args.params:
        name, sep, text = item.partition("=")
        if not sep:
            parser.error(f"parameter {item!r} is not name=value")
        kwargs[name] = _value(text)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
