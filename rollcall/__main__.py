"""Run one job over a table folder and print (or save) its result.

    python -m rollcall type_distribution /data/crawl
    python -m rollcall missing_id_ranges /data/crawl --out /data/reports/gaps
    python -m rollcall --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rollcall.plans import approx, audit, ingest, reports, responses, storage, stored_reports, suite, upkeep
from rollcall.streaming import jobs as streaming

MODULES = [reports, stored_reports, audit, approx, responses, ingest, storage, upkeep, suite, streaming]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and "DataFrame" in str(sig.return_annotation):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="table folder")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing table folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rollcall-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
