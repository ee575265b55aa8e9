"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m tidewatch list
    python -m tidewatch run merchant_order_counts --tables /data/monitor --out /data/out/counts
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewatch.plans import inquiries, logs, orders, pages, people, streams, text, watchdesk

PLAN_MODULES = (orders, logs, text, people, pages, streams, watchdesk, inquiries)


def jobs() -> dict:
    """Every public function of the plan modules taking ``(spark, folder)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv`` and list the jobs or run one; returns the exit code."""
    parser = argparse.ArgumentParser(prog="tidewatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    run.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    found = jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            print(f"{name}\t{(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'python -m tidewatch list'")
    from tidewatch.session import build_session

    spark = build_session(f"tidewatch-{args.job}", args.master)
    result = found[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
