"""Command-line runner: list the jobs, or run one and write its result as Parquet.

    python -m quayside list
    python -m quayside run visitor_stats --input /data/inputs --output /data/visitor_stats

A job is any public function of the modules in ``MODULES`` that takes ``(spark, base_dir)``.  The session
comes from ``spark-submit`` or is built locally.
"""

from __future__ import annotations

import argparse
import inspect

from quayside.plans import changes, journeys, sales, streams, traffic, warehouse

MODULES = (traffic, sales, changes, journeys, warehouse, streams)
HELPERS = {"app_log", "lines", "orders", "payments", "dimensions", "routed", "snapshot_cells",
           "enriched_pairs", "order_wide_rows", "changes", "both_logs"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in HELPERS or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if required == ["spark", "base_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quayside")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding the input tables")
    run.add_argument("--output", required=True, help="folder to write the result to (Parquet)")
    run.add_argument("--mode", default="errorifexists", help="save mode for the result")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    from quayside.session import build_session
    spark = build_session(f"quayside-{args.job}")
    registry[args.job](spark, args.input).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
