"""Run one job by name and write its result as parquet.

    python -m herdlake JOB TABLES_FOLDER OUTPUT_FOLDER [--master local[8]]

TABLES_FOLDER holds the tables as <name>.parquet; the result is written to
OUTPUT_FOLDER (replaced if present).  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from herdlake.plans import alarms, behavior, documents, summary, topic, streams

_MODULES = (behavior, alarms, documents, topic, summary, streams)


def jobs() -> dict:
    """Every job of the form job(spark, folder) in the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith(("_", "stream_"))
                    and params[:2] == ["spark", "root"]):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m herdlake", description="Run one herdlake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables or not args.output:
        parser.error(f"need a known job, a tables folder and an output folder ({len(available)} jobs; see --list)")
    from herdlake.session import build_session

    spark = build_session(args.master)
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
