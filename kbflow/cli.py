"""Run a job over a folder of tables and write its result.

    python -m kbflow.cli --master yarn entry_search_documents /lake/catalogue /lake/out/docs

Each job reads the ``<table>.parquet`` inputs it needs from the tables
folder; the result is written as parquet to the output folder (which must
not exist yet).  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kbflow.plans import catalogue, events, exports, text, topics, typed

_MODULES = (catalogue, exports, typed, topics, text, events)


def jobs() -> dict[str, object]:
    """Every job of the plan modules: public functions taking ``(spark, tables_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="kbflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--master", help="Spark master URL (default: the session's configuration)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error(f"usage: JOB TABLES_DIR OUTPUT with JOB one of: {', '.join(sorted(available))}")
    from kbflow.session import build_session
    spark = build_session(f"kbflow-{args.job}", master=args.master)
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
