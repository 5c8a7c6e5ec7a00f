"""Run one job over a folder of tables and write its result as Parquet.

    python -m mailsift JOB TABLES_DIR OUTPUT [--master local[8]]
    spark-submit --py-files mailsift.zip -m mailsift ...   (or any launcher running this module)

JOB is the name of a job in ``mailsift.plans`` (for example
``sentiment_by_sender``); ``python -m mailsift --list`` prints them all.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from mailsift.plans import enrich, ingest, labels, reports, streams, text
from mailsift.session import build_session

MODULES = (reports, text, ingest, enrich, labels, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and [k for k, v in sig.parameters.items()
                         if v.default is inspect.Parameter.empty] == ["spark", "tables_dir"]
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mailsift", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"mailsift-{args.job}", master=args.master)
    available[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
