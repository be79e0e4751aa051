"""Run one job over a folder of Parquet exports and show its result.

    python -m marketlake <job> <folder> [--rows N] [--master local[8]]
    python -m marketlake --list

Jobs are the functions of ``marketlake.jobs`` that take a session and a folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlake import jobs
from marketlake.session import build_session


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(master=args.master)
    table[args.job](spark, args.folder).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
