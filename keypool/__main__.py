"""Run a batch job from the command line.

    python -m keypool JOB FOLDER [--out PATH] [--format parquet|csv] [--master URL]
                     [--start DAY --end DAY] [--services 60,89,...]
                     [--held N] [--quota N] [--cutover DAY] [--bad-dates skip|fail]

FOLDER holds the five input tables.  Without ``--out`` the result is printed;
with it, the result is written to PATH, which must not exist yet.  The window, package
and capacity options are passed to the jobs that use them.  ``python -m
keypool --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from dataclasses import replace

from keypool.config import DEFAULT_CAPACITY, DEFAULT_RULES
from keypool.plans.registry import batch_jobs
from keypool.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="python -m keypool", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("folder", nargs="?", help="folder holding the five input tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", help="Spark master URL; defaults to the environment's")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first day of the window (yyyy-mm-dd)")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="last day of the window (yyyy-mm-dd)")
    parser.add_argument("--services", help="comma-separated listed package ids")
    parser.add_argument("--held", type=int, help="keys currently held")
    parser.add_argument("--quota", type=int, help="contracted key quota")
    parser.add_argument("--cutover", type=dt.date.fromisoformat, help="first day of the second period")
    parser.add_argument(
        "--bad-dates", choices=("skip", "fail"), default="skip", help="skip or fail on malformed request dates"
    )
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not args.job or not args.folder:
        parser.error("JOB and FOLDER are required")
    rules = replace(
        DEFAULT_RULES,
        **{k: v for k, v in (("start", args.start), ("end", args.end)) if v is not None},
        **({"service_ids": tuple(int(x) for x in args.services.split(","))} if args.services else {}),
        bad_dates=args.bad_dates,
    )
    cap = replace(
        DEFAULT_CAPACITY,
        **{k: v for k, v in (("held", args.held), ("quota", args.quota), ("cutover", args.cutover)) if v is not None},
    )
    job = jobs[args.job]
    accepted = inspect.signature(job).parameters
    options = {k: v for k, v in (("rules", rules), ("cap", cap)) if k in accepted}
    spark = build_session(f"keypool {args.job}", master=args.master)
    result = job(spark, args.folder, **options)
    if args.out:
        # The output location must not exist yet: nothing is written over.
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
