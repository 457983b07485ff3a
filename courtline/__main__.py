"""Run one job from the command line.

    python -m courtline bookmaker_miss_report /path/to/tables --show 40
    python -m courtline prepare_odds /path/to/tables --out /path/to/prepared_odds

Without ``--out`` the result is printed; with it, the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from courtline import jobs
from courtline.session import get_spark


def job_names() -> list[str]:
    """Public jobs: functions of ``courtline.jobs`` taking (spark, base_dir, ...)."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = get_spark(f"courtline-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
