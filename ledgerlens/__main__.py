"""Run one named job from the command line.

    python -m ledgerlens <job> <data_dir> [--out PATH] [--show N]

The job reads ``<data_dir>/<table>.parquet``. With ``--out`` the result is
written there as Parquet; otherwise its first ``--show`` rows are printed.
``python -m ledgerlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlens.plans import jobs


def job_names() -> list[str]:
    """Public functions of ``ledgerlens.plans.jobs`` taking ``(spark, data_dir)``."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run a ledgerlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"give a job ({', '.join(names[:5])}, ...) and a data folder; --list shows all jobs")
    spark = (
        SparkSession.builder.appName(f"ledgerlens-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
