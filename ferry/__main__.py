"""Run one named job from the command line.

    python -m ferry JOB ROOT [--master local[*]] [--checkpoint-dir DIR] [--show N | --write PATH]
    python -m ferry --list

JOB is a job name from ``ferry.plans`` (for example ``bill_of_materials`` or ``audit_summary``);
ROOT is the folder holding the source tables. Without ``--write`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ["bom", "audits", "conform", "counts", "trees", "interchange", "migration", "blobs", "views",
                "mutations"]


def list_jobs() -> list[tuple[str, str]]:
    """``(name, first line of its description)`` for every job taking ``(spark, root)``."""
    import inspect

    jobs = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"ferry.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                jobs.append((name, (fn.__doc__ or "").strip().split("\n")[0]))
    return sorted(jobs)


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"ferry.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ferry", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and written tables")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", default=None, help="write the result as Parquet to this path instead")
    args = parser.parse_args(argv)
    if args.list:
        for name, doc in list_jobs():
            print(f"{name:28s} {doc}")
        return 0
    if not args.job or not args.root:
        parser.error("JOB and ROOT are required")

    from ferry.session import build_session

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"ferry-{args.job}", args.shuffle_partitions, extra)
    result = find_job(args.job)(spark, args.root)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
