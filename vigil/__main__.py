"""Run a ready-made job from the command line.

    python -m vigil list
    python -m vigil <job> <tables_dir> <output_dir> [--master local[8]] [--profile cluster]
    python -m vigil detect <records> <alert_table> --checkpoint <dir> [--every "30 seconds"]

The job's result is written as Parquet to ``output_dir``. ``detect`` starts the
detection stream over landed records: with ``--every`` it runs until it is
stopped, without it processes what is new and ends. A restart with the same
checkpoint goes on where the last run stopped. Jobs are the
functions of ``vigil.plans`` taking ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vigil.plans import alerts, detection, pipelines, streams


def jobs() -> dict:
    """Every ready-made job by name."""
    found = {}
    for module in (detection, alerts, pipelines, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def detect(args: argparse.Namespace) -> int:
    """Run the detection stream until its input ends or it is stopped."""
    from vigil.session import build_session
    from vigil.streaming.detection import run_detection

    spark = build_session("vigil-detect", master=args.master, profile=args.profile)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    run_detection(spark, args.tables_dir, args.output_dir, args.checkpoint, trigger).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vigil", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output_dir", nargs="?", help="where the result is written as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--profile", default="default", choices=["default", "cluster"])
    parser.add_argument("--checkpoint", help="folder that remembers what the detection stream has processed")
    parser.add_argument("--every", help="time between the detection stream's micro-batches, such as '30 seconds'")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job == "detect":
        if not args.tables_dir or not args.output_dir or not args.checkpoint:
            parser.error("detect needs the records, the alert table and --checkpoint")
        return detect(args)
    if args.job not in available or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and an output folder (see 'list')")
    from vigil.session import build_session

    spark = build_session(f"vigil-{args.job}", master=args.master, profile=args.profile)
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
