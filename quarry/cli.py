"""Run a job by name: ``spark-submit quarry/__main__.py run <job> <input> <output>``.

Most jobs read their tables from the folder ``<input>``; jobs named ``*_from_*``
read raw CSV or text files there.  The result is written to ``<output>``
(Parquet unless ``--format`` says otherwise).  Scheduled jobs keep their progress
and tables under ``--root``: pass the same folder each time to add only what is new.
"""

from __future__ import annotations

import argparse
import inspect

from quarry.plans import (
    accounts,
    hotspots,
    incident_patterns,
    incident_records,
    incidents,
    passengers,
    probes,
    prose,
    stations,
    tally,
    weather,
    weather_checks,
)
from quarry.session import build_session
from quarry.streaming import incident_counts
from quarry.streaming import jobs as streaming_jobs

_MODULES = (
    incidents, incident_patterns, incident_records, stations, weather, weather_checks, tally, prose, passengers, probes,
    accounts, hotspots, streaming_jobs, incident_counts,
)


def available_jobs() -> dict:
    """Functions of the job modules that turn ``(spark, <input>)`` into a DataFrame, table readers aside.

    ``root`` is the only further argument a job may require.
    """
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith(("_", "read_")) or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            reads_input = [p.name for p in params[:2]] in (["spark", "data_dir"], ["spark", "path"])
            if reads_input and signature.return_annotation == "DataFrame" and _required(params[2:]) <= {"root"}:
                found[name] = fn
    return found


def _required(params: list[inspect.Parameter]) -> set[str]:
    return {p.name for p in params if p.default is inspect.Parameter.empty}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("input", help="folder of the tables, or of the raw files")
    run.add_argument("output")
    run.add_argument("--root", help="folder where a scheduled job keeps its progress and tables")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs:
        parser.error(f"no job named {args.job}; see quarry list")
    root = inspect.signature(jobs[args.job]).parameters.get("root")
    if args.root and root is None:
        parser.error(f"{args.job} takes no --root")
    if not args.root and root is not None and root.default is inspect.Parameter.empty:
        parser.error(f"{args.job} needs --root")

    spark = build_session(master=args.master, app_name=f"quarry-{args.job}")
    result = jobs[args.job](spark, args.input, **({"root": args.root} if args.root else {}))
    result.write.mode("overwrite").format(args.format).save(args.output)
