"""Run one job from the command line.

    python -m hearth JOB FOLDER [--output PATH] [--show N] [--master URL]

FOLDER holds the feed tables (houses.parquet, house_sales.parquet, ...). The
job's result is shown, or written as Parquet to PATH with --output.
"""

from __future__ import annotations

import argparse
import inspect

from hearth.plans import (
    cycle, features, ingest, models, neighbourhood, prep, reports, runs, star, training, trials)
from hearth.session import build_session
from hearth.streaming import sales

MODULES = (cycle, features, ingest, models, neighbourhood, prep, reports, runs, star, training, trials, sales)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if names[:2] == ["spark", "folder"] and not extra_required:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m hearth", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
