"""Run one report or job from the command line.

    python -m shoppulse dashboard_refresh /data/landed --date 2026-03-15 --show 5
    python -m shoppulse sale_detail_search /data/landed --keyword "red widget" --out /tables/search

The session's ``spark.checkpoint.dir`` (for example from spark-defaults) names
the shared folder that jobs write to.
"""

from __future__ import annotations

import argparse
import inspect

from shoppulse.plans import change_log, compaction, devices, jobs, orders, quality, reports, sales
from shoppulse.session import build_session

MODULES = (devices, orders, reports, change_log, sales, jobs, compaction, quality)


def available() -> dict:
    """Public functions of (spark, data_dir, ...) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, func in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(func) or func.__module__ != module.__name__:
                continue
            params = list(inspect.signature(func).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = func
    return found


def main(argv: list[str] | None = None) -> None:
    funcs = available()
    parser = argparse.ArgumentParser(prog="shoppulse", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(funcs))
    parser.add_argument("data_dir")
    parser.add_argument("--date")
    parser.add_argument("--keyword")
    parser.add_argument("--offset", type=int)
    parser.add_argument("--size", type=int)
    parser.add_argument("--after", type=int, help="last line id of the page before")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    func = funcs[args.report]
    accepted = inspect.signature(func).parameters
    options = {k: v for k, v in vars(args).items() if k in accepted and k not in ("spark", "data_dir") and v is not None}
    spark = build_session(args.master)
    result = func(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
