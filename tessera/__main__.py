"""Run one job from the command line and store its result as Parquet.

    python -m tessera plans.retail_kpis.kpi_yoy_flat /data/raw /data/out/yoy
    python -m tessera plans.calls.calls_busiest_week /data/raw /data/out/week --arg year=2019

The job is named by its module path under ``tessera``; it receives the
session and the raw-table folder, plus any ``--arg name=value`` keyword
arguments (integers and dates written as YYYY-MM-DD are converted).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from tessera.session import build_session


def _value(text: str):
    for convert in (int, float, dt.date.fromisoformat):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one tessera job and write its result.")
    parser.add_argument("job", help="module path and function, e.g. plans.retail_kpis.kpi_yoy_flat")
    parser.add_argument("folder", help="folder holding the raw Parquet tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--arg", action="append", default=[], help="keyword argument name=value")
    args = parser.parse_args(argv)
    module_path, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tessera.{module_path}"), func_name)
    kwargs = dict((k, _value(v)) for k, v in (a.split("=", 1) for a in args.arg))
    spark = build_session()
    job(spark, args.folder, **kwargs).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
