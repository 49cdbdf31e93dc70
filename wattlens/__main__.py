"""Command line: run one job over a folder of tables.

    python -m wattlens JOB DATA_DIR [--out OUT_DIR] [--show N] [--master URL]

JOB is a job function of ``wattlens.plans`` (for example ``run_daily_refresh``
or ``detect_segment_anomalies``). With ``--out`` the result is written there as
Parquet (jobs that keep side outputs or state also receive the folder).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import wattlens.plans
from wattlens.session import build_session
from wattlens.sources.sinks import write_table


def find_job(name: str):
    """The public job function called ``name`` in the ``wattlens.plans`` modules."""
    for info in pkgutil.iter_modules(wattlens.plans.__path__):
        module = importlib.import_module(f"wattlens.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"no job named {name!r} in wattlens.plans")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m wattlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", default=None, help="folder for the result (and side outputs)")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    job = find_job(args.job)
    takes_out = "out_dir" in inspect.signature(job).parameters
    result = job(spark, args.data_dir, args.out) if (args.out and takes_out) else job(spark, args.data_dir)
    if args.out:
        write_table(result, f"{args.out.rstrip('/')}/result")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
