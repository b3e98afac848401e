"""Run a job by name from the command line.

    python -m sensorium points_by_tenant_day /data/telemetry --out /data/out/points_by_tenant_day
    spark-submit --py-files sensorium.zip -m sensorium ...   (or a launcher calling main())

Jobs are the public functions of the ``sensorium.plans`` modules that take
``(spark, base_dir)``.  Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from sensorium.plans import activity, alarms, dn_points, history, keys, point_log, quality, registry, sensors, streams

MODULES = (dn_points, activity, keys, registry, point_log, alarms, quality, sensors, history, streams)


def jobs() -> dict:
    """Job name -> function, for every public ``(spark, base_dir)`` function."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    from sensorium.session import build_session

    available = jobs()
    parser = argparse.ArgumentParser(prog="sensorium", description="Run a telemetry job over stored tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("base_dir", help="folder with one Parquet dataset per table")
    parser.add_argument("--out", help="write the result as Parquet to this folder, which must not exist")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session()
    result = available[args.job](spark, args.base_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0
