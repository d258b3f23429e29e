"""Run one churnkit job from the command line.

    python -m churnkit nightly_churn_refresh /data/landed/2025-07-01 --as-of 2025-06-30

    spark-submit --py-files churnkit.zip --conf spark.checkpoint.dir=<shared folder> \
        churnkit/__main__.py nightly_churn_refresh /data/landed/2025-07-01

The job's result is written below the work folder by the job itself (for the
jobs that persist results); ``--show N`` also prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from churnkit.plans import (backtesting, eda, event_windows, faults, insights, kpis, loads, modeling_data, quality, reports,
                            restatements, retention, revenue, scoring, snapshots, staging, training)
from churnkit.session import build_session
from churnkit.streaming import kpis as stream_kpis
from churnkit.streaming import requests as stream_requests
from churnkit.streaming import tickets as stream_tickets
from churnkit.streaming import usage as stream_usage

MODULES = (staging, kpis, reports, eda, snapshots, quality, loads, faults, modeling_data,
           training, scoring, backtesting, retention, restatements, revenue, insights, event_windows, stream_usage, stream_tickets, stream_kpis, stream_requests)


def jobs() -> dict:
    """Every public job taking ``(spark, source_dir, ...)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "source_dir"]
                    and str(sig.return_annotation) == "DataFrame"
                    and all(p.default is not p.empty for p in list(sig.parameters.values())[2:])):
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(
        prog="churnkit", description=__doc__.splitlines()[0],
        epilog="jobs: " + ", ".join(sorted(available)))
    parser.add_argument("job", choices=sorted(available), metavar="JOB",
                        help="name of the job to run (listed below)")
    parser.add_argument("source_dir", help="folder of landed raw tables")
    parser.add_argument("--as-of", help="as-of date (YYYY-MM-DD) for jobs that take one")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    fn = available[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = build_session(f"churnkit-{args.job}")
    result = fn(spark, args.source_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
