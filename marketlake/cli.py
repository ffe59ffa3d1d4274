"""Command line: run one job over a raw folder.

    python -m marketlake monthly_revenue /data/raw
    python -m marketlake warehouse_build /data/raw --master local[8]
    spark-submit --py-files marketlake.zip marketlake/cli.py top_customers s3a://bucket/raw --output s3a://bucket/out/top

Without ``--output`` the result is shown (up to ``--rows`` rows); with it,
the result is written there as Parquet, replacing what was there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlake import jobs
from marketlake.plans import learning, recommend
from marketlake.session import build_session
from marketlake.streaming import ingest, order_fact, revenue


def available_jobs() -> dict:
    """Job name -> function taking (spark, raw_folder)."""
    found = {}
    for module in (jobs, learning, recommend, ingest, revenue, order_fact):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("build_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "raw_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="marketlake", description="Run a marketlake job over a raw folder.")
    parser.add_argument("job", choices=sorted(registry), metavar="job", help="job name, e.g. monthly_revenue")
    parser.add_argument("raw_dir", help="folder holding one Parquet file per raw table")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, help="initial shuffle width")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"marketlake-{args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    result = registry[args.job](spark, args.raw_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
