"""Command-line runner: ``python -m h2olake <job> <input folder> [--show N | --output PATH]``.

Runs one job over a folder of input tables on the session ``spark-submit``
or the local master provides, then prints the first rows or writes the
result as Parquet.
"""

from __future__ import annotations

import argparse

from h2olake.plans import ingest, medallion, merge, network, quality, refresh, reports, shipments, storage, surveillance
from h2olake.session import build_session
from h2olake.streaming import landing, measurements

JOB_MODULES = (medallion, reports, quality, ingest, refresh, storage, merge, shipments, network, surveillance, landing, measurements)


def jobs() -> dict:
    """Every job of the library by name: functions named ``<name>_job`` taking (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    """Parses the command line, runs one job and prints or writes its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="h2olake", description="Run a drinking-water quality job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", default=None, help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
