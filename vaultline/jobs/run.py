"""Command line: run a named job over a folder of source tables.

    python -m vaultline.jobs.run deposit_report /data/bank --out /data/reports/deposit_report
    python -m vaultline.jobs.run deposit_report /data/bank --opening 2024-06-30 --closing 2023-12-31 --table /data/reports
    python -m vaultline.jobs.run customer_positions_as_of /data/bank --set d=2024-03-31
    python -m vaultline.jobs.run list

--set gives any parameter of the job's plan, as text or JSON. Without --out the first rows are shown. With --table the report is written
into the partition of its date pair; dates left out are the report's defaults.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from vaultline.jobs.writers import write_report
from vaultline.queries import QUERIES


def parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE; values that are JSON (numbers, true, lists, objects) are read as such, others are text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("name", help="job name, or 'list'")
    ap.add_argument("source", nargs="?", help="folder holding the source tables")
    ap.add_argument("--out", help="write the result as Parquet here (overwrite)")
    ap.add_argument("--table", help="deposit_report only: report table folder, one partition per date pair")
    ap.add_argument("--opening")
    ap.add_argument("--closing")
    ap.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE")
    ap.add_argument("--rows", type=int, default=40)
    args = ap.parse_args(argv)
    if args.name == "list":
        for n, f in sorted(QUERIES.items()):
            print(f"{n:40s} {(inspect.getdoc(f) or '').splitlines()[0] if inspect.getdoc(f) else ''}")
        return
    spark = SparkSession.builder.appName(f"vaultline-{args.name}").getOrCreate()
    parameters = dict(args.set) | {k: v for k, v in (("opening", args.opening), ("closing", args.closing)) if v}
    if args.name == "deposit_report" and args.table:
        write_report(spark, args.source, args.table, **parameters)
        return
    df = QUERIES[args.name](spark, args.source, **parameters)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
