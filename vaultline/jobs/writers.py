"""Writing results as partitioned Parquet tables, restartably.

* `write_report` writes the two-date report into the partition of its date
  pair (`opening=.../closing=...`), replacing only that pair on a re-run.
* `write_month_end_partitions` writes one partition per month end and skips
  month ends already written, so a stopped run resumes where it stopped.
* `write_daily_snapshots` writes one partition per day, resumes from the
  first unwritten day, and `days=` re-runs chosen days, replacing only them.

Partition discovery uses Spark's own file listing of the target, so the same
code runs on a cluster's shared storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.time import as_date, days as day_list, month_ends
from vaultline.plans.report import DEFAULT_CLOSING, DEFAULT_OPENING, deposit_report
from vaultline.plans.series import customer_month_end_positions, daily_balance_snapshots, month_end_report_series
from vaultline.sources.tables import Tables, load_tables, read_or_none


def written_values(spark: SparkSession, target: str, column: str) -> set:
    """Partition values already present under `target` (empty when it does not exist)."""
    written = read_or_none(spark, target)
    return set() if written is None else {r[0] for r in written.select(column).distinct().collect()}


def overwrite_partitions(df: DataFrame, target: str, *cols: str) -> None:
    """Write the partitions that df has rows for, leaving all others as they are."""
    (df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(target))


def write_report(spark: SparkSession, source_dir: str, target: str, opening=DEFAULT_OPENING, closing=DEFAULT_CLOSING,
                 end_of_day: bool = False) -> None:
    """Write the report of one date pair into its own partition of `target`."""
    o, c = as_date(opening), as_date(closing)
    rep = deposit_report(load_tables(spark, source_dir), o, c, end_of_day=end_of_day)
    overwrite_partitions(rep.withColumn("opening", F.lit(o)).withColumn("closing", F.lit(c)),
                          target, "opening", "closing")


def write_month_end_partitions(spark: SparkSession, tables: Tables, target: str, first_month, last_month,
                               build: Callable[[Tables, object, object], DataFrame]) -> list:
    """Write `build(tables, first, last)` per month end, skipping month ends already written.

    Pending month ends are computed in one plan (contiguous runs share one
    ledger pass) and written with dynamic partition overwrite. Returns the
    month ends written by this run.
    """
    done = written_values(spark, target, "month_end")
    pending = [e for e in month_ends(first_month, last_month) if e not in done]
    if not pending:
        return []
    runs, start = [], pending[0]
    for a, b in zip(pending, pending[1:] + [None]):
        nxt = (a + dt.timedelta(days=1)).replace(day=28) + dt.timedelta(days=4)
        nxt = nxt.replace(day=1) - dt.timedelta(days=1)
        if b != nxt:
            runs.append((start, a))
            start = b
    for lo, hi in runs:
        overwrite_partitions(build(tables, lo, hi), target, "month_end")
    return pending


def write_customer_month_end_positions(spark: SparkSession, source_dir: str, target: str,
                                       first_month, last_month) -> list:
    return write_month_end_partitions(spark, load_tables(spark, source_dir), target, first_month, last_month,
                                      customer_month_end_positions)


def write_month_end_report_series(spark: SparkSession, source_dir: str, target: str,
                                  first_month, last_month) -> list:
    return write_month_end_partitions(spark, load_tables(spark, source_dir), target, first_month, last_month,
                                      month_end_report_series)


def write_daily_snapshots(spark: SparkSession, source_dir: str, target: str, from_day, to_day,
                          days: Sequence | None = None) -> list:
    """Write end-of-day snapshots partitioned by day.

    Without `days`, resumes from the first day of the range not yet written.
    With `days`, recomputes exactly those days, replacing only their partitions.
    """
    t = load_tables(spark, source_dir)
    if days:
        chosen = sorted({as_date(d) for d in days})
        for d in chosen:
            overwrite_partitions(daily_balance_snapshots(t, d, d), target, "day")
        return chosen
    done = written_values(spark, target, "day")
    pending = [d for d in day_list(from_day, to_day) if d not in done]
    if not pending:
        return []
    overwrite_partitions(daily_balance_snapshots(t, pending[0], pending[-1]).where(
        F.col("day").isin(pending)), target, "day")
    return pending
