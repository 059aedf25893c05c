"""Incremental merge of arriving ledger batches into the clean posting table.

A batch is the set of ledger rows that arrived on one calendar day (by
loaded_at). Batches are applied in date order; each is upserted by txn_id:
an unseen txn_id is inserted, a seen one is left unchanged, rows without a
business time are skipped. The last committed batch date is recorded after
every commit, so a stopped run resumes after it, and re-applying a batch is
harmless because the anti-join on txn_id makes it a no-op. The last committed
day is applied again on every run, since more of its rows may have arrived.

Several consecutive days may be merged in one commit (`days_per_commit`):
insert-if-unseen gives the same table whether the days go one by one or
together, as long as the earliest arrival of a txn_id wins within a commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.plans.loads import LEDGER_COLUMNS, clean_ledger_rows
from vaultline.session import work_dir
from vaultline.sources.tables import read_or_none, read_table

# A first load of years of arrivals commits a quarter at a time: same table, far fewer commits.
BACKFILL_DAYS_PER_COMMIT = 92


def last_committed(spark: SparkSession, state_dir: str) -> dt.date | None:
    """The arrival date of the last committed batch, or None before the first."""
    marker = read_or_none(spark, f"{state_dir}/committed")
    if marker is None:
        return None
    row = marker.agg(F.max("batch_date")).first()
    return row[0] if row else None


def merge_batch_range(spark: SparkSession, rows: DataFrame, target_dir: str) -> None:
    """Upsert ledger rows (one or more arrival days) into the target by txn_id."""
    first_arrival = Window.partitionBy("txn_id").orderBy("loaded_at")
    clean = (clean_ledger_rows(rows)
             .withColumn("_n", F.row_number().over(first_arrival)).where(F.col("_n") == 1).drop("_n")
             .select(*LEDGER_COLUMNS).persist())
    try:
        dates = [r[0] for r in clean.select("txn_date").distinct().collect()]
        if not dates:
            return
        existing = read_or_none(spark, target_dir)
        new = clean
        if existing is not None:
            new = clean.join(existing.where(F.col("txn_date").isin(dates)).select("txn_id"), "txn_id", "left_anti")
        new.hint("rebalance", "txn_date").write.mode("append").partitionBy("txn_date").parquet(target_dir)
    finally:
        clean.unpersist()


def run_incremental_merge(spark: SparkSession, source_dir: str, target_dir: str, state_dir: str,
                          days_per_commit: int = 1, stop_after_commits: int | None = None) -> int:
    """Apply every pending arrival-day batch, resuming after the last committed one.

    Returns the number of commits made. `stop_after_commits` stops early (as a
    scheduler would between runs); the next call resumes where it stopped.
    """
    ledger = read_table(spark, source_dir, "ledger").withColumn("_day", F.to_date("loaded_at"))
    done = last_committed(spark, state_dir)
    pending = ledger if done is None else ledger.where(F.col("_day") >= F.lit(done))
    days = sorted(r[0] for r in pending.select("_day").distinct().collect())
    commits = 0
    for i in range(0, len(days), max(1, int(days_per_commit))):
        if stop_after_commits is not None and commits >= stop_after_commits:
            break
        chunk = days[i:i + days_per_commit]
        rows = pending.where(F.col("_day").between(F.lit(chunk[0]), F.lit(chunk[-1]))).drop("_day")
        merge_batch_range(spark, rows, target_dir)
        spark.createDataFrame([(chunk[-1],)], "batch_date date").write.mode("append").parquet(f"{state_dir}/committed")
        commits += 1
    return commits


def ledger_incremental_merge_job(spark: SparkSession, source_dir: str,
                                 days_per_commit: int = BACKFILL_DAYS_PER_COMMIT) -> DataFrame:
    """Merge all arrival-day batches of `source_dir` into a fresh target and return it."""
    w = work_dir(spark, "ledger_incremental_merge")
    run_incremental_merge(spark, source_dir, f"{w}/postings", f"{w}/state", int(days_per_commit))
    return spark.read.parquet(f"{w}/postings").select(*LEDGER_COLUMNS)
