"""Streaming ingestion of ledger postings.

Postings land as Parquet files (`ledger*.parquet` in a landing folder). Three
restartable streams consume them:

* `run_dedup_stream` appends each posting once to a clean posting table
  partitioned by txn_date. Every micro-batch is de-duplicated and anti-joined
  against the partitions of the dates it touches, so re-deliveries arriving
  at any later time, and batches replayed after a failure, add nothing.
* `run_daily_stream` does the same and then recomputes the daily counts of
  exactly the dates the batch touched, overwriting only those partitions:
  late postings update the earlier days they belong to.
* `run_latest_balance_stream` upserts the latest posting per (account,
  currency) into a current-balance table, rewriting only the slots (hashed
  groups of lines) that a batch touches.

Every stream uses the available-now trigger by default: it processes what
has landed, in micro-batches, then stops; run it again to continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.money import bucket
from vaultline.functions.text import clean_code
from vaultline.functions.time import posting_order
from vaultline.plans.loads import LEDGER_COLUMNS, clean_ledger_rows
from vaultline.session import work_dir
from vaultline.sources.schemas import LEDGER
from vaultline.sources.tables import read_or_none


def landing_glob(source_dir: str) -> str:
    """Ledger files landing in a folder: `<dir>/ledger*.parquet`."""
    return f"{source_dir.rstrip('/')}/ledger*.parquet"


def posting_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _append_new_postings(batch: DataFrame, target_dir: str) -> list:
    """Append the batch's unseen postings; return the txn_dates it touched."""
    spark = batch.sparkSession
    clean = clean_ledger_rows(batch).dropDuplicates(["txn_id"]).select(*LEDGER_COLUMNS).persist()
    try:
        dates = [r[0] for r in clean.select("txn_date").distinct().collect()]
        if not dates:
            return []
        existing = read_or_none(spark, target_dir)
        new = clean
        if existing is not None:
            seen = existing.where(F.col("txn_date").isin(dates)).select("txn_id")
            new = clean.join(seen, "txn_id", "left_anti")
        new.hint("rebalance", "txn_date").write.mode("append").partitionBy("txn_date").parquet(target_dir)
        return dates
    finally:
        clean.unpersist()


def run_dedup_stream(spark: SparkSession, source_path: str, target_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Ingest postings once each into `target_dir` (partitioned by txn_date)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        _append_new_postings(batch, target_dir)

    writer = (posting_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def daily_counts(postings: DataFrame) -> DataFrame:
    """txn_date, bucket, postings, accounts over clean, distinct postings."""
    return postings.groupBy("txn_date", bucket(F.col("currency")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct("account_id").alias("accounts"))


def run_daily_stream(spark: SparkSession, source_path: str, postings_dir: str, daily_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep daily posting and account counts per bucket up to date as postings stream in."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        dates = _append_new_postings(batch, postings_dir)
        if not dates:
            return
        touched = spark.read.parquet(postings_dir).where(F.col("txn_date").isin(dates))
        (daily_counts(touched).repartition("txn_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("txn_date").parquet(daily_dir))

    writer = (posting_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _latest_lines(rows: DataFrame) -> DataFrame:
    """The latest posting of each line: slot, account_id, currency, txn_id, txn_time, balance."""
    posting = F.max_by(F.struct("txn_id", "txn_time", "balance"), posting_order())
    return rows.groupBy("slot", "account_id", "currency").agg(posting.alias("p")).select(
        "slot", "account_id", "currency", "p.*")


def _upsert_latest(batch: DataFrame, batch_id: int, table_dir: str, staging_dir: str, slots: int) -> None:
    """Merge a batch into the table's slots.

    The merged slots are staged in full before any slot is replaced. A batch
    that is replayed after a stop in the middle of the replacement finds its
    id there and only replaces again, so no line is lost.
    """
    spark = batch.sparkSession
    staged = read_or_none(spark, f"{staging_dir}/complete")
    if staged is None or staged.first()["batch_id"] != batch_id:
        lines = _latest_lines(
            batch.where(F.col("txn_time").isNotNull())
            .select("account_id", clean_code("currency").alias("currency"), "txn_id", "txn_time", "balance")
            .withColumn("slot", F.pmod(F.xxhash64("account_id", "currency"), F.lit(slots)).cast("int")))
        current = read_or_none(spark, table_dir)
        if current is not None:
            touched = [r[0] for r in lines.select("slot").distinct().collect()]
            lines = _latest_lines(lines.unionByName(current.where(F.col("slot").isin(touched))))
        lines.write.mode("overwrite").parquet(f"{staging_dir}/lines")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(f"{staging_dir}/complete")
    (spark.read.parquet(f"{staging_dir}/lines").hint("rebalance", "slot").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(table_dir))


def run_latest_balance_stream(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              slots: int = 64):
    """Keep the current-balance table in `table_dir` up to date as postings stream in.

    A late posting replaces the current one only if it is later by business
    time. `slots` is fixed for the life of a table; choose it so that a slot
    stays small enough to rewrite.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        _upsert_latest(batch, batch_id, table_dir, f"{checkpoint_dir}/staged", slots)

    writer = (posting_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------- entry points (spark, dir)
def ledger_stream_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ledger files of `source_dir` into a fresh clean posting table and return it."""
    w = work_dir(spark, "ledger_stream_dedup")
    run_dedup_stream(spark, landing_glob(source_dir), f"{w}/postings", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/postings").select(
        "txn_id", "account_id", "currency", "txn_time", "balance", "loaded_at")


def daily_postings_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ledger files into daily counts per bucket and return the daily table."""
    w = work_dir(spark, "daily_postings_stream")
    run_daily_stream(spark, landing_glob(source_dir), f"{w}/postings", f"{w}/daily", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/daily").select("txn_date", "bucket", "postings", "accounts")


def latest_balance_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ledger files into the current-balance table and return it."""
    w = work_dir(spark, "latest_balance_stream")
    run_latest_balance_stream(spark, landing_glob(source_dir), f"{w}/balances", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/balances").drop("slot")
