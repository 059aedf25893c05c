"""Month-end balance snapshots that late postings renew.

Postings arrive in batches, one per calendar date of loaded_at. A month end's
snapshot holds, per account and currency, the latest posting up to its midnight
among those that have arrived. Batches dated after the month end revise it.

A run applies all batches since the last one. It reads those arrivals and, for
month ends that aren't stored yet, the postings since the last stored month end;
everything older comes from the snapshots. Each run writes new versions of the
month ends it touches and then one row per month end in `applied`, which makes them
count; a run that stops early leaves no trace in the results.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.money import STANDARD, Rates
from vaultline.functions.time import as_date, cutoff, month_ends
from vaultline.operators.snapshot import latest_as_of, latest_on_grid, visible_at_cutoff
from vaultline.session import work_dir
from vaultline.sources.tables import Tables, load_tables, read_or_none

LINE = ["account_id", "currency"]
#: Before any batch.
NEVER = dt.date(1900, 1, 1)
COLUMNS = ["month_end", *LINE, "txn_id", "txn_time", "balance", "revisions", "last_revised"]


def _posting() -> F.Column:
    return F.struct("txn_time", "txn_id", "balance").alias("posting")


def _events(postings: DataFrame, ends: list[dt.date]) -> DataFrame:
    """month_end, account_id, currency, batch and posting: what arrivals bring to each month end.

    batch is NULL for all that arrived by the month end, else the date of the
    batch. Only postings that crossed a month end on their way are repeated.
    """
    batch, counts_from = F.to_date("loaded_at"), F.last_day(visible_at_cutoff())
    in_time = latest_on_grid(postings, LINE, F.greatest(visible_at_cutoff(), batch), ends[0], ends[-1], grid="month_end").select(
        F.col("as_of").alias("month_end"), *LINE, F.lit(None).cast("date").alias("batch"), _posting())
    first, last = F.greatest(counts_from, F.lit(ends[0])), F.least(F.last_day(F.add_months(batch, -1)), F.lit(ends[-1]))
    months = F.transform(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    late = postings.where(first <= last).select(F.explode(months).alias("month_end"), *LINE, batch.alias("batch"), _posting())
    return in_time.union(late.groupBy("month_end", *LINE, "batch").agg(F.max("posting").alias("posting")))


def _revise(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Snapshot rows after the events, in order of their batches; a batch counts when it changes the posting held."""
    known = stored.select("month_end", *LINE, F.lit(None).cast("date").alias("batch"), _posting(), "revisions", "last_revised")
    rows = known.unionByName(events, allowMissingColumns=True)
    earlier = Window.partitionBy("month_end", *LINE).orderBy(F.col("batch").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("posting").over(earlier)
    changes = F.col("batch").isNotNull() & (before.isNull() | (F.col("posting") > before))
    return (rows.withColumn("changes", changes).groupBy("month_end", *LINE)
            .agg(F.max("posting").alias("p"), (F.coalesce(F.max("revisions"), F.lit(0)) + F.count_if("changes")).cast("int").alias("revisions"),
                 F.greatest(F.max("last_revised"), F.max(F.when(F.col("changes"), F.col("batch")))).alias("last_revised"))
            .select("month_end", *LINE, "p.txn_id", "p.txn_time", "p.balance", "revisions", "last_revised"))


def _versions(spark: SparkSession, folder: str) -> tuple[dt.date | None, dict[dt.date, str]]:
    """The last applied batch and the version of each stored month end."""
    applied = read_or_none(spark, f"{folder}/applied")
    if applied is None:
        return None, {}
    latest = applied.groupBy("month_end").agg(F.max("batch"), F.max_by("version", "batch")).collect()
    return max(r[1] for r in latest), {r[0]: r[2] for r in latest if r[0]}


def snapshots(spark: SparkSession, folder: str, months: list[dt.date] | None = None) -> DataFrame:
    """The stored snapshots, of some month ends or of all."""
    _, versions = _versions(spark, folder)
    chosen = [(F.col("month_end") == F.lit(e)) & (F.col("version") == v) for e, v in versions.items() if months is None or e in months]
    return spark.read.parquet(f"{folder}/snapshots").where(reduce(or_, chosen, F.lit(False))).select(*COLUMNS)


def apply_batches(spark: SparkSession, source_dir: str, folder: str, first_month="2023-01-01", last_month="2024-12-01",
                  until=None) -> list[dt.date]:
    """Apply the batches after the last applied one, up to the date until; returns the month ends written.

    A batch is taken once, so run this after its day is over. Adding a month that
    ended before the last applied batch builds all snapshots anew.
    """
    ends = month_ends(first_month, last_month)
    done, versions = _versions(spark, folder)
    new = [e for e in ends if e not in versions]
    if done is None or any(e < done for e in new):
        done, versions, new = NEVER, {}, ends
    batch = F.to_date("loaded_at")
    arrived = load_tables(spark, source_dir).postings()
    if until is not None:
        arrived = arrived.where(batch <= F.lit(as_date(until)))
    last = arrived.where(batch > F.lit(done)).agg(F.max(batch)).first()[0]
    if last is None and not new:
        return []
    anchor = max((e for e in versions if e <= ends[-1]), default=None)
    needed = batch > F.lit(done)
    if versions and new:
        needed = needed | (F.col("txn_time") > cutoff(anchor))
    events = _events(arrived.where(needed), ends)
    touched = ends
    if versions:
        touched = sorted({r[0] for r in events.where(F.col("month_end").isin(list(versions))).select("month_end").distinct().collect()} | set(new))
        stored = snapshots(spark, folder, touched)
        if new:
            carried = snapshots(spark, folder, [anchor]).drop("month_end").withColumn("revisions", F.lit(0)).withColumn(
                "last_revised", F.lit(None).cast("date"))
            stored = stored.unionByName(carried.withColumn("month_end", F.explode(F.array(*[F.lit(e) for e in new]))))
    else:
        stored = spark.createDataFrame([], "month_end date, account_id long, currency string, txn_id long, txn_time timestamp_ntz, "
                                           "balance decimal(18,2), revisions int, last_revised date")
    through = (last or done).isoformat()
    version = f"{through}-{len(versions)}"
    (_revise(stored, events.where(F.col("month_end").isin(touched))).withColumn("version", F.lit(version))
     .hint("rebalance", "month_end").write.mode("append").partitionBy("version", "month_end").parquet(f"{folder}/snapshots"))
    spark.createDataFrame([(e, last or done, version) for e in touched or [None]], "month_end date, batch date, version string").coalesce(1).write.mode(
        "append").parquet(f"{folder}/applied")
    return touched


def balance_from_snapshots(spark: SparkSession, folder: str, tables: Tables, d, rates: Rates = STANDARD) -> DataFrame:
    """What balance_as_of_by_currency gives at d, from the last snapshot up to d and later postings only."""
    d = as_date(d)
    start = max((e for e in _versions(spark, folder)[1] if e <= d), default=None)
    postings = tables.postings()
    rows = latest_as_of(postings if start is None else postings.where(F.col("txn_time") > cutoff(start)), [d]).select(*LINE, _posting())
    if start is not None:
        rows = rows.union(snapshots(spark, folder, [start]).select(*LINE, _posting()))
    return rows.groupBy(*LINE).agg(F.max("posting").alias("p")).select(
        *LINE, "p.txn_id", "p.txn_time", "p.balance", rates.to_base(F.col("p.balance"), F.col("currency")).alias("amount_vnd"))


def stored_balance_snapshots_job(spark: SparkSession, source_dir: str, first_month="2023-01-01", last_month="2024-12-01") -> DataFrame:
    """Apply all batches to a new folder and return the snapshots."""
    folder = work_dir(spark, "balance_snapshots")
    apply_batches(spark, source_dir, folder, first_month, last_month)
    return snapshots(spark, folder)
