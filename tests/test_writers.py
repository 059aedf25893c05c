"""Partitioned writers: per-pair report partitions, month-end skips, daily resume."""

import os

from pyspark.sql import functions as F

from vaultline.jobs.writers import (write_customer_month_end_positions, write_daily_snapshots, write_report,
                                    written_values)
from vaultline.plans.series import customer_month_end_positions, daily_balance_snapshots
from vaultline.sources.tables import load_tables

from helpers import assert_same_rows


def test_report_partitions_per_date_pair(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    write_report(spark, src, f"{scratch}/rep", "2024-06-30", "2023-12-31")
    write_report(spark, src, f"{scratch}/rep", "2024-03-31", "2023-12-31")
    write_report(spark, src, f"{scratch}/rep", "2024-06-30", "2023-12-31")
    rep = spark.read.parquet(f"{scratch}/rep")
    counts = {(str(r.opening), str(r.closing)): r["count"] for r in rep.groupBy("opening", "closing").count().collect()}
    n = load_tables(spark, src).business_types.count()
    assert counts == {("2024-06-30", "2023-12-31"): 8 + n, ("2024-03-31", "2023-12-31"): 8 + n}


def test_month_end_partitions_skip_written_months(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    target = f"{scratch}/pos"
    assert len(write_customer_month_end_positions(spark, src, target, "2024-01-01", "2024-03-01")) == 3
    written = write_customer_month_end_positions(spark, src, target, "2024-01-01", "2024-06-01")
    assert [str(d) for d in written] == ["2024-04-30", "2024-05-31", "2024-06-30"]
    got = spark.read.parquet(target).select("month_end", "customer_id", "total_vnd").collect()
    exp = customer_month_end_positions(load_tables(spark, src), "2024-01-01", "2024-06-01").select(
        "month_end", "customer_id", "total_vnd").collect()
    assert_same_rows(got, exp)


def test_daily_snapshots_resume_and_rerun_one_day(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    target = f"{scratch}/daily"
    write_daily_snapshots(spark, src, target, "2024-06-01", "2024-06-05")
    assert len(written_values(spark, target, "day")) == 5
    assert len(write_daily_snapshots(spark, src, target, "2024-06-01", "2024-06-10")) == 5
    write_daily_snapshots(spark, src, target, "2024-06-01", "2024-06-10", days=["2024-06-03"])
    got = spark.read.parquet(target).select("day", "account_id", "currency", "balance").collect()
    exp = daily_balance_snapshots(load_tables(spark, src), "2024-06-01", "2024-06-10").select(
        "day", "account_id", "currency", "balance").collect()
    assert_same_rows(got, exp)


def test_loads_rerun_add_nothing_and_cover_every_id(spark, data_root, scratch):
    from vaultline.plans.loads import write_customers, write_deposits, write_ledger
    src = os.path.join(data_root, "odd")
    for _ in range(2):
        write_ledger(spark, src, scratch)
        write_deposits(spark, src, scratch)
        write_customers(spark, src, scratch)
    raw = load_tables(spark, src)
    posts = spark.read.parquet(f"{scratch}/postings")
    rejected = spark.read.parquet(f"{scratch}/postings_quarantine")
    ids = posts.select("txn_id").unionByName(rejected.select("txn_id"))
    assert ids.count() == ids.distinct().count() == raw.ledger.select("txn_id").distinct().count()
    deps = spark.read.parquet(f"{scratch}/deposits").select("product", "deposit_id")
    bad = spark.read.parquet(f"{scratch}/deposits_quarantine").select("product", "deposit_id")
    both = deps.unionByName(bad)
    assert both.count() == both.distinct().count() == raw.deposits().select("product", "deposit_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/customers").count() == raw.customers.count()
