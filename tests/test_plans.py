"""Physical-plan checks: pushdown, hash aggregation, no Python or fact nested loops."""

import os

from vaultline.plans import peaks, report, series
from vaultline.sources.tables import load_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_native_and_pushed_down(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(report.deposit_report(t, "2024-06-30", "2023-12-31"))
    assert "PushedFilters: [IsNotNull(txn_time), LessThanOrEqual(txn_time,2024-06-30T00:00)" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # the latest-posting aggregate combines map-side before its shuffle
    assert "partial_max(CASE WHEN (txn_time" in plan


def test_snapshot_reads_only_needed_columns(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(report.demand_by_currency(t, "2024-06-30", "2023-12-31"))
    assert "ReadSchema: struct<txn_id:bigint,account_id:bigint,currency:string,txn_time:timestamp_ntz,balance:decimal(18,2)>" in plan


def test_average_balances_group_nothing_by_month(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    # Only the latest posting of each day is aggregated: a group per line and month would grow in memory with both.
    assert "HashAggregate" not in _plan(series.average_daily_balance(t)).replace("ObjectHashAggregate", "")


def test_peaks_sort_each_customers_days_once(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    sorts = [x for x in _plan(peaks.customer_peak_positions(t)).splitlines() if " Sort [customer_id" in x]
    assert len(sorts) == 1
