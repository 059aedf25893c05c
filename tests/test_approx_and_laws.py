"""Bounds of the approximate jobs and laws of the exact ones."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from vaultline.functions.money import STANDARD_FALLBACK, STANDARD_RATES
from vaultline.jobs import run
from vaultline.operators.snapshot import latest_as_of
from vaultline.plans import analytics, asof, loads, report, series
from vaultline.sources.tables import load_tables

from bank import make_tables


def _tables(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "odd"))


def test_balance_quantiles_within_rank_bound(spark, data_root):
    t = _tables(spark, data_root)
    got = analytics.balance_quantiles_approx(t).collect()
    snap = latest_as_of(t.postings(), [asof.DEFAULT_AS_OF]).where(F.col("balance").isNotNull())
    from vaultline.functions.money import STANDARD, bucket
    pop = snap.select(bucket(F.col("currency")).alias("b"), STANDARD.to_base(F.col("balance"), F.col("currency")).alias("v"))
    values = {}
    for r in pop.collect():
        values.setdefault(r.b, []).append(r.v)
    for r in got:
        vs = sorted(values[r.bucket])
        n = len(vs)
        assert r["count"] == n
        lo = sum(1 for v in vs if v < r.value)
        hi = sum(1 for v in vs if v <= r.value)
        target = r.q * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r.bucket, r.q)


def test_deposit_percentiles_are_amounts_within_the_rank_bound(spark, data_root):
    t = _tables(spark, data_root)
    groups = {}
    for r in loads.deposits_load(t).where("amount is not null").collect():
        rate = STANDARD_RATES.get(r.currency, STANDARD_FALLBACK)
        groups.setdefault((r["product"], "VND" if r.currency == "VND" else "FOREIGN"), []).append(r.amount * Decimal(rate))
    got = analytics.deposit_amount_percentiles_approx(t).collect()
    assert len(got) == 4 * len(groups)
    for r in got:
        vs = groups[r["product"], r.bucket]
        assert r["count"] == len(vs) and r.sum_vnd == sum(vs) and r.value in vs
        low, high = sum(v < r.value for v in vs), sum(v <= r.value for v in vs)
        assert low - 0.001 * len(vs) - 1 <= r.q * len(vs) <= high + 0.001 * len(vs) + 1


def test_quantiles_of_large_amounts_are_true_amounts(spark):
    # Made-up amounts with more digits than a double holds.
    t = make_tables(spark, ledger=[(1, 1, "VND", "2024-01-01 10:00:00", "1999999999999999.98")],
                    term=[(1, 1, "VND", "1999999999999999.98", "2024-01-01", "2025-01-01")])
    for rows in (analytics.balance_quantiles_approx(t), analytics.deposit_amount_percentiles_approx(t)):
        assert {r.value for r in rows.collect()} == {Decimal("1999999999999999.98")}


def test_report_at_the_end_of_the_day_counts_that_day(spark):
    t = make_tables(spark, ledger=[(1, 1, "VND", "2024-01-01 10:00:00", "5.00"), (2, 1, "VND", "2024-06-30 23:00:00", "7.00"),
                                   (3, 1, "VND", "2024-07-01 00:00:00", "9.00")])
    for end_of_day, amount in ((False, 5), (True, 7)):
        lines = report.deposit_report(t, "2024-06-30", "2024-01-31", end_of_day=end_of_day).collect()
        assert (lines[0].opening_amount, lines[0].closing_amount) == (amount, 5)
        series_of_dates = report.report_lines(t, ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-06-30"],
                                              end_of_day=end_of_day)
        assert series_of_dates.where("line_no = 1 and as_of = '2024-06-30'").first().amount == amount


def test_command_line_passes_parameters_to_any_job(spark, data_root, scratch):
    run.main(["balance_as_of", f"{data_root}/odd", "--set", "d=2023-03-31", "--out", f"{scratch}/out"])
    expected = asof.balance_as_of(_tables(spark, data_root), "2023-03-31")
    assert sorted(map(str, spark.read.parquet(f"{scratch}/out").collect())) == sorted(map(str, expected.collect()))
    run.main(["deposit_report", f"{data_root}/odd", "--opening", "2024-03-31", "--table", f"{scratch}/reports"])
    assert {(str(r.opening), str(r.closing)) for r in spark.read.parquet(f"{scratch}/reports").collect()} == {
        ("2024-03-31", report.DEFAULT_CLOSING)}
    assert run.parameter("qs=[0.5]") == ("qs", [0.5]) and run.parameter("d=2024-10-30") == ("d", "2024-10-30")


def test_active_accounts_within_two_percent(spark, data_root):
    t = _tables(spark, data_root)
    got = {(r.month, r.bucket): r.accounts for r in analytics.active_accounts_approx(t).collect()}
    exact = (t.distinct_postings().groupBy(F.trunc("txn_time", "month").alias("m"),
                                           F.when(F.col("currency") == "VND", "VND").otherwise("FOREIGN").alias("b"))
             .agg(F.count_distinct("account_id").alias("n")).collect())
    ok = sum(1 for r in exact if abs(got[(r.m, r.b)] - r.n) <= 0.02 * r.n)
    assert ok >= 0.95 * len(exact)


def test_custom_rates_with_standard_map_equal_the_report(spark, data_root):
    t = _tables(spark, data_root)
    a = report.deposit_report(t).collect()
    b = analytics.report_at_custom_rates(t, rates=STANDARD_RATES, fallback=STANDARD_FALLBACK).collect()
    assert a == b


def test_reconciliation_is_zero_for_a_clean_bank(spark):
    # Made-up bank where every account and deposit has one owner of the right kind.
    t = make_tables(
        spark,
        ledger=[(1, 100, "VND", "2024-01-01 10:00:00", "50.00"), (2, 200, "USD", "2024-01-01 10:00:00", "2.00")],
        term=[(1, 1, "EUR", "10.00", "2023-01-01", "2025-01-01")],
        savings=[(1, 2, "VND", "70.00", "2023-01-01", "2025-01-01")],
        customers=[(1, 100, "DN", "LH1"), (2, 200, "CN", None)],
        types=[(1, "LH1", "Công ty")])
    row = asof.section_reconciliation(t, "2024-06-30").first()
    assert row.difference_vnd == Decimal("0.00")
    assert row.unowned_vnd == Decimal("0.00")
    assert row.products_vnd == Decimal("50") + 2 * 25000 + 10 * 33000 + 70


def test_month_end_series_equals_single_date_reports(spark, data_root):
    t = _tables(spark, data_root)
    series_rows = series.month_end_report_series(t, "2024-05-01", "2024-06-01").collect()
    for e in ("2024-05-31", "2024-06-30"):
        rep = report.deposit_report(t, e, e).collect()
        mine = sorted((r.line_no, r.section, r.item, r.amount, r.pct) for r in series_rows if str(r.month_end) == e)
        assert mine == sorted((r.line_no, r.section, r.item, r.opening_amount, r.opening_pct) for r in rep)


def test_customer_names_ignore_unicode_form(spark):
    import unicodedata
    name = "Nguyễn  Thị   Ánh "  # made-up name
    nfd = unicodedata.normalize("NFD", name)
    t = make_tables(spark, customers=[(1, None, " cn", "lh1 ", name), (2, None, "Dn", None, nfd)],
                    types=[(7, "LH1", "x")])
    rows = {r.customer_id: r for r in loads.customers_load(t).collect()}
    assert rows[1].customer_name == rows[2].customer_name == unicodedata.normalize("NFC", "Nguyễn Thị Ánh")
    assert (rows[1].customer_kind, rows[1].business_type_code, rows[1].type_id) == ("CN", "LH1", 7)


def test_segments_and_forecast_are_complete(spark, data_root):
    t = _tables(spark, data_root)
    seg = analytics.customer_segments(t)
    assert seg.count() == t.customers.count()
    assert seg.where(F.col("segment").isNull()).count() == 0
    fc = analytics.demand_balance_forecast(t).collect()
    assert sorted({r.bucket for r in fc}) == ["FOREIGN", "VND"] and len(fc) == 6


def test_flow_bridge_balances(spark, data_root):
    from vaultline.plans import deposits
    t = _tables(spark, data_root)
    for r in deposits.deposit_flow_bridge(t, "2023-03-31", "2024-09-30").collect():
        assert r.opening_vnd + r.placed_vnd - r.matured_vnd == r.closing_vnd
        assert r.opening_deposits + r.placed_deposits - r.matured_deposits == r.closing_deposits
        assert 0 <= r.renewed_vnd <= r.placed_vnd or r.placed_vnd < 0


def test_sensitivity_grid_equals_one_report_per_scenario(spark, data_root):
    from vaultline.plans import analytics
    t = _tables(spark, data_root)
    grid = analytics.rate_sensitivity_grid(t).collect()
    for name, (table, fallback) in analytics.SENSITIVITY_SCENARIOS.items():
        mine = [tuple(r)[1:] for r in grid if r.scenario == name]
        single = [tuple(r) for r in analytics.report_at_custom_rates(t, rates=table, fallback=fallback).collect()]
        assert mine == single, name
