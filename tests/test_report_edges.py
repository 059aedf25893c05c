"""Report edge cases on small made-up banks."""

from decimal import Decimal

import pytest

from vaultline.plans import report

from bank import GOLDEN_TYPES, make_tables

Z = Decimal("0.00")


def test_empty_facts_give_every_line_with_zero_and_null_shares(spark):
    t = make_tables(spark, customers=[(1, 101, "DN", "LH1")], types=GOLDEN_TYPES)
    rows = report.deposit_report(t, "2024-01-01", "2024-02-01").collect()
    assert len(rows) == 8 + 3
    for r in rows:
        assert r.opening_amount == r.closing_amount == Z
        heading = r.item.isupper() or r.section == "IV"
        assert (r.opening_pct, r.closing_pct) == ((Decimal("100.00"),) * 2 if heading else (None, None))


def test_products_and_owners_route_to_the_right_sections(spark):
    # Made-up bank: an organisation with savings, an individual with a term
    # deposit, an unowned deposit and an unowned account, untidy codes.
    t = make_tables(
        spark,
        ledger=[(1, 900, "usd ", "2023-12-01 00:00:00", "1.00"), (2, 101, "VND", "2023-12-01 00:00:00", "5.00")],
        term=[(1, 2, " VND", "100.00", "2023-01-01", "2025-01-01"),
              (2, None, "EUR", "1.00", "2023-01-01", "2025-01-01")],
        savings=[(1, 1, "vnd", "7.00", "2023-01-01", "2025-01-01")],
        customers=[(1, 101, "dn ", "lh1"), (2, None, "CN", None)],
        types=GOLDEN_TYPES)
    rows = {r.item: r for r in report.deposit_report(t, "2024-01-01", "2024-01-01").collect()}
    assert rows["I.1 Tiền gửi không kỳ hạn bằng VND"].opening_amount == Decimal("5.00")
    assert rows["I.2 Tiền gửi không kỳ hạn bằng ngoại tệ"].opening_amount == Decimal("25000.00")
    assert rows["II.1 Tiền gửi có kỳ hạn bằng VND"].opening_amount == Decimal("107.00")
    assert rows["II.2 Tiền gửi có kỳ hạn bằng ngoại tệ"].opening_amount == Decimal("33000.00")
    # the organisation's savings are not in III; its demand balance is
    assert rows["III.1 Công ty TNHH"].opening_amount == Decimal("5.00")
    # the individual's term deposit is not in IV
    assert rows["TIỀN GỬI CỦA CÁC CÁ NHÂN"].opening_amount == Z


def test_shared_account_counts_once_in_products_and_per_holder_in_customers(spark):
    t = make_tables(
        spark,
        ledger=[(1, 101, "VND", "2023-12-01 00:00:00", "10.00")],
        customers=[(1, 101, "CN", None), (2, 101, "CN", None), (3, 101, "DN", "LH2")],
        types=GOLDEN_TYPES)
    rows = {r.item: r for r in report.deposit_report(t, "2024-01-01", "2024-01-01").collect()}
    assert rows["I.1 Tiền gửi không kỳ hạn bằng VND"].opening_amount == Decimal("10.00")
    assert rows["TIỀN GỬI CỦA CÁC CÁ NHÂN"].opening_amount == Decimal("20.00")
    assert rows["III.2 Công ty cổ phần"].opening_amount == Decimal("10.00")


def test_sections_read_only_their_own_deposits(spark, sf_small):
    from vaultline.sources.tables import load_tables
    t = load_tables(spark, sf_small)
    for plan, absent in ((report.individual_deposits, "term_deposits"), (report.deposits_by_business_type, "savings_deposits")):
        text = plan(t, "2024-01-01", "2024-02-01")._jdf.queryExecution().executedPlan().toString()
        assert f"{absent}.parquet" not in text
