"""Turnover, split placements and cohorts on hand-worked rows, made up for the tests."""

import pytest

from bank import D, day, make_tables
from vaultline.plans.analytics import account_turnover
from vaultline.plans.deposits import customer_cohort_retention, split_placements


def test_turnover_adds_up_and_sets_unknown_balances_apart(spark):
    t = make_tables(spark, [
        (1, 7, "VND", "2023-12-30 08:00:00", "100.00"), (2, 7, " vnd", "2023-12-31 00:00:00", "150.00"),
        (3, 7, "VND", "2024-01-05 08:00:00", "120.00"), (3, 7, "VND", "2024-01-05 08:00:00", "120.00"),
        (4, 7, "VND", "2024-01-05 08:00:00", None), (5, 7, "VND", "2024-02-01 08:00:00", "90.00"),
        (6, 7, "VND", "2024-03-01 08:00:00", "200.00"), (7, 7, "VND", "2024-06-30 08:00:00", "999.00"),
        (8, 8, None, "2024-06-30 00:00:00", "-5.00"), (9, 9, "USD", "2023-01-01 08:00:00", None)])
    rows = {r.account_id: tuple(r)[1:] for r in account_turnover(t).collect()}
    assert rows == {7: ("VND", D("150.00"), D("110.00"), D("30.00"), D("-30.00"), D("200.00"), 4),
                    8: (None, D("0.00"), D("0.00"), D("5.00"), D("0.00"), D("-5.00"), 1),
                    9: ("USD", D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"), 0)}
    with pytest.raises(ValueError):
        account_turnover(t, "2024-02-01", "2024-01-01")


def test_split_placements_need_two_within_the_window(spark):
    deposit = lambda i, customer, amount, start: (i, customer, "VND", amount, start, "2025-01-01")
    t = make_tables(spark, term=[
        deposit(1, 1, "600.00", "2024-01-01"), deposit(2, 1, "400.00", "2024-01-07"), deposit(3, 1, "600.00", "2024-01-08"),
        deposit(4, 2, "600.00", "2024-01-01"), deposit(5, 2, "600.00", "2024-01-08"), deposit(6, 3, "1000.00", "2024-01-01"),
        deposit(7, 3, "999.00", "2024-01-01"), deposit(8, None, "999.00", "2024-01-01")],
        savings=[deposit(1, 4, "500.00", "2024-01-01"), deposit(2, 4, "500.00", "2024-01-01")])
    assert sorted(tuple(r) for r in split_placements(t, threshold=1000).collect()) == [
        (1, day("2024-01-07"), day("2024-01-01"), 2, D("1000.00")), (1, day("2024-01-08"), day("2024-01-07"), 2, D("1000.00")),
        (4, day("2024-01-01"), day("2024-01-01"), 2, D("1000.00"))]


def test_cohorts_count_customers_who_come_back(spark):
    t = make_tables(spark, term=[(1, 1, "VND", "10.00", "2023-12-05", "2024-01-31"), (2, 1, "VND", "20.00", "2024-02-29", "2024-03-01"),
                                 (3, 2, "VND", "5.00", "2023-12-01", "2023-12-31")])
    rows = sorted(tuple(r) for r in customer_cohort_retention(t, "2024-03-01").collect())
    first = day("2023-12-01")
    assert rows == [(first, 0, 2, 1, D("10.00"), 0.5), (first, 1, 2, 0, D("0.00"), 0.0),
                    (first, 2, 2, 1, D("20.00"), 0.5), (first, 3, 2, 0, D("0.00"), 0.0)]
