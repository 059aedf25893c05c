"""Snapshot operators against brute force on small made-up ledgers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vaultline.operators.sequence import with_predecessor
from vaultline.operators.snapshot import latest_as_of, latest_on_grid, visible_at_cutoff, visible_end_of_day
from vaultline.plans import report, series

from bank import make_tables

# Made-up postings: ties on time, a NULL latest balance, a row exactly at the
# cut-off, untidy and NULL currencies, a re-delivered copy and a NULL time.
LEDGER = [
    (1, 10, "VND", "2024-01-01 09:00:00", "100.00"),
    (2, 10, "VND", "2024-01-02 00:00:00", "200.00"),
    (3, 10, "vnd ", "2024-01-02 00:00:00", "300.00"),
    (4, 10, "USD", "2024-01-01 10:00:00", "5.00"),
    (5, 10, "USD", "2024-01-01 12:00:00", None),
    (6, 11, None, "2024-01-01 08:00:00", "7.00"),
    (7, 11, "", "2024-01-03 08:00:00", "8.00"),
    (7, 11, "", "2024-01-03 08:00:00", "8.00"),
    (8, 12, "EUR", None, "9.00"),
    (9, 12, "EUR", "2024-01-05 00:00:00", "1.00"),
]


def _brute_latest(rows, d):
    cut = dt.datetime.combine(d, dt.time())
    best = {}
    for txn_id, acct, cur, t, bal in rows:
        if t is None:
            continue
        code = (cur or "").strip().upper() or None
        tt = dt.datetime.fromisoformat(t)
        if tt > cut:
            continue
        key = (acct, code)
        if key not in best or (tt, txn_id) > best[key][0]:
            best[key] = ((tt, txn_id), bal)
    return {k: (v[0][1], None if v[1] is None else Decimal(v[1])) for k, v in best.items()}


def test_latest_as_of_matches_brute_force(spark):
    t = make_tables(spark, LEDGER)
    dates = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4), dt.date(2024, 1, 5)]
    got = latest_as_of(t.postings(), dates).collect()
    for d in dates:
        mine = {(r.account_id, r.currency): (r.txn_id, r.balance) for r in got if r.as_of == d}
        assert mine == _brute_latest(LEDGER, d), d


def test_ties_break_on_greater_txn_id_and_null_balance_has_no_fallback(spark):
    t = make_tables(spark, LEDGER)
    rows = {(r.account_id, r.currency): r for r in latest_as_of(t.postings(), ["2024-01-02"]).collect()}
    assert rows[(10, "VND")].txn_id == 3
    assert rows[(10, "USD")].balance is None
    demand = report.demand_by_currency(t, "2024-01-02", "2024-01-02").collect()
    foreign = [r for r in demand if r.bucket == "FOREIGN"][0]
    assert foreign.opening_amount == Decimal("140000.00")  # USD NULL -> 0, NULL code 7 x 20,000


def test_grid_equals_point_snapshots(spark):
    t = make_tables(spark, LEDGER)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    grid = latest_on_grid(t.postings(), ["account_id", "currency"], visible_at_cutoff(), days[0], days[-1]).collect()
    for d in days:
        mine = {(r.account_id, r.currency): (r.txn_id, r.balance) for r in grid if r.as_of == d}
        assert mine == _brute_latest(LEDGER, d), d


def test_end_of_day_grid_includes_the_whole_day(spark):
    t = make_tables(spark, LEDGER)
    grid = latest_on_grid(t.postings(), ["account_id", "currency"], visible_end_of_day(),
                          "2024-01-01", "2024-01-01").collect()
    assert {(r.account_id, r.currency): r.txn_id for r in grid} == {(10, "VND"): 1, (10, "USD"): 5, (11, None): 6}


def test_rows_after_both_dates_change_nothing(spark):
    base = make_tables(spark, LEDGER)
    later = make_tables(spark, LEDGER + [(99, 10, "VND", "2024-02-01 00:00:01", "1000000.00")])
    a = report.demand_by_currency(base, "2024-01-02", "2024-01-05").collect()
    b = report.demand_by_currency(later, "2024-01-02", "2024-01-05").collect()
    assert sorted(a) == sorted(b)


def test_predecessor_matches_window_with_hot_key(spark):
    rows = []
    n = 0
    for i in range(400):  # one hot account spread over many hours, plus NULL-currency lines
        n += 1
        rows.append((n, 1, "VND" if i % 3 else None, f"2024-01-{1 + i % 5:02d} {i % 24:02d}:{i % 60:02d}:00",
                     None if i % 17 == 0 else f"{i}.00"))
    for a in range(2, 30):
        n += 1
        rows.append((n, a, "USD", "2024-01-02 10:00:00", "1.00"))
    t = make_tables(spark, rows)
    p = t.postings()
    got = with_predecessor(p, ["account_id", "currency"], ["txn_time", "txn_id"],
                           F.date_trunc("hour", F.col("txn_time")), ["balance", "txn_id"])
    mine = {r.txn_id: (r.has_prev, r.prev_txn_id, r.prev_balance) for r in got.collect()}
    from pyspark.sql import Window
    w = Window.partitionBy("account_id", "currency").orderBy("txn_time", "txn_id")
    ref = p.select("txn_id", F.lag("txn_id").over(w).alias("p"), F.lag("balance").over(w).alias("b"))
    expected = {r.txn_id: (r.p is not None, r.p, r.b) for r in ref.collect()}
    assert mine == expected


def test_any_date_list_matches_point_snapshots(spark):
    from vaultline.operators.positions import balances_at
    t = make_tables(spark, LEDGER)
    dates = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 5),
             dt.date(2024, 1, 9), dt.date(2024, 3, 1)]
    got = balances_at(t.postings(), dates).collect()
    for d in dates:
        mine = {(r.account_id, r.currency): (r.txn_id, r.balance) for r in got if r.as_of == d}
        assert mine == _brute_latest(LEDGER, d), d


def test_average_daily_balance_over_months_without_postings(spark):
    t = make_tables(spark, ledger=[
        (1, 101, "VND", "2024-01-30 10:00:00", "31.00"), (2, 101, "VND", "2024-01-31 10:00:00", "62.00"),
        (3, 101, "VND", "2024-04-01 00:00:00", None), (4, 101, "VND", "2024-04-16 09:00:00", "30.00")])
    rows = series.average_daily_balance(t, "2024-01-01", "2024-05-01").collect()
    assert {r.month.month: (r.days, r.avg_balance) for r in rows} == {1: (31, 3.0), 2: (29, 62.0), 3: (31, 62.0), 4: (30, 15.0), 5: (31, 30.0)}
