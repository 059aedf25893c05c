"""A tiny hand-made bank (made up for the tests) and helpers to build Tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vaultline.sources.schemas import BUSINESS_TYPES, CUSTOMERS, DEPOSITS, LEDGER
from vaultline.sources.tables import Tables


def D(x):
    return None if x is None else Decimal(x)


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def day(s):
    return None if s is None else dt.date.fromisoformat(s)


def make_tables(spark, ledger=(), term=(), savings=(), customers=(), types=()) -> Tables:
    """Build Tables from tuples; ledger rows may omit loaded_at (then = txn_time)."""
    led = []
    for r in ledger:
        txn_id, acct, cur, t, bal = r[:5]
        loaded = r[5] if len(r) > 5 else (t or "2025-01-01 00:00:00")
        led.append((txn_id, acct, cur, ts(t), D(bal), ts(loaded)))
    dep = lambda rows: [(a, b, c, D(e), day(f), day(g)) for a, b, c, e, f, g in rows]
    cust = [tuple(r) + (None,) * (5 - len(r)) for r in customers]
    return Tables(
        ledger=spark.createDataFrame(led, LEDGER),
        term_deposits=spark.createDataFrame(dep(term), DEPOSITS),
        savings_deposits=spark.createDataFrame(dep(savings), DEPOSITS),
        customers=spark.createDataFrame(cust, CUSTOMERS),
        business_types=spark.createDataFrame(list(types), BUSINESS_TYPES),
    )


GOLDEN_TYPES = [(1, "LH1", "Công ty TNHH"), (2, "LH2", "Công ty cổ phần"), (3, "LH3", "Hợp tác xã")]
GOLDEN_CUSTOMERS = [(1, 101, "DN", "LH1"), (2, 102, "DN", "LH2"), (3, 103, "CN", None),
                    (4, 104, "CN", None), (5, None, "DN", "LH1")]
GOLDEN_LEDGER = [
    (1, 101, "VND", "2023-11-01 09:00:00", "1000000.00"),
    (2, 101, "VND", "2023-12-31 00:00:00", "2000000.00"),
    (3, 101, "VND", "2023-12-31 15:00:00", "2500000.00"),
    (4, 102, "USD", "2023-10-05 10:00:00", "100.00"),
    (5, 102, "USD", "2024-03-01 10:00:00", "200.00"),
    (6, 103, "VND", "2023-12-01 08:00:00", "500000.25"),
    (7, 103, "EUR", "2024-02-01 08:00:00", "10.00"),
    (8, 104, "JPY", "2023-09-09 12:00:00", "70.00"),
    (9, 104, "VND", "2024-07-01 12:00:00", "9000000.00"),
]
GOLDEN_TERM = [
    (1, 1, "VND", "10000000.00", "2023-06-01", "2024-06-01"),
    (2, 1, "USD", "400.00", "2023-12-31", "2024-12-31"),
    (3, 2, "EUR", "100.00", "2023-01-01", "2023-12-31"),
    (4, 2, "EUR", "200.00", "2024-01-15", "2025-01-15"),
    (5, 5, "JPY", "100.00", "2023-07-01", "2024-07-01"),
]
GOLDEN_SAVINGS = [
    (1, 3, "VND", "9000000.00", "2023-05-01", "2024-05-01"),
    (2, 3, "USD", "40.00", "2023-08-01", "2024-08-01"),
    (3, 4, "EUR", "50.00", "2024-02-01", "2024-08-01"),
]


def golden(spark) -> Tables:
    return make_tables(spark, GOLDEN_LEDGER, GOLDEN_TERM, GOLDEN_SAVINGS, GOLDEN_CUSTOMERS, GOLDEN_TYPES)
