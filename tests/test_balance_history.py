"""Any pair of business time and knowledge time gives the snapshot of that pair."""

import os

from pyspark.sql import functions as F

from vaultline.plans import asof, history
from vaultline.sources.tables import load_tables

from bank import make_tables


def test_gives_every_past_snapshot(spark, data_root):
    tables = load_tables(spark, os.path.join(data_root, "odd"))
    kept = history.balance_history(tables).cache()
    for d, k in (("2024-06-30", "2024-07-01 23:59:59"), ("2023-03-31", "2023-04-02 08:00:00"), ("2024-12-31", "2024-12-31 00:00:00"), ("2023-01-31", "2025-12-31 00:00:00")):
        at = lambda low, high, t: (F.col(low) <= F.lit(t).cast("timestamp_ntz")) & (F.col(high).isNull() | (F.col(high) > F.lit(t).cast("timestamp_ntz")))
        got = kept.where(at("valid_from", "valid_to", f"{d} 00:00:00") & at("known_from", "known_to", k)).select("account_id", "currency", "txn_id", "balance")
        expected = asof.balance_as_known_at(tables, d, k).select("account_id", "currency", "txn_id", "balance")
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_late_arrivals_bring_the_end_forward(spark):
    t = make_tables(spark, ledger=[(1, 1, "VND", "2024-01-01 10:00:00", "1.00"), (2, 1, "VND", "2024-01-05 10:00:00", "2.00"),
                                   (3, 1, "VND", "2024-01-03 10:00:00", "3.00", "2024-01-09 00:00:00"), (4, 1, "VND", "2024-01-05 10:00:00", "4.00", "2024-01-12 00:00:00")])
    short = lambda x: x and x.day
    assert {(r.txn_id, short(r.valid_from), short(r.valid_to), short(r.known_from), short(r.known_to)) for r in history.balance_history(t).collect()} == {
        (1, 1, 3, 9, None), (1, 1, 5, 5, 9), (1, 1, None, 1, 5), (2, 5, None, 5, 12), (3, 3, 5, 9, None), (4, 5, None, 12, None)}
