"""Snapshots built in several runs equal those built at once, on rows with late postings."""

import os

from vaultline.plans import asof, stored_snapshots
from vaultline.sources.tables import load_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_runs_resume_and_late_postings_renew(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    at_once, in_runs = f"{scratch}/once", f"{scratch}/runs"
    stored_snapshots.apply_batches(spark, source, at_once, "2023-10-01", "2024-06-01")
    first = stored_snapshots.apply_batches(spark, source, in_runs, "2023-10-01", "2024-01-01", until="2024-01-05")
    assert [e.isoformat() for e in first] == ["2023-10-31", "2023-11-30", "2023-12-31", "2024-01-31"]
    assert stored_snapshots.apply_batches(spark, source, in_runs, "2023-10-01", "2024-01-01", until="2024-01-05") == []
    stored_snapshots.apply_batches(spark, source, in_runs, "2023-10-01", "2024-03-01", until="2024-02-11")
    stored_snapshots.apply_batches(spark, source, in_runs, "2023-10-01", "2024-06-01")
    result = rows(stored_snapshots.snapshots(spark, in_runs))
    assert result == rows(stored_snapshots.snapshots(spark, at_once))
    assert any(r[6] for r in result)
    tables = load_tables(spark, source)
    for d in ("2023-09-10", "2024-01-31", "2024-05-17", "2024-12-01"):
        assert rows(stored_snapshots.balance_from_snapshots(spark, in_runs, tables, d)) == rows(asof.balance_as_of_by_currency(tables, d))
