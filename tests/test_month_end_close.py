"""Closing a month on a small made-up bank written as source files."""

import pytest
from pyspark.sql import functions as F

from vaultline.jobs import month_end
from vaultline.sources.schemas import TABLE_SCHEMAS
from vaultline.sources.tables import read_or_none

from bank import golden


@pytest.fixture()
def source(spark, scratch):
    tables = golden(spark)
    for name in TABLE_SCHEMAS:
        if name != "exchange_rates":
            getattr(tables, name).write.parquet(f"{scratch}/source/{name}.parquet")
    return f"{scratch}/source"


def stored(spark, folder, table):
    rows = spark.read.parquet(f"{folder}/{table}")
    return sorted(map(tuple, rows.select(*sorted(rows.columns)).collect()), key=str)


def test_a_month_is_released_and_closing_it_again_changes_nothing(spark, source, scratch):
    target = f"{scratch}/close"
    first = month_end.close_month(spark, source, target, "2023-12-15").collect()
    assert len(first) == 7 and all(r.passed and r.source_value == r.stored_value for r in first)
    december = stored(spark, target, "report")
    assert len(december) == 11
    month_end.close_month(spark, source, target, "2024-06-01")
    tables = ["postings", "postings_quarantine", "deposits", "deposits_quarantine", "balances", "positions", "controls", "report"]
    before = {t: stored(spark, target, t) for t in tables}
    assert set(december) < set(before["report"]) and len(before["report"]) == 22
    month_end.close_month(spark, source, target, "2024-06-30")
    assert {t: stored(spark, target, t) for t in tables} == before


def test_a_failed_control_releases_nothing(spark, source, scratch, monkeypatch):
    target = f"{scratch}/close"
    positions = month_end.series.customer_month_end_positions
    monkeypatch.setattr(month_end.series, "customer_month_end_positions", lambda *a: positions(*a).where(F.col("customer_id") != 3))
    controls = {r.control: r.passed for r in month_end.close_month(spark, source, target, "2023-12-01").collect()}
    assert [c for c, passed in controls.items() if not passed] == ["positions_vnd"]
    assert read_or_none(spark, f"{target}/report") is None
