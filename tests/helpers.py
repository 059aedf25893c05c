"""Comparison helpers: Spark results against DuckDB or Python expectations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("ledger", "term_deposits", "savings_deposits", "customers", "business_types", "exchange_rates")


def duck(sql: str, source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalise_rows(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(norm(Decimal(str(v)) if isinstance(v, Decimal) else v) for v in r)] += 1
    return out


def assert_same_rows(got, expected):
    g, e = normalise_rows(got), normalise_rows(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:5]}\nextra {len(extra)}: {list(extra)[:5]}")
