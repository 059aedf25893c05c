"""Exact conversion and share arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.functions.money import STANDARD, Rates, percent_of


def _stored(x):
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _pct(a, t):
    a, t = _stored(a), _stored(t)
    if t == 0:
        return None
    return (a * 100 / t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


CASES = [("59.375", "100"), ("40.625", "100"), ("-1.005", "1"), ("1", "3"), ("2", "3"), ("0", "0"),
         ("123456789012345.67", "987654321098765.43"), ("-5", "-8"), ("7", "-16"), ("0.01", "0.03")]


@pytest.mark.parametrize("a,t", CASES)
def test_percent_is_exact_half_away_from_zero(spark, a, t):
    df = spark.createDataFrame([(Decimal(a), Decimal(t))], "a decimal(18,2), t decimal(18,2)")
    got = df.select(percent_of(F.col("a"), F.col("t")).alias("p")).first().p
    assert got == _pct(a, t)


def test_standard_and_custom_rates(spark):
    df = spark.createDataFrame([(Decimal("1.00"), c) for c in ("VND", "USD", "EUR", "JPY", None)],
                               "a decimal(18,2), c string")
    got = [r.v for r in df.select(STANDARD.to_base(F.col("a"), F.col("c")).alias("v")).collect()]
    assert got == [Decimal(x) for x in ("1.00", "25000.00", "33000.00", "20000.00", "20000.00")]
    custom = Rates({"USD": "25432.505"}, fallback=0)
    got = [r.v for r in df.select(custom.to_base(F.col("a"), F.col("c")).alias("v")).collect()]
    assert got == [Decimal(x) for x in ("0.00", "25432.51", "0.00", "0.00", "0.00")]
