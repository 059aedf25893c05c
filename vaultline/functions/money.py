"""Currency conversion, buckets and exact decimal shares.

Amounts are `DECIMAL(18,2)` in their own currency. Conversion to dong
multiplies by an exact rate, so no float ever enters an amount.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOMESTIC = "VND"
FOREIGN = "FOREIGN"
BUCKETS = (DOMESTIC, FOREIGN)

AMOUNT = T.DecimalType(38, 2)
MONEY = T.DecimalType(18, 2)

# Dong per unit of currency used by the deposit report: VND 1, USD 25,000,
# EUR 33,000; any other code (NULL and empty included) converts at 20,000.
STANDARD_RATES = {"VND": 1, "USD": 25000, "EUR": 33000}
STANDARD_FALLBACK = 20000


@dataclass(frozen=True)
class Rates:
    """A rate table: code -> dong per unit, plus a fallback for other codes."""

    table: dict = field(default_factory=lambda: dict(STANDARD_RATES))
    fallback: object = STANDARD_FALLBACK

    def rate(self, code: Column) -> Column:
        """Rate for a clean (trimmed, upper-cased) currency code column."""
        expr = None
        for k, v in self.table.items():
            lit = _rate_literal(v)
            expr = (F.when(code == k, lit) if expr is None
                    else expr.when(code == k, lit))
        fb = _rate_literal(self.fallback)
        return fb if expr is None else expr.otherwise(fb)

    def to_base(self, amount: Column, code: Column, null_as_zero: bool = True) -> Column:
        """amount x rate as DECIMAL(38,2); a NULL amount gives 0 unless told otherwise."""
        v = (amount * self.rate(code)).cast(AMOUNT)
        return F.coalesce(v, F.lit(0).cast(AMOUNT)) if null_as_zero else v


STANDARD = Rates()


def _rate_literal(v) -> Column:
    if isinstance(v, int):
        return F.lit(v)
    d = Decimal(str(v))
    if d < 0:
        raise ValueError("exchange rates must be non-negative")
    scale = max(0, -d.as_tuple().exponent)
    digits = max(len(d.as_tuple().digits), scale + 1)
    return F.lit(d).cast(T.DecimalType(min(38, digits), scale))


def bucket(code: Column) -> Column:
    """'VND' for the domestic code, 'FOREIGN' for everything else (NULL included)."""
    return F.when(code == DOMESTIC, F.lit(DOMESTIC)).otherwise(F.lit(FOREIGN))


def zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), zero())


def money(c: Column) -> Column:
    """Store as DECIMAL(18,2): rounds half away from zero, raises on overflow."""
    return c.cast(MONEY)


def percent_of(amount: Column, total: Column) -> Column:
    """amount / total x 100 rounded half away from zero to 2 places, exactly.

    Works on integer hundredths of a percent: an exact integral division and
    its remainder decide the rounding, so no intermediate rounding can shift
    a tie. NULL when the total is 0 or NULL.
    """
    n = (amount.cast(T.DecimalType(36, 2)) * 10000).cast(T.DecimalType(38, 2))
    t = total.cast(T.DecimalType(38, 2))
    q = F.call_function("div", n, t).cast(T.DecimalType(38, 0))
    r = n - q * t
    step = F.when(F.abs(r) * 2 >= F.abs(t), F.signum(n) * F.signum(t)).otherwise(0)
    pct = ((q + step.cast(T.DecimalType(1, 0))) / 100).cast(MONEY)
    return F.when(t != 0, pct)
