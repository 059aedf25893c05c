"""Validity intervals of deposits.

A deposit is live at d when start_date <= d < maturity_date; a NULL bound makes
the comparison NULL, so the deposit is never live. `between` would be wrong:
it is closed at both ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.time import as_date


def live_at(d, start: str = "start_date", end: str = "maturity_date") -> Column:
    d = F.lit(as_date(d)) if not isinstance(d, Column) else d
    return (F.col(start) <= d) & (F.col(end) > d)


def live_in_any(dates: Sequence, start: str = "start_date", end: str = "maturity_date") -> Column:
    """Cheap pre-filter (pushed to the scan): live at some date of the list."""
    ds = sorted({as_date(x) for x in dates})
    return (F.col(start) <= F.lit(ds[-1])) & (F.col(end) > F.lit(ds[0]))


def live_as_of(deposits: DataFrame, dates: Sequence) -> DataFrame:
    """One row per (as_of, deposit row) live at that date, for a few dates."""
    ds = sorted({as_date(x) for x in dates})
    pre = deposits.where(live_in_any(ds))
    tagged = pre.withColumn("as_of", F.explode(F.array(*[
        F.when(live_at(d), F.lit(d)) for d in ds])))
    return tagged.where(F.col("as_of").isNotNull())


def valid_interval() -> Column:
    """Both bounds present and maturity after start."""
    return (F.col("start_date").isNotNull() & F.col("maturity_date").isNotNull()
            & (F.col("maturity_date") > F.col("start_date")))
