"""Balances and deposits at dates, per account, per customer, per bucket.

All outputs are long frames keyed by `as_of`, so one plan serves a two-date
report, a single date, or a month-end series alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, STANDARD, Rates, bucket, zero
from vaultline.functions.time import as_date
from vaultline.operators.intervals import live_at, live_in_any
from vaultline.operators.snapshot import latest_as_of, latest_on_grid, visible_at_cutoff, visible_end_of_day
from vaultline.sources.tables import Tables


def _is_month_end_run(ds: list) -> bool:
    import datetime as dt
    if len(ds) < 2:
        return False
    ends = [(d + dt.timedelta(days=1)).day == 1 for d in ds]
    months = [(d.year * 12 + d.month) for d in ds]
    return all(ends) and months == list(range(months[0], months[0] + len(ds)))


def balances_at(postings: DataFrame, dates: Sequence, keys: Sequence[str] = ("account_id", "currency"),
                carry: Sequence[str] = (), end_of_day: bool = False) -> DataFrame:
    """Latest posting per key at each date (cut-off d 00:00:00, or the end of d).

    A few dates use one conditional aggregate; longer lists (a run of month
    ends, or any dates) bin postings to the first listed date they count at,
    so the cost does not grow with the number of dates.
    """
    ds = sorted({as_date(d) for d in dates})
    if len(ds) <= 4:
        return latest_as_of(postings, ds, keys, carry, end_of_day)
    visible = visible_end_of_day() if end_of_day else visible_at_cutoff()
    if _is_month_end_run(ds):
        return latest_on_grid(postings, keys, visible, ds[0], ds[-1],
                              grid="month_end", carry=carry)
    return latest_on_grid(postings, keys, visible, ds[0], ds[-1], grid="dates",
                          carry=carry, dates=ds)


def demand_by_account(tables: Tables, dates: Sequence, rates: Rates = STANDARD,
                      by_bucket: bool = False) -> DataFrame:
    """as_of, account_id[, bucket], demand_vnd, pairs.

    Per account and date: the latest balance of every currency line,
    converted and summed (NULL balance as 0).
    """
    snap = balances_at(tables.postings(), dates)
    keys = ["as_of", "account_id"] + (["bucket"] if by_bucket else [])
    return (snap.withColumn("bucket", bucket(F.col("currency")))
            .withColumn("amount_vnd", rates.to_base(F.col("balance"), F.col("currency")))
            .groupBy(*keys)
            .agg(F.sum("amount_vnd").alias("demand_vnd"), F.count(F.lit(1)).alias("pairs")))


def live_deposits_at(tables: Tables, dates: Sequence, rates: Rates = STANDARD,
                     products: Sequence[str] = ("term", "savings")) -> DataFrame:
    """One row per (as_of, product, deposit_id) live at the date, with amount_vnd.

    Filters to the dates' span before removing repeated rows, so the distinct
    only shuffles deposits that can be live.
    """
    ds = sorted({as_date(d) for d in dates})
    rows = tables.deposits().where(F.col("product").isin(*products)).where(live_in_any(ds))
    distinct = tables.distinct_deposits(rows)
    live = distinct.withColumn("as_of", F.explode(F.filter(
        F.array(*[F.lit(d) for d in ds]), lambda d: live_at(d))))
    return (live.withColumn("bucket", bucket(F.col("currency")))
            .withColumn("amount_vnd", rates.to_base(F.col("amount"), F.col("currency"))))


def customer_position_parts(tables: Tables, dates: Sequence, rates: Rates = STANDARD,
                            by_bucket: bool = False, demand: DataFrame | None = None,
                            live: DataFrame | None = None) -> DataFrame:
    """as_of, customer_id[, bucket], demand_vnd, term_vnd, savings_vnd, live_deposits.

    Only customers present in `customers` and only (date, customer) pairs with
    an account posting or a live deposit appear; callers left-join to the
    customer list where every customer must show. A shared account counts in
    full for each holder. `demand` (from `demand_by_account(..., by_bucket=True)`)
    and `live` (from `live_deposits_at`) may be passed in so a report computes
    each only once.
    """
    cust = tables.customers.select("customer_id", "account_id")
    keys = ["as_of", "customer_id"] + (["bucket"] if by_bucket else [])
    if demand is None:
        demand = demand_by_account(tables, dates, rates, by_bucket)
    elif not by_bucket:
        demand = demand.groupBy("as_of", "account_id").agg(F.sum("demand_vnd").alias("demand_vnd"))
    held = (cust.where(F.col("account_id").isNotNull())
            .join(demand, "account_id")
            .select(*keys, F.col("demand_vnd"), zero().alias("term_vnd"),
                    zero().alias("savings_vnd"), F.lit(0).cast("bigint").alias("live_deposits")))
    live = (live if live is not None else live_deposits_at(tables, dates, rates)).where(
        F.col("customer_id").isNotNull())
    deposits = (live.groupBy(*keys).agg(
        zero().alias("demand_vnd"),
        F.sum(F.when(F.col("product") == "term", F.col("amount_vnd")).otherwise(zero())).alias("term_vnd"),
        F.sum(F.when(F.col("product") == "savings", F.col("amount_vnd")).otherwise(zero())).alias("savings_vnd"),
        F.count(F.lit(1)).alias("live_deposits"))
        .join(cust.select("customer_id"), "customer_id", "left_semi"))
    both = held.unionByName(deposits.select(*held.columns))
    return both.groupBy(*keys).agg(
        F.sum("demand_vnd").cast(AMOUNT).alias("demand_vnd"),
        F.sum("term_vnd").cast(AMOUNT).alias("term_vnd"),
        F.sum("savings_vnd").cast(AMOUNT).alias("savings_vnd"),
        F.sum("live_deposits").alias("live_deposits"))
