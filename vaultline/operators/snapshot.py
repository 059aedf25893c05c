"""Point-in-time ledger snapshots.

Each ledger row carries the balance *after* a posting, so a position at a date
is the latest row, not a sum. "Latest" is the greatest (txn_time, txn_id).

Both operators aggregate by the snapshot key (a `max` over the posting struct), never a window
over raw postings: the partial aggregate runs before the shuffle, so an account
holding a third of all rows still leaves each map task as a single row per
date. Re-delivered copies of a posting are identical and need no distinct.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.time import as_date, cutoff

LATEST_COLS = ("txn_id", "txn_time", "balance")


def _record(value_cols) -> "F.Column":
    """The posting as a struct ordered by (txn_time, txn_id): `max` picks the latest."""
    return F.struct(F.col("txn_time").alias("_t"), F.col("txn_id").alias("_i"),
                    *[F.col(c).alias(c) for c in value_cols if c not in ("txn_time", "txn_id")])


def _unpack(rec: str, value_cols) -> list:
    names = {"txn_time": "_t", "txn_id": "_i"}
    return [F.col(f"{rec}.{names.get(c, c)}").alias(c) for c in value_cols]


def latest_as_of(postings: DataFrame, dates: Sequence, keys: Sequence[str] = ("account_id", "currency"),
                 carry: Sequence[str] = (), end_of_day: bool = False) -> DataFrame:
    """Latest posting per key at each of a few dates, in one pass.

    Returns `as_of, *keys, txn_id, txn_time, balance, *carry` with one row per
    (date, key) that has a posting at txn_time <= date 00:00:00, or with
    `end_of_day` before the next midnight. Rows after
    the last date are filtered at the scan. One conditional `max` per date over
    the posting struct; use `latest_on_grid` for long series of dates.
    """
    ds = sorted({as_date(d) for d in dates})
    value_cols = list(LATEST_COLS) + [c for c in carry if c not in LATEST_COLS]
    rec = _record(value_cols)

    def seen(d):
        return F.col("txn_time") < cutoff(d + dt.timedelta(days=1)) if end_of_day else F.col("txn_time") <= cutoff(d)

    per_key = (postings.where(seen(ds[-1]))
               .groupBy(*keys)
               .agg(*[F.max(F.when(seen(d), rec)).alias(f"_r{i}")
                      for i, d in enumerate(ds)]))
    rows = F.array(*[F.struct(F.lit(d).alias("as_of"), F.col(f"_r{i}").alias("_rec"))
                     for i, d in enumerate(ds)])
    return (per_key.select(*keys, F.inline(rows))
            .where(F.col("_rec").isNotNull())
            .select("as_of", *keys, *_unpack("_rec", value_cols)))


def _bin_expr(visible_from, first, grid: str, dates: Sequence | None = None):
    vis = visible_from if not isinstance(visible_from, str) else F.col(visible_from)
    if grid == "day":
        return F.greatest(vis, F.lit(first))
    if grid == "month_end":
        return F.last_day(F.greatest(vis, F.lit(first)))
    if grid == "dates":
        listed = F.array(*[F.lit(d) for d in dates])
        return F.get(F.filter(listed, lambda d: d >= vis), 0)
    raise ValueError(f"unknown grid {grid!r}")


def carried_bins(postings: DataFrame, keys: Sequence[str], visible_from, first, last,
                 grid: str = "day", carry: Sequence[str] = (), dates: Sequence | None = None) -> DataFrame:
    """Per key and grid bin: the latest posting visible at that bin, carried forward.

    `visible_from` is a DATE column: the first grid date at which a posting
    counts. Postings are binned to the first grid date at or after it, the
    latest is kept per (key, bin) by an aggregate that combines map-side, and a running maximum
    over each key's bins carries it forward. The running maximum (rather than
    "last bin wins") keeps the result right when a later bin receives postings
    older than an earlier bin's, as with knowledge-time cut-offs. With
    grid="dates" the grid is the sorted list `dates` (any spacing).

    Returns `*keys, _bin, _next, txn_id, txn_time, balance, *carry`, where
    `_next` is the key's next bin (NULL for the last). The value holds on
    every grid date from `_bin` up to the one before `_next` (or `last`).
    """
    first, last = as_date(first), as_date(last)
    value_cols = list(LATEST_COLS) + [c for c in carry if c not in LATEST_COLS]
    per_bin = (postings.withColumn("_bin", _bin_expr(visible_from, first, grid, dates))
               .where(F.col("_bin") <= F.lit(last))
               .groupBy(*keys, "_bin").agg(F.max(_record(value_cols)).alias("_rec")))
    run = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy(*keys).orderBy("_bin")
    carried = per_bin.select(*keys, "_bin", F.lead("_bin").over(nxt).alias("_next"),
                             F.max("_rec").over(run).alias("_run"))
    return carried.select(*keys, "_bin", "_next", *_unpack("_run", value_cols))


def latest_on_grid(postings: DataFrame, keys: Sequence[str], visible_from, first, last,
                   grid: str = "day", carry: Sequence[str] = (), dates: Sequence | None = None) -> DataFrame:
    """Latest posting per key on every date of a day or month-end grid.

    Returns `as_of, *keys, txn_id, txn_time, balance, *carry` for every grid
    date from the key's first visible posting to `last`. Work is proportional
    to postings plus output rows.
    """
    last = as_date(last)
    value_cols = list(LATEST_COLS) + [c for c in carry if c not in LATEST_COLS]
    carried = carried_bins(postings, keys, visible_from, first, last, grid, carry, dates)
    if grid == "dates":
        listed = F.array(*[F.lit(d) for d in dates])
        nxt = F.coalesce(F.col("_next"), F.date_add(F.lit(last), 1))
        span = F.filter(listed, lambda d: (d >= F.col("_bin")) & (d < nxt))
    elif grid == "day":
        span = F.sequence(F.col("_bin"), F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last)))
    else:
        start = F.trunc(F.col("_bin"), "month")
        stop = F.trunc(F.coalesce(F.add_months(F.col("_next"), -1), F.lit(last)), "month")
        span = F.transform(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")), lambda m: F.last_day(m))
    return carried.select(F.explode(span).alias("as_of"), *keys, *value_cols)


def visible_at_cutoff() -> "F.Column":
    """First date d with txn_time <= d 00:00:00 (the report's cut-off rule)."""
    t = F.col("txn_time")
    d = F.to_date(t)
    return F.when(t == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))


def visible_end_of_day() -> "F.Column":
    """First date D with txn_time < (D + 1) 00:00:00 (end-of-day balances)."""
    return F.to_date(F.col("txn_time"))
