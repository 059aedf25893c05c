"""Every balance with the business time it held and the time it was known.

A posting's balance holds until the next posting of the same account and currency
among those known at the time; a later arrival can bring that end forward. Going
from the latest posting back, a stack holds the postings that can still end an
earlier balance: the next one, and each further one that was known before all
between. They give the posting's spans, then those known no earlier are dropped.

An account's postings are dealt by day. Each day also gets copies of the few later
postings that can end its balances, so the days of an account of any size are
worked on apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.sources.tables import Tables, job

LINE = ["account_id", "currency"]
ENDER = "account_id long, currency string, day date, txn_id long, txn_time timestamp_ntz, loaded_at timestamp_ntz"
HISTORY = ("txn_id long, account_id long, currency string, balance decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz, "
           "known_from timestamp_ntz, known_to timestamp_ntz")
TIME = pa.timestamp("us")


def _micros(column: pa.Array) -> list[int]:
    return column.cast(TIME).cast(pa.int64()).to_pylist()


def _push(stack: list[tuple[int, int, int]], row: tuple[int, int, int]) -> None:
    """Add a posting (time, known from, id) that comes before all on the stack."""
    while stack and stack[-1][1] >= row[1]:
        stack.pop()
    stack.append(row)


def _later_enders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each account, currency and day, the later postings that can end a balance of the day.

    Rows hold, latest first, the postings of each day that can end a balance of an
    earlier day.
    """
    def rows():
        for b in batches:
            yield from zip(b.column("account_id").to_pylist(), b.column("currency").to_pylist(), b.column("day").to_pylist(),
                           _micros(b.column("txn_time")), _micros(b.column("loaded_at")), b.column("txn_id").to_pylist())

    def batch(found: list[tuple]) -> pa.RecordBatch:
        account, currency, day, time, known, txn = zip(*found) if found else [()] * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(account, pa.int64()), pa.array(currency, pa.string()), pa.array(day, pa.date32()), pa.array(txn, pa.int64()),
             pa.array(time, pa.int64()).cast(TIME), pa.array(known, pa.int64()).cast(TIME)],
            ["account_id", "currency", "day", "txn_id", "txn_time", "loaded_at"])

    found: list[tuple] = []
    for line, of_line in groupby(rows(), lambda r: r[:2]):
        stack: list[tuple[int, int, int]] = []
        for day, of_day in groupby(of_line, lambda r: r[2]):
            own = [r[3:] for r in of_day]
            earliest = min(known for _, known, _ in own)
            for later in reversed(stack):
                found.append((*line, day, *later))
                if later[1] <= earliest:
                    break
            for row in own:
                _push(stack, row)
        if len(found) > 50_000:
            yield batch(found)
            found = []
    yield batch(found)


def _ends(stack: list[tuple[int, int, int]], known: int) -> list[tuple[int | None, int, int | None]]:
    """(end, known from, known to) of a posting known from a time on, given those that can end it."""
    spans: list[tuple[int | None, int, int | None]] = []
    until = None
    for end, arrived, _ in reversed(stack):
        since = max(arrived, known)
        if spans and spans[-1][0] == end:
            spans[-1] = end, since, spans[-1][2]
        else:
            spans.append((end, since, until))
        until = since
        if arrived <= known:
            return spans
    return [*spans, (None, known, until)]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The history of postings that are sorted by account, currency and day, latest first."""
    group, stack = None, []
    for b in batches:
        found: list[tuple] = []
        keys = zip(b.column("account_id").to_pylist(), b.column("currency").to_pylist(), b.column("day").to_pylist())
        rows = zip(keys, _micros(b.column("txn_time")), _micros(b.column("loaded_at")), b.column("txn_id").to_pylist(), b.column("copied").to_pylist())
        for i, (key, time, known, txn, copied) in enumerate(rows):
            if key != group:
                group, stack = key, []
            if not copied:
                found.extend((i, *span) for span in _ends(stack, known) if span[0] != time)
            _push(stack, (time, known, txn))
        place, *times = zip(*found) if found else [()] * 4
        held = b.take(pa.array(place, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [held.column(c) for c in ("txn_id", "account_id", "currency", "balance", "txn_time")]
            + [pa.array(c, pa.int64()).cast(TIME) for c in times],
            ["txn_id", "account_id", "currency", "balance", "valid_from", "valid_to", "known_from", "known_to"])


def balance_history(tables: Tables) -> DataFrame:
    """txn_id, account_id, currency, balance, valid_from, valid_to, known_from and known_to.

    One row per posting and longest time over which its end was known to be the
    same. Starts are included, ends excluded, NULL means no end. Balances that
    never held, because another posting has the same time, are left out.
    """
    postings = tables.distinct_postings().select(*LINE, F.to_date("txn_time").alias("day"), "txn_id", "txn_time", "loaded_at", "balance")
    order = [F.desc("txn_time"), F.desc("txn_id")]
    earlier = Window.partitionBy(*LINE, "day").orderBy("txn_time", "txn_id").rowsBetween(Window.unboundedPreceding, -1)
    first_known = F.min("loaded_at").over(earlier)
    enders = postings.withColumn("before", first_known).where(F.col("before").isNull() | (F.col("loaded_at") < F.col("before")))
    copies = (enders.drop("before", "balance").repartition(*LINE).sortWithinPartitions(*LINE, *order).mapInArrow(_later_enders, ENDER))
    rows = postings.withColumn("copied", F.lit(False)).unionByName(copies.withColumn("copied", F.lit(True)), allowMissingColumns=True)
    return rows.repartition(*LINE, "day").sortWithinPartitions(*LINE, "day", *order).mapInArrow(_spans, HISTORY)


balance_history_job = job(balance_history)
