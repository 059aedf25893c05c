"""How long money has stayed in deposits through unbroken renewals.

A deposit renews another when it starts on the other's maturity date, for the
same product, customer and currency. Only the dates matter for the chains, so
deposits are first reduced to their distinct (start, maturity) pairs. The calendar
bounds these for each customer, whatever share of all deposits one customer has.
A single pass over the pairs in order of start then follows chains of any length:
whatever matures on a day started earlier and is already settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.loads import deposits_load
from vaultline.sources.tables import Tables, job

OWNER = ["product", "customer_id", "money"]
PAIR = [*OWNER, "start_date", "maturity_date"]
CHAIN = pa.schema([("product", pa.string()), ("customer_id", pa.int64()), ("money", pa.string()), ("start_date", pa.date32()),
                   ("maturity_date", pa.date32()), ("renewals", pa.int32()), ("first_start", pa.date32()), ("renewed", pa.bool_())])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of sorted pairs; pairs that neither renew nor are renewed are left out."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    found: list[tuple] = []
    for owner, pairs in groupby(rows, lambda r: r[:3]):
        pairs = [r[3:] for r in pairs]
        starts, matured = {s for s, _ in pairs}, {}
        for start, maturity in pairs:
            renewals, first = matured.get(start, (0, start))
            if renewals or maturity in starts:
                found.append((*owner, start, maturity, renewals, first, maturity in starts))
            most, earliest = matured.get(maturity, (0, first))
            matured[maturity] = max(most, renewals + 1), min(earliest, first)
        if len(found) > 50_000:
            yield _batch(found)
            found = []
    yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(CHAIN)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CHAIN)], schema=CHAIN)


def renewal_chains(tables: Tables) -> DataFrame:
    """Per deposit: how many renewals led to it, since when its money is held, and whether it was renewed.

    renewals is the length of the longest chain that ends at the deposit,
    first_start the earliest start of all deposits that it goes back to, held_days
    the days from there to its maturity. Deposits without a customer renew nothing.
    """
    deposits = deposits_load(tables).withColumn("money", F.coalesce("currency", F.lit("")))
    chains = (deposits.where("customer_id is not null").select(*PAIR).distinct()
              .repartition(*OWNER).sortWithinPartitions(*PAIR)
              .mapInArrow(_follow, "product string, customer_id long, money string, start_date date, maturity_date date, "
                                   "renewals int, first_start date, renewed boolean"))
    first = F.coalesce("first_start", "start_date")
    return deposits.join(chains, PAIR, "left").select(
        "product", "deposit_id", "customer_id", F.coalesce("renewals", F.lit(0)).alias("renewals"), first.alias("first_start"),
        F.datediff("maturity_date", first).alias("held_days"), F.coalesce("renewed", F.lit(False)).alias("renewed"))


renewal_chains_job = job(renewal_chains)
