"""Predecessor lookup within long per-key sequences, without hot-key windows.

A window partitioned by account puts an account with a third of all postings
in one task. Here the sequence is cut into (key, time-bucket) pieces: each
row's predecessor inside its piece comes from a window over that piece only,
and the first row of a piece takes the last row of the key's previous
non-empty piece, found by an aggregate per piece and a window over the
key's (few) pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_predecessor(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                     values: Sequence[str]) -> DataFrame:
    """Add `prev_<v>` columns and `has_prev` holding the previous row's values per key.

    `order` names columns that order rows uniquely within a key (for example
    txn_time, txn_id); `bucket` must be monotone in that order (for example
    the hour of the row's time).
    """
    keys, order, values = list(keys), list(order), list(values)
    d = df.withColumn("_bkt", bucket)
    piece = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    d = d.withColumn("_in_has", F.lag(F.lit(True)).over(piece))
    for v in values:
        d = d.withColumn(f"_in_{v}", F.lag(v).over(piece))
    last = d.groupBy(*keys, "_bkt").agg(F.max(F.struct(*order, *[F.col(v).alias(f"_v_{v}") for v in values]))
                                        .alias("_last"))
    pieces = Window.partitionBy(*keys).orderBy("_bkt")
    carry = last.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_bkt").alias("_c_bkt"),
                        F.lag("_last").over(pieces).alias("_pp"))
    same = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [F.col("_bkt") == F.col("_c_bkt")]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    d = d.join(carry, cond).drop(*[f"_c_{k}" for k in keys], "_c_bkt")
    first_in_piece = F.col("_in_has").isNull()
    out = d.withColumn("has_prev", F.when(first_in_piece, F.col("_pp").isNotNull()).otherwise(F.lit(True)))
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(first_in_piece, F.col(f"_pp._v_{v}")).otherwise(F.col(f"_in_{v}")))
    return out.drop("_bkt", "_in_has", "_pp", *[f"_in_{v}" for v in values])
