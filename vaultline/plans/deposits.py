"""Deposit-book analytics: maturities, placements, terms, renewals, large items.

All jobs start from the valid deposits (distinct per product and deposit_id,
with maturity after start) and aggregate with map-side combining. Amounts are
converted to dong at the standard rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, STANDARD, Rates, bucket, zero
from vaultline.functions.text import clean_kind
from vaultline.functions.time import as_date
from vaultline.operators.positions import live_deposits_at
from vaultline.plans.asof import DEFAULT_AS_OF
from vaultline.plans.loads import deposits_load
from vaultline.sources.tables import Tables, job

# Default maturity bands of the ladder, in days to maturity.
DEFAULT_LADDER_LIMITS = (30, 90, 180, 365)
# Default window and threshold of the large-placement report.
DEFAULT_PLACEMENT_THRESHOLD = 1_000_000_000


def _valid(tables: Tables, rates: Rates = STANDARD) -> DataFrame:
    d = deposits_load(tables)
    return (d.withColumn("bucket", bucket(F.col("currency")))
            .withColumn("amount_vnd", rates.to_base(F.col("amount"), F.col("currency"))))


def maturities_by_month(tables: Tables) -> DataFrame:
    """Principal falling due per month of maturity, product and bucket."""
    return (_valid(tables).groupBy(F.trunc("maturity_date", "month").alias("month"), "product", "bucket")
            .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount_vnd").cast(AMOUNT).alias("amount_vnd")))


def new_deposits_by_month(tables: Tables) -> DataFrame:
    """New placements per month of start, product and bucket, with placing customers."""
    return (_valid(tables).groupBy(F.trunc("start_date", "month").alias("month"), "product", "bucket")
            .agg(F.count(F.lit(1)).alias("deposits"), F.count_distinct("customer_id").alias("customers"),
                 F.sum("amount_vnd").cast(AMOUNT).alias("amount_vnd")))


def deposit_term_mix(tables: Tables) -> DataFrame:
    """Deposits by contractual term in months (days / 30.4375, halves away from zero)."""
    days = F.datediff("maturity_date", "start_date")
    months = F.round(days.cast("decimal(12,4)") / F.lit(30.4375).cast("decimal(10,4)"), 0).cast("int")
    return (_valid(tables).groupBy("product", months.alias("term_months"))
            .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount_vnd").cast(AMOUNT).alias("amount_vnd"))
            .withColumn("avg_amount_vnd", F.col("amount_vnd").cast("double") / F.col("deposits")))


def deposit_rollovers(tables: Tables) -> DataFrame:
    """Pairs (old, new) where new opens on old's maturity for the same customer, product, currency.

    An equi-join on (product, customer_id, currency, date): the date in the key
    spreads even a customer with many deposits over many join keys.
    """
    v = _valid(tables).where(F.col("customer_id").isNotNull())
    old = v.select("product", "customer_id", F.col("currency").alias("o_cur"),
                   F.col("deposit_id").alias("old_deposit_id"), F.col("maturity_date").alias("rollover_date"),
                   F.col("amount").alias("o_amt"))
    new = v.select(F.col("product").alias("n_product"), F.col("customer_id").alias("n_customer"),
                   F.col("currency").alias("n_cur"), F.col("deposit_id").alias("new_deposit_id"),
                   F.col("start_date").alias("n_start"), F.col("amount").alias("n_amt"))
    cond = ((F.col("product") == F.col("n_product")) & (F.col("customer_id") == F.col("n_customer"))
            & F.col("o_cur").eqNullSafe(F.col("n_cur")) & (F.col("rollover_date") == F.col("n_start"))
            & (F.col("old_deposit_id") != F.col("new_deposit_id")))
    return old.join(new, cond).select(
        "product", "old_deposit_id", "new_deposit_id", "customer_id", F.col("o_cur").alias("currency"),
        "rollover_date", (F.col("n_amt") - F.col("o_amt")).alias("amount_change"))


def large_placements(tables: Tables, from_day=None, to_day=None,
                     threshold=DEFAULT_PLACEMENT_THRESHOLD) -> DataFrame:
    """Placements at or above the dong threshold, with the customer kind.

    Those that start from from_day to to_day; without a day, that side is open.
    """
    v = deposits_load(tables)
    if from_day is not None:
        v = v.where(F.col("start_date") >= F.lit(as_date(from_day)))
    if to_day is not None:
        v = v.where(F.col("start_date") <= F.lit(as_date(to_day)))
    v = v.withColumn("amount_vnd", STANDARD.to_base(F.col("amount"), F.col("currency"), null_as_zero=False))
    big = v.where(F.col("amount_vnd") >= F.lit(threshold))
    kinds = tables.customers.select("customer_id", clean_kind("customer_kind").alias("customer_kind"))
    return big.join(kinds, "customer_id", "left").select(
        "product", "deposit_id", "customer_id", "customer_kind", "start_date", "currency", "amount_vnd")


def deposit_maturity_ladder(tables: Tables, d=DEFAULT_AS_OF, limits: Sequence[int] = DEFAULT_LADDER_LIMITS,
                            rates: Rates = STANDARD) -> DataFrame:
    """Live principal at d by product, bucket and band of days to maturity (all cells shown)."""
    limits = sorted(int(x) for x in limits)
    labels, lows = [], [1]
    for hi in limits:
        labels.append(f"{lows[-1]}-{hi}")
        lows.append(hi + 1)
    labels.append(f"{lows[-1]}+")
    days = F.datediff("maturity_date", F.lit(as_date(d)))
    band = None
    for hi, lab in zip(limits, labels):
        band = F.when(days <= hi, lab) if band is None else band.when(days <= hi, lab)
    band = band.otherwise(labels[-1]) if band is not None else F.lit(labels[-1])
    live = live_deposits_at(tables, [d], rates).withColumn("band_label", band)
    sums = live.groupBy("product", "bucket", "band_label").agg(
        F.count(F.lit(1)).alias("deposits"), F.sum("amount_vnd").alias("amount_vnd"))
    spark = tables.ledger.sparkSession
    grid = spark.createDataFrame([(p, b, lab) for p in ("term", "savings") for b in ("VND", "FOREIGN")
                                  for lab in labels], "product string, bucket string, band_label string")
    return grid.join(sums, ["product", "bucket", "band_label"], "left").select(
        "product", "bucket", "band_label", F.coalesce("deposits", F.lit(0)).cast("bigint").alias("deposits"),
        F.coalesce("amount_vnd", zero()).cast(AMOUNT).alias("amount_vnd"))


# Default period of the flow bridge: the report's two dates in time order.
DEFAULT_BRIDGE_FROM = "2023-12-31"
DEFAULT_BRIDGE_TO = "2024-06-30"


def deposit_flow_bridge(tables: Tables, from_day=DEFAULT_BRIDGE_FROM, to_day=DEFAULT_BRIDGE_TO,
                        rates: Rates = STANDARD) -> DataFrame:
    """Bridge live term and savings principal from one date to a later one.

    Per product and bucket: opening (live at from_day) + placed (start in
    (from_day, to_day]) - matured (maturity in (from_day, to_day]) = closing
    (live at to_day), in dong and in deposits. Deposits that start and mature
    inside the period appear in both flows. `renewed` is the part of `placed`
    opening on the maturity date of an earlier deposit of the same customer,
    product and currency.
    """
    a, b = as_date(from_day), as_date(to_day)
    if a > b:
        raise ValueError("from_day must not be after to_day")
    v = _valid(tables, rates)
    ends = (v.where(F.col("customer_id").isNotNull())
            .select("product", "customer_id", F.col("currency").alias("_cur"),
                    F.col("maturity_date").alias("_start")).distinct()
            .withColumn("_renewal", F.lit(True)))
    cond = ((v.product == ends.product) & (v.customer_id == ends.customer_id)
            & v.currency.eqNullSafe(ends._cur) & (v.start_date == ends._start))
    flagged = v.join(ends, cond, "left").select(v["*"], F.coalesce("_renewal", F.lit(False)).alias("renewal"))
    lo, hi = F.lit(a), F.lit(b)
    live_a = (F.col("start_date") <= lo) & (F.col("maturity_date") > lo)
    live_b = (F.col("start_date") <= hi) & (F.col("maturity_date") > hi)
    placed = (F.col("start_date") > lo) & (F.col("start_date") <= hi)
    matured = (F.col("maturity_date") > lo) & (F.col("maturity_date") <= hi)
    amt = F.col("amount_vnd")
    sums = flagged.where(live_a | live_b | placed | matured).groupBy("product", "bucket").agg(
        F.count(F.when(live_a, 1)).alias("opening_deposits"),
        F.sum(F.when(live_a, amt)).alias("opening_vnd"),
        F.count(F.when(placed, 1)).alias("placed_deposits"),
        F.sum(F.when(placed, amt)).alias("placed_vnd"),
        F.sum(F.when(placed & F.col("renewal"), amt)).alias("renewed_vnd"),
        F.count(F.when(matured, 1)).alias("matured_deposits"),
        F.sum(F.when(matured, amt)).alias("matured_vnd"),
        F.count(F.when(live_b, 1)).alias("closing_deposits"),
        F.sum(F.when(live_b, amt)).alias("closing_vnd"))
    spark = tables.ledger.sparkSession
    grid = spark.createDataFrame([(p, k) for p in ("term", "savings") for k in ("VND", "FOREIGN")],
                                 "product string, bucket string")
    counts = ["opening_deposits", "placed_deposits", "matured_deposits", "closing_deposits"]
    money_cols = ["opening_vnd", "placed_vnd", "renewed_vnd", "matured_vnd", "closing_vnd"]
    return grid.join(sums, ["product", "bucket"], "left").select(
        "product", "bucket",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(c, zero()).cast(AMOUNT).alias(c) for c in money_cols])


def split_placements(tables: Tables, threshold=DEFAULT_PLACEMENT_THRESHOLD, window_days: int = 7) -> DataFrame:
    """Customers whose placements below the threshold reach it together within a few days.

    A row per customer and day on which such a window ends with a placement.
    Placements are added up per customer and day first, so the window holds one
    row per day however many deposits a customer places.
    """
    small = _valid(tables).where(F.col("customer_id").isNotNull() & (F.col("amount_vnd") > 0)
                                 & (F.col("amount_vnd") < F.lit(threshold)))
    daily = small.groupBy("customer_id", F.col("start_date").alias("window_end")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_vnd").alias("vnd"))
    recent = (Window.partitionBy("customer_id").orderBy(F.unix_date("window_end"))
              .rangeBetween(1 - int(window_days), Window.currentRow))
    return (daily.select("customer_id", "window_end", F.min("window_end").over(recent).alias("first_start"),
                         F.sum("n").over(recent).alias("placements"),
                         F.sum("vnd").over(recent).cast(AMOUNT).alias("amount_vnd"))
            .where((F.col("placements") > 1) & (F.col("amount_vnd") >= F.lit(threshold))))


def customer_cohort_retention(tables: Tables, last_month="2024-12-01") -> DataFrame:
    """Of the customers who placed their first deposit in a month, how many hold one at later month ends.

    A row per cohort (first day of its month) and number of months after it, up
    to last_month. Deposits are spread over the month ends at which they are
    live and added up per customer before the cohort is looked up.
    """
    end = as_date(last_month)
    last = end.year * 12 + end.month
    number = lambda c: F.year(c) * 12 + F.month(c)
    held = _valid(tables).where(F.col("customer_id").isNotNull() & (number("start_date") <= last))
    first = held.groupBy("customer_id").agg(F.min(number("start_date")).alias("first"))
    # A deposit is live at the end of its first month, and of the others before the month in which it matures.
    until = F.least(number("maturity_date") - 1, F.lit(last))
    live = (held.where(number("start_date") <= until)
            .select("customer_id", "amount_vnd", F.explode(F.sequence(number("start_date"), until)).alias("month"))
            .groupBy("customer_id", "month").agg(F.sum("amount_vnd").alias("vnd")))
    active = (live.join(first, "customer_id").groupBy("first", (F.col("month") - F.col("first")).alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active"), F.sum("vnd").alias("vnd")))
    cells = (first.groupBy("first").agg(F.count(F.lit(1)).alias("customers"))
             .withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("first")))))
    month = F.col("first") - 1
    return cells.join(active, ["first", "months_after"], "left").select(
        F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("cohort"), "months_after", "customers",
        F.coalesce("active", F.lit(0).cast("bigint")).alias("active"), F.coalesce("vnd", zero()).cast(AMOUNT).alias("amount_vnd"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"))


maturities_by_month_job = job(maturities_by_month)
new_deposits_by_month_job = job(new_deposits_by_month)
deposit_term_mix_job = job(deposit_term_mix)
deposit_rollovers_job = job(deposit_rollovers)
large_placements_job = job(large_placements)
deposit_maturity_ladder_job = job(deposit_maturity_ladder)
deposit_flow_bridge_job = job(deposit_flow_bridge)
split_placements_job = job(split_placements)
customer_cohort_retention_job = job(customer_cohort_retention)
