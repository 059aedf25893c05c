"""Each customer's highest total deposit position over a period.

Positions change only where a posting becomes visible, a deposit starts or one
matures. A running sum over the days gives every position. The calendar bounds
the changes of any customer: an account has one a day and currency, and deposits are
added up per customer and day. They are sorted once, by customer and day; all later steps follow that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, STANDARD, Rates, zero
from vaultline.functions.time import as_date
from vaultline.operators.snapshot import carried_bins, visible_at_cutoff
from vaultline.plans.loads import deposits_load
from vaultline.sources.tables import Tables, job

PARTS = ("demand_vnd", "term_vnd", "savings_vnd")


def _demand_changes(tables: Tables, first, last, rates: Rates) -> DataFrame:
    """customer_id, day and how much the demand balances of the customer's account change that day."""
    keys = ["account_id", "currency"]
    held = carried_bins(tables.postings(), keys, visible_at_cutoff(), first, last).withColumn(
        "vnd", rates.to_base(F.col("balance"), F.col("currency")))
    before = F.lag("vnd", 1, 0).over(Window.partitionBy(*keys).orderBy("_bin"))
    changes = held.select("account_id", F.col("_bin").alias("day"), (F.col("vnd") - before).cast(AMOUNT).alias("demand_vnd"))
    holders = tables.customers.where("account_id is not null").select("customer_id", "account_id")
    return changes.join(holders, "account_id").select(
        "customer_id", "day", "demand_vnd", zero().alias("term_vnd"), zero().alias("savings_vnd"))


def _deposit_changes(tables: Tables, first, last, rates: Rates) -> DataFrame:
    """The same for deposits: their principal comes on the first day and goes on the day of maturity."""
    live = deposits_load(tables).where((F.col("start_date") <= F.lit(last)) & (F.col("maturity_date") > F.lit(first)))
    vnd = rates.to_base(F.col("amount"), F.col("currency"))
    steps = F.inline(F.array(F.struct(F.greatest("start_date", F.lit(first)).alias("day"), vnd.alias("vnd")),
                             F.struct(F.col("maturity_date").alias("day"), (-vnd).cast(AMOUNT).alias("vnd"))))
    of = lambda p: F.sum(F.when(F.col("product") == p, F.col("vnd")).otherwise(zero())).alias(f"{p}_vnd")
    return (live.where("customer_id is not null").select("customer_id", "product", steps).where(F.col("day") <= F.lit(last))
            .groupBy("customer_id", "day").agg(zero().alias("demand_vnd"), of("term"), of("savings")))


def customer_peak_positions(tables: Tables, from_day="2023-01-01", to_day="2024-12-31", rates: Rates = STANDARD) -> DataFrame:
    """customer_id, peak_vnd, peak_day (the first), peak_days (how many) and the three parts on peak_day.

    Every day of the period counts, and every customer has a row.
    """
    first, last = as_date(from_day), as_date(to_day)
    customers = tables.customers.where("customer_id is not null").select(
        "customer_id", F.lit(first).alias("day"), *[zero().alias(p) for p in PARTS], F.lit(True).alias("listed"))
    changes = (_demand_changes(tables, first, last, rates).unionByName(_deposit_changes(tables, first, last, rates))
               .withColumn("listed", F.lit(False)).unionByName(customers))
    # Changes of one day are peers: each has the sum after all of them, and only the last lasts until the next day.
    whole = Window.partitionBy("customer_id")
    days = whole.orderBy("day")
    held = changes.select("customer_id", "day", "listed", F.coalesce(F.lead("day").over(days), F.date_add(F.lit(last), 1)).alias("until"),
                          *[F.sum(p).over(days).cast(AMOUNT).alias(p) for p in PARTS])
    held = held.withColumn("peak_vnd", sum((F.col(p) for p in PARTS[1:]), F.col(PARTS[0])).cast(AMOUNT))
    best = held.select("*", F.max("peak_vnd").over(whole).alias("most"), F.max("listed").over(whole).alias("known"))
    return best.where("known and peak_vnd = most").groupBy("customer_id").agg(
        F.min(F.struct("day", "peak_vnd", *PARTS)).alias("first"), F.sum(F.datediff("until", "day")).cast("int").alias("peak_days")).select(
        "customer_id", "first.peak_vnd", F.col("first.day").alias("peak_day"), "peak_days", *[f"first.{p}" for p in PARTS])


customer_peak_positions_job = job(customer_peak_positions)
