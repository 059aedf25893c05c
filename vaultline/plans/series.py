"""Time series of balances, totals and positions over day and month-end grids.

Snapshots over a grid never re-scan the ledger per date: postings are binned
to the first grid date they count at, reduced per (account, currency, bin),
and carried forward. Totals use the change of each line's carried value, so
their cost grows with postings, not with lines x days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, STANDARD, Rates, bucket, zero
from vaultline.functions.text import clean_kind
from vaultline.functions.time import as_date, month_ends, posting_order
from vaultline.operators.positions import customer_position_parts
from vaultline.operators.snapshot import carried_bins, latest_on_grid, visible_at_cutoff, visible_end_of_day
from vaultline.plans.loads import deposits_load
from vaultline.plans.report import report_lines
from vaultline.sources.tables import Tables, job

# Default ranges: the years that the ledger spans.
DEFAULT_FIRST_MONTH = "2023-01-01"
DEFAULT_LAST_MONTH = "2024-12-01"
DEFAULT_FROM_DAY = "2023-01-01"
DEFAULT_TO_DAY = "2024-12-31"
KEYS = ["account_id", "currency"]


def _month_range(first_month, last_month):
    ends = month_ends(first_month, last_month)
    return ends[0].replace(day=1), ends[-1]


def account_activity_monthly(tables: Tables) -> DataFrame:
    """Per account, currency and month: postings, first/last time and month-end balance."""
    p = tables.distinct_postings().withColumn("_ord", posting_order())
    return p.groupBy("account_id", "currency", F.trunc("txn_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"), F.min("txn_time").alias("first_time"),
        F.max("txn_time").alias("last_time"), F.max_by("balance", "_ord").alias("last_balance"))


def month_end_balances(tables: Tables, first_month=DEFAULT_FIRST_MONTH, last_month=DEFAULT_LAST_MONTH,
                       rates: Rates = STANDARD) -> DataFrame:
    """Each line's balance at every month end (cut-off at the month end's midnight)."""
    ends = month_ends(first_month, last_month)
    snap = latest_on_grid(tables.postings(), KEYS, visible_at_cutoff(), ends[0], ends[-1], grid="month_end")
    return snap.select(F.col("as_of").alias("month_end"), *KEYS, "balance",
                       rates.to_base(F.col("balance"), F.col("currency")).alias("amount_vnd"))


def daily_balance_snapshots(tables: Tables, from_day=DEFAULT_FROM_DAY, to_day=DEFAULT_TO_DAY,
                            rates: Rates = STANDARD) -> DataFrame:
    """End-of-day balance of every line for each day, carried over days without postings."""
    snap = latest_on_grid(tables.postings(), KEYS, visible_end_of_day(), from_day, to_day, grid="day")
    return snap.select(F.col("as_of").alias("day"), *KEYS, "balance",
                       rates.to_base(F.col("balance"), F.col("currency")).alias("amount_vnd"))


def _grid_dates(spark: SparkSession, first, last, grid: str) -> DataFrame:
    first, last = as_date(first), as_date(last)
    one = spark.range(1)
    if grid == "day":
        return one.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of"))
    months = F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    return one.select(F.explode(F.transform(months, lambda m: F.last_day(m))).alias("as_of"))


def grid_totals(postings: DataFrame, visible_from, first, last, grid: str = "day",
                rates: Rates = STANDARD) -> DataFrame:
    """as_of, bucket, amount_vnd, accounts: dong totals of all lines on each grid date.

    Each line contributes the change of its carried value at each of its bins;
    a running sum over the (small) grid turns changes back into totals.
    """
    carried = carried_bins(postings, KEYS, visible_from, first, last, grid)
    line = Window.partitionBy(*KEYS).orderBy("_bin")
    amt = rates.to_base(F.col("balance"), F.col("currency"))
    changes = (carried.withColumn("_amt", amt)
               .withColumn("_delta", F.col("_amt") - F.coalesce(F.lag("_amt").over(line), zero()))
               .withColumn("_new", F.when(F.lag("_bin").over(line).isNull(), 1).otherwise(0))
               .groupBy(F.col("_bin").alias("as_of"), bucket(F.col("currency")).alias("bucket"))
               .agg(F.sum("_delta").alias("_delta"), F.sum("_new").alias("_new")))
    spark = postings.sparkSession
    grid_rows = _grid_dates(spark, first, last, grid).withColumn(
        "bucket", F.explode(F.array(F.lit("VND"), F.lit("FOREIGN"))))
    running = Window.partitionBy("bucket").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return (grid_rows.join(changes, ["as_of", "bucket"], "left")
            .select("as_of", "bucket",
                    F.sum(F.coalesce("_delta", zero())).over(running).cast(AMOUNT).alias("amount_vnd"),
                    F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("accounts")))


def daily_demand_totals(tables: Tables, from_day=DEFAULT_FROM_DAY, to_day=DEFAULT_TO_DAY,
                        rates: Rates = STANDARD) -> DataFrame:
    """Daily total demand deposits in dong per bucket, with the number of lines."""
    t = grid_totals(tables.postings(), visible_end_of_day(), from_day, to_day, "day", rates)
    return t.select(F.col("as_of").alias("day"), "bucket", "amount_vnd", "accounts")


def demand_totals_rolling(tables: Tables, from_day=DEFAULT_FROM_DAY, to_day=DEFAULT_TO_DAY,
                          window_days: int = 30) -> DataFrame:
    """Trailing mean, min and max of daily demand totals over `window_days` days."""
    start = as_date(from_day) - dt.timedelta(days=window_days - 1)
    t = grid_totals(tables.postings(), visible_end_of_day(), start, to_day, "day")
    w = Window.partitionBy("bucket").orderBy("as_of").rowsBetween(-(window_days - 1), 0)
    return (t.select(F.col("as_of").alias("day"), "bucket",
                     (F.sum("amount_vnd").over(w).cast("double") / F.count("amount_vnd").over(w)).alias("avg_vnd"),
                     F.min("amount_vnd").over(w).alias("min_vnd"), F.max("amount_vnd").over(w).alias("max_vnd"))
            .where(F.col("day") >= F.lit(as_date(from_day))))


def demand_restatement(tables: Tables, from_day=DEFAULT_FROM_DAY, to_day=DEFAULT_TO_DAY,
                       lag_days: int = 1) -> DataFrame:
    """How much late postings changed each day's demand totals after first reporting.

    The first report of day D knows rows loaded before D + 1 + lag; a posting
    therefore first counts on max(its business date, its arrival date - lag).
    """
    p = tables.postings()
    first_vis = F.greatest(F.to_date("txn_time"), F.date_sub(F.to_date("loaded_at"), int(lag_days)))
    first = grid_totals(p, first_vis, from_day, to_day, "day").select(
        "as_of", "bucket", F.col("amount_vnd").alias("first_vnd"))
    final = grid_totals(p, visible_end_of_day(), from_day, to_day, "day").select(
        "as_of", "bucket", F.col("amount_vnd").alias("final_vnd"))
    return (first.join(final, ["as_of", "bucket"])
            .select(F.col("as_of").alias("day"), "bucket", "first_vnd", "final_vnd",
                    (F.col("final_vnd") - F.col("first_vnd")).cast(AMOUNT).alias("restated_vnd")))


def demand_net_change_by_month(tables: Tables, first_month=DEFAULT_FIRST_MONTH,
                               last_month=DEFAULT_LAST_MONTH) -> DataFrame:
    """Month-end demand totals per bucket and their change from the previous month end."""
    ends = month_ends(first_month, last_month)
    prev = as_date(ends[0]).replace(day=1)
    prev_end = prev - dt.timedelta(days=1)
    t = grid_totals(tables.postings(), visible_at_cutoff(), prev_end, ends[-1], "month_end")
    w = Window.partitionBy("bucket").orderBy("as_of")
    return (t.select(F.col("as_of").alias("month_end"), "bucket", F.col("amount_vnd").alias("total_vnd"),
                     (F.col("amount_vnd") - F.lag("amount_vnd").over(w)).cast(AMOUNT).alias("change_vnd"))
            .where(F.col("month_end") >= F.lit(ends[0])))


def average_daily_balance(tables: Tables, first_month=DEFAULT_FIRST_MONTH, last_month=DEFAULT_LAST_MONTH) -> DataFrame:
    """Average end-of-day balance per line and month (days before the first posting as 0)."""
    start, end = _month_range(first_month, last_month)
    carried = carried_bins(tables.postings(), KEYS, visible_end_of_day(), start, end, "day")
    held = carried.select(*KEYS, F.col("_bin").alias("s"), F.coalesce("_next", F.date_add(F.lit(end), 1)).alias("until"),
                          F.coalesce("balance", F.lit(0)).alias("v"))
    # Balance times days since the line's first posting: a month's sum is what it grows by from one month end to the next.
    # Each balance is spread over the months that end while it holds, so nothing is grouped by month.
    earlier = Window.partitionBy(*KEYS).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.date_sub(F.trunc("until", "month"), 1)
    before = F.coalesce(F.sum(F.col("v") * F.datediff("until", "s")).over(earlier), F.lit(0))
    held = held.select("*", last_end.alias("last_end"), before.alias("before"))
    at_last_end = F.when(F.col("last_end") >= F.col("s"), F.col("before") + F.col("v") * (F.datediff("last_end", "s") + 1))
    closed = F.coalesce(F.last(at_last_end, ignorenulls=True).over(earlier), F.lit(0))
    months = F.sequence(F.trunc("s", "month"), F.trunc("last_end", "month"), F.expr("INTERVAL 1 MONTH"))
    each = held.withColumn("closed", closed).where(F.col("last_end") >= F.col("s")).select("*", F.explode(months).alias("month"))
    days = F.dayofmonth(F.last_day("month"))
    first = F.col("before") - F.col("closed") + F.col("v") * (F.datediff(F.last_day("month"), "s") + 1)
    total = F.when(F.col("month") <= F.col("s"), first).otherwise(F.col("v") * days)
    return each.select(*KEYS, "month", days.cast("int").alias("days"), (total.cast("double") / days).alias("avg_balance"))


def daily_live_deposit_totals(tables: Tables, from_day=DEFAULT_FROM_DAY, to_day=DEFAULT_TO_DAY,
                              rates: Rates = STANDARD) -> DataFrame:
    """Daily live principal and count per product and bucket, every combination every day."""
    a, b = as_date(from_day), as_date(to_day)
    v = (deposits_load(tables)
         .where((F.col("start_date") <= F.lit(b)) & (F.col("maturity_date") > F.lit(a)))
         .withColumn("bucket", bucket(F.col("currency")))
         .withColumn("amt", rates.to_base(F.col("amount"), F.col("currency"))))
    opens = v.select(F.greatest("start_date", F.lit(a)).alias("day"), "product", "bucket",
                     F.lit(1).alias("n"), F.col("amt"))
    closes = v.where(F.col("maturity_date") <= F.lit(b)).select(
        F.col("maturity_date").alias("day"), "product", "bucket", F.lit(-1).alias("n"), (-F.col("amt")).alias("amt"))
    changes = opens.unionByName(closes).groupBy("day", "product", "bucket").agg(
        F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    spark = tables.ledger.sparkSession
    grid = (_grid_dates(spark, a, b, "day").withColumnRenamed("as_of", "day")
            .withColumn("product", F.explode(F.array(F.lit("term"), F.lit("savings"))))
            .withColumn("bucket", F.explode(F.array(F.lit("VND"), F.lit("FOREIGN")))))
    running = Window.partitionBy("product", "bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(changes, ["day", "product", "bucket"], "left")
            .select("day", "product", "bucket",
                    F.sum(F.coalesce("n", F.lit(0))).over(running).cast("bigint").alias("deposits"),
                    F.sum(F.coalesce("amt", zero())).over(running).cast(AMOUNT).alias("amount_vnd")))


def customer_month_end_positions(tables: Tables, first_month=DEFAULT_FIRST_MONTH, last_month=DEFAULT_LAST_MONTH,
                                 rates: Rates = STANDARD) -> DataFrame:
    """Every customer's position at each month end (rows with money or a live deposit)."""
    ends = month_ends(first_month, last_month)
    parts = customer_position_parts(tables, ends, rates)
    total = (F.col("demand_vnd") + F.col("term_vnd") + F.col("savings_vnd")).cast(AMOUNT)
    return (parts.withColumn("total_vnd", total)
            .where((F.col("total_vnd") != 0) | (F.col("live_deposits") > 0))
            .select(F.col("as_of").alias("month_end"), "customer_id", "demand_vnd", "term_vnd", "savings_vnd",
                    "total_vnd"))


def customer_attrition(tables: Tables, first_month=DEFAULT_FIRST_MONTH, last_month=DEFAULT_LAST_MONTH,
                       rates: Rates = STANDARD) -> DataFrame:
    """Customers who held a positive position at one month end and nothing at the next.

    "Nothing" means a zero total and no live deposit. One row per (month_end,
    customer) of leaving, with the customer's kind, the previous month end's
    total and the products that were non-zero then. The month end before
    first_month is the base of the first comparison.
    """
    ends = month_ends(first_month, last_month)
    prev_end = ends[0].replace(day=1) - dt.timedelta(days=1)
    parts = customer_position_parts(tables, [prev_end] + ends, rates)
    total = (F.col("demand_vnd") + F.col("term_vnd") + F.col("savings_vnd")).cast(AMOUNT)
    before = (parts.where((total > 0) & (F.col("as_of") < F.lit(ends[-1])))
              .select("customer_id", F.last_day(F.add_months("as_of", 1)).alias("month_end"),
                      total.alias("previous_total_vnd"),
                      F.filter(F.array(*[F.when(F.col(f"{p}_vnd") != 0, F.lit(p))
                                         for p in ("demand", "term", "savings")]),
                               lambda x: x.isNotNull()).alias("products_left")))
    still = (parts.where((total != 0) | (F.col("live_deposits") > 0))
             .select("customer_id", F.col("as_of").alias("month_end")))
    kinds = tables.customers.select("customer_id", clean_kind("customer_kind").alias("customer_kind"))
    return (before.join(still, ["customer_id", "month_end"], "left_anti")
            .join(kinds, "customer_id")
            .select("month_end", "customer_id", "customer_kind", "previous_total_vnd", "products_left"))


def month_end_report_series(tables: Tables, first_month=DEFAULT_FIRST_MONTH, last_month=DEFAULT_LAST_MONTH,
                            rates: Rates = STANDARD) -> DataFrame:
    """The corrected report's lines (amount and share) at every month end of a range."""
    ends = month_ends(first_month, last_month)
    return report_lines(tables, ends, rates).select(
        F.col("as_of").alias("month_end"), "line_no", "section", "item", "amount", "pct")


account_activity_monthly_job = job(account_activity_monthly)
month_end_balances_job = job(month_end_balances)
daily_balance_snapshots_job = job(daily_balance_snapshots)
daily_demand_totals_job = job(daily_demand_totals)
demand_totals_rolling_job = job(demand_totals_rolling)
demand_restatement_job = job(demand_restatement)
demand_net_change_by_month_job = job(demand_net_change_by_month)
average_daily_balance_job = job(average_daily_balance)
daily_live_deposit_totals_job = job(daily_live_deposit_totals)
customer_month_end_positions_job = job(customer_month_end_positions)
month_end_report_series_job = job(month_end_report_series)
customer_attrition_job = job(customer_attrition)
