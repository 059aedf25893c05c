"""Point-in-time views: balances, live deposits and customer positions at a date.

A balance at d is the latest posting with txn_time <= d 00:00:00 (ties by the
greater txn_id); a deposit is live at d when start_date <= d < maturity_date.
Amounts convert to dong at VND 1, USD 25,000, EUR 33,000, other 20,000 unless
a rate table is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, STANDARD, Rates, bucket, zero
from vaultline.functions.text import clean_code, clean_kind, clean_name
from vaultline.functions.time import as_date, cutoff, instant, posting_order
from vaultline.operators.dimensions import bounded_broadcast
from vaultline.operators.positions import customer_position_parts, demand_by_account, live_deposits_at
from vaultline.operators.snapshot import latest_as_of
from vaultline.plans.loads import clean_ledger_rows
from vaultline.plans.report import (DEFAULT_CLOSING, DEFAULT_OPENING, HEADING_DEMAND, HEADING_ORGANISATIONS,
                                    HEADING_TERM, INDIVIDUALS, report_lines)

HEADING_ITEMS = (HEADING_DEMAND, HEADING_TERM, HEADING_ORGANISATIONS, INDIVIDUALS)
from vaultline.sources.tables import Tables, job

# Default as-of date of the single-date views: the report's default opening date.
DEFAULT_AS_OF = DEFAULT_OPENING
# Default knowledge time of `balance_as_known_at`: end of the as-of date's next day.
DEFAULT_KNOWN_AT = "2024-07-01 23:59:59"


def balance_as_of(tables: Tables, d=DEFAULT_AS_OF) -> DataFrame:
    """account_id, txn_id, txn_time, currency, balance: each account's latest posting."""
    snap = latest_as_of(tables.postings(), [d], keys=["account_id"], carry=["currency"])
    return snap.select("account_id", "txn_id", "txn_time", "currency", "balance")


def balance_as_of_by_currency(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD,
                              postings: DataFrame | None = None) -> DataFrame:
    """account_id, currency, txn_id, txn_time, balance, amount_vnd per currency line."""
    p = postings if postings is not None else tables.postings()
    snap = latest_as_of(p, [d], keys=["account_id", "currency"])
    return snap.select("account_id", "currency", "txn_id", "txn_time", "balance",
                       rates.to_base(F.col("balance"), F.col("currency")).alias("amount_vnd"))


def balance_as_known_at(tables: Tables, d=DEFAULT_AS_OF, known_at=DEFAULT_KNOWN_AT) -> DataFrame:
    """The per-currency snapshot at d as it was known at `known_at` (loaded_at <= known_at)."""
    p = tables.postings().where(F.col("loaded_at") <= instant(known_at))
    return balance_as_of_by_currency(tables, d, postings=p)


def live_deposits_as_of(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD) -> DataFrame:
    """All term and savings deposits live at d, with dong amount and days to maturity."""
    live = live_deposits_at(tables, [d], rates)
    return live.select("product", "deposit_id", "customer_id", "currency", "amount", "amount_vnd",
                       "start_date", "maturity_date",
                       F.datediff("maturity_date", F.lit(as_date(d))).alias("days_to_maturity"))


def ledger_in_base_currency(tables: Tables) -> DataFrame:
    """Every clean posting with its bucket, rate and balance in dong (NULL stays NULL)."""
    p = clean_ledger_rows(tables.ledger).distinct()
    return p.select("txn_id", "account_id", "currency", "txn_time",
                    bucket(F.col("currency")).alias("bucket"),
                    STANDARD.rate(F.col("currency")).cast("int").alias("rate"),
                    STANDARD.to_base(F.col("balance"), F.col("currency"), null_as_zero=False).alias("balance_vnd"))


def _holders(tables: Tables) -> DataFrame:
    """account_id -> sorted customer ids (the list is bounded by the sharing of one account)."""
    return (tables.customers.where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids")))


def overdrawn_accounts(tables: Tables, d=DEFAULT_AS_OF) -> DataFrame:
    """Currency lines whose latest balance at d is negative, with their holders."""
    neg = balance_as_of_by_currency(tables, d).where(F.col("balance") < 0)
    return (neg.join(_holders(tables), "account_id", "left")
            .select("account_id", "currency", "txn_time", "balance", "amount_vnd",
                    F.coalesce("customer_ids", F.array().cast("array<bigint>")).alias("customer_ids")))


def dormant_accounts(tables: Tables, d=DEFAULT_AS_OF, n_days: int = 180) -> DataFrame:
    """Accounts holding money at d with no posting in the n days before it."""
    per_line = balance_as_of_by_currency(tables, d)
    per_acct = per_line.groupBy("account_id").agg(
        F.sum("amount_vnd").cast(AMOUNT).alias("balance_vnd"), F.max("txn_time").alias("last_time"))
    limit = cutoff(as_date(d)) - F.expr(f"INTERVAL {int(n_days)} DAYS")
    dormant = per_acct.where((F.col("balance_vnd") > 0) & (F.col("last_time") < limit))
    holders = (tables.customers.where(F.col("account_id").isNotNull())
               .groupBy("account_id").agg(F.count(F.lit(1)).alias("holders")))
    return (dormant.join(holders, "account_id", "left")
            .select("account_id", "last_time", "balance_vnd",
                    F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders")))


def unowned_positions_as_of(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD) -> DataFrame:
    """product, items, amount_vnd: demand balances and live deposits no customer owns."""
    spark = tables.ledger.sparkSession
    owned_accounts = tables.customers.where(F.col("account_id").isNotNull()).select("account_id")
    demand = (demand_by_account(tables, [d], rates)
              .join(owned_accounts, "account_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("items"), F.sum("demand_vnd").alias("amount_vnd"))
              .select(F.lit("demand").alias("product"), "items", "amount_vnd"))
    live = live_deposits_at(tables, [d], rates)
    orphan = live.join(tables.customers.select("customer_id"), "customer_id", "left_anti")
    deposits = orphan.groupBy("product").agg(F.count(F.lit(1)).alias("items"),
                                             F.sum("amount_vnd").alias("amount_vnd"))
    products = spark.createDataFrame([("demand",), ("term",), ("savings",)], "product string")
    found = demand.unionByName(deposits)
    return products.join(found, "product", "left").select(
        "product", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("amount_vnd", zero()).cast(AMOUNT).alias("amount_vnd"))


def currency_mix_as_of(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD) -> DataFrame:
    """product, currency, amount, amount_vnd, share of the product's dong total."""
    unknown = lambda c: F.coalesce(c, F.lit("UNKNOWN"))
    demand = (latest_as_of(tables.postings(), [d]).select(
        F.lit("demand").alias("product"), "currency", F.coalesce("balance", F.lit(0)).alias("amount")))
    live = live_deposits_at(tables, [d], rates).select(
        "product", "currency", F.coalesce("amount", F.lit(0)).alias("amount"))
    rows = demand.unionByName(live)
    sums = rows.groupBy("product", unknown(F.col("currency")).alias("currency")).agg(
        F.sum("amount").cast(AMOUNT).alias("amount"),
        F.sum(rates.to_base(F.col("amount"), F.col("currency"))).cast(AMOUNT).alias("amount_vnd"))
    total = F.sum("amount_vnd").over(Window.partitionBy("product"))
    return sums.withColumn("share", F.when(total != 0, F.col("amount_vnd").cast("double") / total.cast("double")))


# --------------------------------------------------------- customer positions
def customer_positions_as_of(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD) -> DataFrame:
    """Every customer's demand, live term and live savings position at d, in dong."""
    parts = customer_position_parts(tables, [d], rates).drop("as_of")
    return (tables.customers.select("customer_id", clean_kind("customer_kind").alias("customer_kind"))
            .join(parts, "customer_id", "left")
            .select("customer_id", "customer_kind",
                    *[F.coalesce(c, zero()).alias(c) for c in ("demand_vnd", "term_vnd", "savings_vnd")])
            .withColumn("total_vnd", (F.col("demand_vnd") + F.col("term_vnd") + F.col("savings_vnd")).cast(AMOUNT)))


def customer_position_changes(tables: Tables, opening=DEFAULT_OPENING, closing=DEFAULT_CLOSING,
                              rates: Rates = STANDARD) -> DataFrame:
    """Per customer: total position at opening and closing and the change."""
    o, c = as_date(opening), as_date(closing)
    parts = customer_position_parts(tables, [o, c], rates)
    total = F.col("demand_vnd") + F.col("term_vnd") + F.col("savings_vnd")
    wide = parts.groupBy("customer_id").agg(
        F.sum(F.when(F.col("as_of") == F.lit(o), total)).alias("o"),
        F.sum(F.when(F.col("as_of") == F.lit(c), total)).alias("c"))
    return (tables.customers.select("customer_id").join(wide, "customer_id", "left")
            .select("customer_id", F.coalesce("o", zero()).cast(AMOUNT).alias("opening_vnd"),
                    F.coalesce("c", zero()).cast(AMOUNT).alias("closing_vnd"))
            .withColumn("change_vnd", (F.col("closing_vnd") - F.col("opening_vnd")).cast(AMOUNT)))


def top_depositors(tables: Tables, d=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The k customers with the largest total position at d (ties by customer_id)."""
    pos = customer_positions_as_of(tables, d)
    names = tables.customers.select("customer_id", "customer_name")
    top = pos.orderBy(F.col("total_vnd").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_vnd").desc(), F.col("customer_id").asc())).cast("int"))
    return ranked.join(names, "customer_id").select(
        "rank", "customer_id", clean_name("customer_name").alias("customer_name"), "customer_kind", "total_vnd")


def deposit_concentration(tables: Tables, d=DEFAULT_AS_OF) -> DataFrame:
    """customers, total, top-10 and top-100 shares and the Herfindahl index at d.

    The largest 100 come from a distributed top-k; the totals from one global
    aggregate; the two one-row results are stacked and folded, not joined.
    """
    pos = customer_positions_as_of(tables, d).where(F.col("total_vnd") > 0).select("customer_id", "total_vnd")
    null = F.lit(None)
    totals = pos.agg(F.count(F.lit(1)).alias("customers"), F.sum("total_vnd").alias("total"),
                     F.sum(F.col("total_vnd").cast("double") ** 2).alias("sq"))
    totals = totals.select("customers", "total", "sq", null.cast(AMOUNT).alias("t10"), null.cast(AMOUNT).alias("t100"))
    order = [F.col("total_vnd").desc(), F.col("customer_id")]
    top = (pos.orderBy(*order).limit(100)
           .withColumn("_r", F.row_number().over(Window.orderBy(*order)))
           .agg(F.sum(F.when(F.col("_r") <= 10, F.col("total_vnd"))).cast(AMOUNT).alias("t10"),
                F.sum("total_vnd").cast(AMOUNT).alias("t100"))
           .select(null.cast("bigint").alias("customers"), null.cast(AMOUNT).alias("total"),
                   null.cast("double").alias("sq"), "t10", "t100"))
    row = totals.unionByName(top).agg(*[F.max(c).alias(c) for c in ("customers", "total", "sq", "t10", "t100")])
    t = F.col("total").cast("double")
    return row.select(
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("total", zero()).cast(AMOUNT).alias("total_vnd"),
        F.when(t > 0, F.coalesce("t10", zero()).cast("double") / t).alias("top10_share"),
        F.when(t > 0, F.coalesce("t100", zero()).cast("double") / t).alias("top100_share"),
        F.when(t > 0, F.col("sq") / (t * t)).alias("hhi"))


def segment_totals_as_of(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD) -> DataFrame:
    """kind x product (demand, term, savings): customers with a non-zero amount and the sum."""
    spark = tables.ledger.sparkSession
    parts = customer_position_parts(tables, [d], rates).drop("as_of")
    kinds = tables.customers.select("customer_id",
                                    F.coalesce(clean_kind("customer_kind"), F.lit("UNKNOWN")).alias("kind"))
    joined = parts.join(kinds, "customer_id")
    products = F.explode(F.array(*[F.struct(F.lit(p).alias("product"), F.col(f"{p}_vnd").alias("amount"))
                                   for p in ("demand", "term", "savings")]))
    long = joined.select("kind", products.alias("x")).select("kind", "x.product", "x.amount")
    sums = long.groupBy("kind", "product").agg(
        F.count(F.when(F.col("amount") != 0, 1)).alias("customers"), F.sum("amount").alias("amount_vnd"))
    grid = spark.createDataFrame([(k, p) for k in ("CN", "DN", "UNKNOWN") for p in ("demand", "term", "savings")],
                                 "kind string, product string")
    return grid.join(sums, ["kind", "product"], "left").select(
        "kind", "product", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("amount_vnd", zero()).cast(AMOUNT).alias("amount_vnd"))


def deposits_cube(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD) -> DataFrame:
    """Customer positions at d by type code and bucket with every subtotal (a cube).

    Type codes and buckets are few, so each customer feeds at most four cells.
    """
    parts = customer_position_parts(tables, [d], rates, by_bucket=True)
    types = bounded_broadcast(tables.clean_business_types().select("business_type_code"))
    cust = (tables.clean_customers().join(types.withColumn("_known", F.lit(True)), "business_type_code", "left")
            .select("customer_id", F.when(F.col("_known"), F.col("business_type_code"))
                    .otherwise(F.lit("NONE")).alias("type_code")))
    amt = (F.col("demand_vnd") + F.col("term_vnd") + F.col("savings_vnd"))
    per_cell = (parts.join(cust, "customer_id")
                .groupBy("type_code", "bucket", "customer_id").agg(F.sum(amt).alias("amount")))
    # Each customer's amount feeds its cell and the three subtotals above it;
    # a cell counts the customers whose own amount in that cell is non-zero.
    cells = F.explode(F.array(
        F.struct(F.col("type_code").alias("t"), F.col("bucket").alias("b")),
        F.struct(F.col("type_code").alias("t"), F.lit("ALL").alias("b")),
        F.struct(F.lit("ALL").alias("t"), F.col("bucket").alias("b")),
        F.struct(F.lit("ALL").alias("t"), F.lit("ALL").alias("b"))))
    per_customer = (per_cell.select("customer_id", "amount", cells.alias("c"))
                    .groupBy(F.col("c.t").alias("type_code"), F.col("c.b").alias("bucket"), "customer_id")
                    .agg(F.sum("amount").alias("amount")))
    return per_customer.groupBy("type_code", "bucket").agg(
        F.count(F.when(F.col("amount") != 0, 1)).alias("customers"),
        F.sum("amount").cast(AMOUNT).alias("amount_vnd"))


def section_reconciliation(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD) -> DataFrame:
    """Product totals (I + II) against customer totals (III + IV) at d, with the unowned part."""
    ds = [as_date(d)]
    lines = report_lines(tables, ds, rates).where(F.col("item").isin(*HEADING_ITEMS))
    parts = [
        lines.select(F.when(F.col("section").isin("I", "II"), "p").otherwise("c").alias("part"), "amount"),
        unowned_positions_as_of(tables, d, rates).select(F.lit("u").alias("part"),
                                                         F.col("amount_vnd").alias("amount")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    part_sum = lambda k: F.coalesce(F.sum(F.when(F.col("part") == k, F.col("amount"))), zero())
    row = stacked.agg(part_sum("p").alias("p"), part_sum("c").alias("c"), part_sum("u").alias("u"))
    return row.select(F.col("p").cast(AMOUNT).alias("products_vnd"),
                      F.col("c").cast(AMOUNT).alias("customers_vnd"),
                      F.col("u").cast(AMOUNT).alias("unowned_vnd"),
                      (F.col("p") - F.col("c")).cast(AMOUNT).alias("difference_vnd"))


balance_as_of_job = job(balance_as_of)
balance_as_of_by_currency_job = job(balance_as_of_by_currency)
balance_as_known_at_job = job(balance_as_known_at)
live_deposits_as_of_job = job(live_deposits_as_of)
ledger_in_base_currency_job = job(ledger_in_base_currency)
overdrawn_accounts_job = job(overdrawn_accounts)
dormant_accounts_job = job(dormant_accounts)
unowned_positions_as_of_job = job(unowned_positions_as_of)
currency_mix_as_of_job = job(currency_mix_as_of)
customer_positions_as_of_job = job(customer_positions_as_of)
customer_position_changes_job = job(customer_position_changes)
top_depositors_job = job(top_depositors)
deposit_concentration_job = job(deposit_concentration)
segment_totals_as_of_job = job(segment_totals_as_of)
deposits_cube_job = job(deposits_cube)
section_reconciliation_job = job(section_reconciliation)
