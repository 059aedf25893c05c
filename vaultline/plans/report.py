"""The two-date customer-deposit report and its four sections.

Sections, per date, in dong:

* I   demand deposits: latest balance of every (account, currency) line,
      split into domestic (VND) and foreign currency; all accounts count.
* II  term plus savings principal live at the date, same split; all deposits.
* III per business type: its customers' live term deposits plus their
      demand balance; customers are matched to a type by code.
* IV  individuals ('CN'): live savings plus demand balance.

Sections are computed as long frames keyed by `as_of`, so the same plan gives
a two-date report, a single date or a month-end series. All heavy work is
aggregation before any join; the report itself is a few dozen rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.money import (AMOUNT, DOMESTIC, FOREIGN, MONEY, STANDARD, Rates, bucket, money, percent_of,
                                       zero)
from vaultline.functions.time import as_date
from vaultline.operators.dimensions import bounded_broadcast
from vaultline.operators.positions import balances_at, customer_position_parts, demand_by_account, live_deposits_at
from vaultline.sources.tables import Tables, load_tables

# Report defaults: the dates of the source report's sample call, opening
# 2024-06-30 and closing 2023-12-31 (any order is accepted, never swapped).
DEFAULT_OPENING = "2024-06-30"
DEFAULT_CLOSING = "2023-12-31"

# Report labels, as printed in the Vietnamese report.
HEADING_DEMAND = "TIỀN GỬI KHÔNG KỲ HẠN"
DEMAND_VND = "I.1 Tiền gửi không kỳ hạn bằng VND"
DEMAND_FOREIGN = "I.2 Tiền gửi không kỳ hạn bằng ngoại tệ"
HEADING_TERM = "TIỀN GỬI CÓ KỲ HẠN"
TERM_VND = "II.1 Tiền gửi có kỳ hạn bằng VND"
TERM_FOREIGN = "II.2 Tiền gửi có kỳ hạn bằng ngoại tệ"
HEADING_ORGANISATIONS = "TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ"
INDIVIDUALS = "TIỀN GỬI CỦA CÁC CÁ NHÂN"

SECTION_ORDER = {"I": 1, "II": 2, "III": 3, "IV": 4}


def _dates(opening, closing) -> list:
    return [as_date(opening), as_date(closing)]


def _spark(tables: Tables) -> SparkSession:
    return tables.ledger.sparkSession


def _date_grid(tables: Tables, dates: Sequence, rows: list[tuple], schema: str) -> DataFrame:
    """Literal dimension rows repeated for each date (a generator, not a join)."""
    ds = sorted({as_date(d) for d in dates})
    dim = _spark(tables).createDataFrame(rows, schema)
    return dim.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in ds])))


def _pivot_two(long: DataFrame, keys: Sequence[str], opening, closing, value: str = "amount") -> DataFrame:
    o, c = as_date(opening), as_date(closing)
    return long.groupBy(*keys).agg(
        F.sum(F.when(F.col("as_of") == F.lit(o), F.col(value))).cast(AMOUNT).alias("opening_amount"),
        F.sum(F.when(F.col("as_of") == F.lit(c), F.col(value))).cast(AMOUNT).alias("closing_amount"))


# ---------------------------------------------------------------- section I
def demand_by_bucket(tables: Tables, dates: Sequence, rates: Rates = STANDARD,
                     per_account: DataFrame | None = None) -> DataFrame:
    """as_of, bucket, amount: section I per date, both buckets always present."""
    if per_account is None:
        per_account = demand_by_account(tables, dates, rates, by_bucket=True)
    sums = per_account.groupBy("as_of", "bucket").agg(F.sum("demand_vnd").alias("amount"))
    grid = _date_grid(tables, dates, [(DOMESTIC,), (FOREIGN,)], "bucket string")
    return (grid.join(sums, ["as_of", "bucket"], "left")
            .select("as_of", "bucket", F.coalesce("amount", zero()).cast(AMOUNT).alias("amount")))


def demand_by_currency(tables: Tables, opening, closing, rates: Rates = STANDARD) -> DataFrame:
    """Section I at two dates: bucket, opening_amount, closing_amount."""
    long = demand_by_bucket(tables, _dates(opening, closing), rates)
    return _pivot_two(long, ["bucket"], opening, closing)


# ---------------------------------------------------------------- section II
def term_by_bucket(tables: Tables, dates: Sequence, rates: Rates = STANDARD,
                   live: DataFrame | None = None) -> DataFrame:
    """as_of, bucket, amount: live term plus savings principal per date."""
    if live is None:
        live = live_deposits_at(tables, dates, rates)
    sums = live.groupBy("as_of", "bucket").agg(F.sum("amount_vnd").alias("amount"))
    grid = _date_grid(tables, dates, [(DOMESTIC,), (FOREIGN,)], "bucket string")
    return (grid.join(sums, ["as_of", "bucket"], "left")
            .select("as_of", "bucket", F.coalesce("amount", zero()).cast(AMOUNT).alias("amount")))


def term_by_currency(tables: Tables, opening, closing, rates: Rates = STANDARD) -> DataFrame:
    """Section II at two dates: bucket, opening_amount, closing_amount."""
    long = term_by_bucket(tables, _dates(opening, closing), rates)
    return _pivot_two(long, ["bucket"], opening, closing)


# ------------------------------------------------------------ sections III, IV
def _customer_parts(tables: Tables, dates: Sequence, rates: Rates, demand: DataFrame | None = None,
                    live: DataFrame | None = None) -> DataFrame:
    """Per (as_of, customer) parts joined to the customer's clean kind and type."""
    types = bounded_broadcast(tables.clean_business_types().select("type_id", "business_type_code"))
    cust = (tables.clean_customers()
            .join(types, "business_type_code", "left")
            .select("customer_id", "customer_kind", "type_id"))
    return customer_position_parts(tables, dates, rates, demand=demand, live=live).join(cust, "customer_id")


def type_label() -> F.Column:
    """'III.<type_id> <type_name>', a NULL name printed as empty."""
    return F.concat_ws("", F.lit("III."), F.col("type_id").cast("string"), F.lit(" "),
                       F.coalesce(F.col("type_name"), F.lit("")))


def business_type_amounts(tables: Tables, dates: Sequence, rates: Rates = STANDARD,
                          parts: DataFrame | None = None) -> DataFrame:
    """as_of, type_id, item, amount: term deposits plus demand balance per type."""
    parts = parts if parts is not None else _customer_parts(tables, dates, rates, live=live_deposits_at(tables, dates, rates, ("term",)))
    sums = (parts.where(F.col("type_id").isNotNull())
            .groupBy("as_of", "type_id")
            .agg(F.sum(F.col("term_vnd") + F.col("demand_vnd")).alias("amount")))
    ds = sorted({as_date(d) for d in dates})
    types = (tables.business_types.select("type_id", type_label().alias("item"))
             .withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in ds]))))
    return (types.join(sums, ["as_of", "type_id"], "left")
            .select("as_of", "type_id", "item",
                    F.coalesce("amount", zero()).cast(AMOUNT).alias("amount")))


def deposits_by_business_type(tables: Tables, opening, closing, rates: Rates = STANDARD) -> DataFrame:
    """Section III at two dates: type_id, item, opening_amount, closing_amount."""
    long = business_type_amounts(tables, _dates(opening, closing), rates)
    return _pivot_two(long, ["type_id", "item"], opening, closing)


def individual_amounts(tables: Tables, dates: Sequence, rates: Rates = STANDARD,
                       parts: DataFrame | None = None) -> DataFrame:
    """as_of, amount: individuals' live savings plus demand balance, per date."""
    parts = parts if parts is not None else _customer_parts(tables, dates, rates, live=live_deposits_at(tables, dates, rates, ("savings",)))
    sums = (parts.where(F.col("customer_kind") == "CN")
            .groupBy("as_of").agg(F.sum(F.col("savings_vnd") + F.col("demand_vnd")).alias("amount")))
    grid = _date_grid(tables, dates, [(INDIVIDUALS,)], "item string")
    return (grid.join(sums, "as_of", "left")
            .select("as_of", F.coalesce("amount", zero()).cast(AMOUNT).alias("amount")))


def individual_deposits(tables: Tables, opening, closing, rates: Rates = STANDARD) -> DataFrame:
    """Section IV at two dates: one row, opening_amount and closing_amount."""
    long = individual_amounts(tables, _dates(opening, closing), rates).withColumn("_one", F.lit(1))
    return _pivot_two(long, ["_one"], opening, closing).drop("_one")


# ------------------------------------------------------------------ report
def _in_scenarios(scenarios: Sequence, amount: str, currency: str = "currency") -> F.Column:
    """The amount converted at the rates of the row's scenario."""
    if len(scenarios) == 1:
        return scenarios[0][1].to_base(F.col(amount), F.col(currency))
    expr = None
    for name, rates in scenarios:
        v = rates.to_base(F.col(amount), F.col(currency))
        expr = F.when(F.col("scenario") == name, v) if expr is None else expr.when(F.col("scenario") == name, v)
    return expr


def _quoted_amount(amount: str) -> F.Column:
    """The exact amount at the row's quoted rate, or at the standard one where there is none."""
    rate = F.coalesce("rate", STANDARD.rate(F.col("currency")).cast(MONEY))
    return F.coalesce(F.col(amount) * rate, F.lit(0)).cast("decimal(38,4)")


def _report_facts(tables: Tables, dates: Sequence, scenarios: Sequence, end_of_day: bool, quotes: DataFrame | None) -> DataFrame:
    """One row per (scenario, date, account holder) and per (scenario, date, deposit owner).

    Demand rows carry `in_products`: true for exactly one row per account (its
    first holder, or the only row of an unowned account), so section I counts
    each account once while sections III and IV count it per holder. Amounts
    are converted at each scenario's rates; the sources are read once however
    many scenarios there are. With `quotes` (as_of, currency, rate), amounts are
    converted at each date's own rates instead.
    """
    def priced(rows: DataFrame) -> DataFrame:
        return rows if quotes is None else rows.join(bounded_broadcast(quotes), ["as_of", "currency"], "left")

    def in_dong(amount: str) -> F.Column:
        return _in_scenarios(scenarios, amount) if quotes is None else _quoted_amount(amount)

    names = (F.lit(scenarios[0][0]) if len(scenarios) == 1
             else F.explode(F.array(*[F.lit(n) for n, _ in scenarios]))).alias("scenario")
    types = bounded_broadcast(tables.clean_business_types().select("type_id", "business_type_code"))
    cust = (tables.clean_customers().join(types, "business_type_code", "left")
            .select("customer_id", "account_id", "customer_kind", "type_id"))
    first = (cust.where(F.col("account_id").isNotNull()).groupBy("account_id")
             .agg(F.min("customer_id").alias("_first")))
    holders = cust.where(F.col("account_id").isNotNull()).join(first, "account_id")
    lines = balances_at(tables.postings(), dates, end_of_day=end_of_day).select("as_of", "account_id", "currency", "balance", names)
    demand = (priced(lines).withColumn("bucket", bucket(F.col("currency")))
              .groupBy("scenario", "as_of", "account_id", "bucket")
              .agg(F.sum(in_dong("balance")).alias("amount")))
    demand_rows = demand.join(holders, "account_id", "left").select(
        "scenario", "as_of", F.lit("demand").alias("product"), "bucket", "amount", "customer_kind", "type_id",
        (F.col("customer_id").isNull() | (F.col("customer_id") == F.col("_first"))).alias("in_products"))
    # Deposits are summed per owner before meeting the customer table, so a
    # customer with a large share of all deposits arrives as a few rows.
    live = (priced(live_deposits_at(tables, dates).select("as_of", "product", "bucket", "customer_id", "currency",
                                                          "amount", names))
            .groupBy("scenario", "as_of", "product", "bucket", "customer_id")
            .agg(F.sum(in_dong("amount")).alias("amount")))
    deposit_rows = live.join(cust.drop("account_id"), "customer_id", "left").select(
        "scenario", "as_of", "product", "bucket", "amount", "customer_kind", "type_id",
        F.lit(True).alias("in_products"))
    return demand_rows.unionByName(deposit_rows)


def report_lines(tables: Tables, dates: Sequence, rates: Rates = STANDARD,
                 scenarios: Sequence | None = None, end_of_day: bool = False,
                 quotes: DataFrame | None = None) -> DataFrame:
    """as_of, line_no, section, item, amount, pct for every report line and date.

    Headings I-III hold the sum of their details; a detail's share is its
    amount over its heading's (NULL when that is 0); headings and IV show 100.

    One pass: every fact row is exploded into the detail lines it feeds and a
    single aggregation sums them all, so no upstream plan is evaluated twice. Each
    line is summed exactly and then rounded; headings add up the rounded lines. With `scenarios` (a list of
    (name, Rates)), every line is produced per scenario and a `scenario`
    column leads the output. With `end_of_day`, balances include the date's own
    postings; by default they stop at midnight at its start. With `quotes`
    (as_of, currency, rate), each date has its own rates; a currency without one
    keeps the standard rate.
    """
    named = scenarios is not None
    scenarios = list(scenarios) if named else [("", rates)]
    facts = _report_facts(tables, dates, scenarios, end_of_day, quotes)
    sub_bucket = F.when(F.col("bucket") == DOMESTIC, 1).otherwise(2)
    is_demand = F.col("product") == "demand"
    typed = F.col("type_id").isNotNull() & (is_demand | (F.col("product") == "term"))
    individual = (F.col("customer_kind") == "CN") & (is_demand | (F.col("product") == "savings"))
    line = lambda sec, head, sub: F.struct(F.lit(sec).alias("section"), F.lit(head).alias("heading"),
                                           sub.cast("int").alias("sub"))
    feeds = F.array(
        F.when(is_demand & F.col("in_products"), line("I", False, sub_bucket)),
        F.when(~is_demand, line("II", False, sub_bucket)),
        F.when(typed, line("III", False, F.col("type_id"))),
        F.when(individual, line("IV", True, F.lit(0))))
    sums = (facts.select("scenario", "as_of", "amount",
                         F.explode(F.filter(feeds, lambda x: x.isNotNull())).alias("l"))
            .groupBy("scenario", "as_of", "l.section", "l.heading", "l.sub").agg(F.sum("amount").alias("amount")))
    fixed = [("I", True, 0, HEADING_DEMAND), ("I", False, 1, DEMAND_VND), ("I", False, 2, DEMAND_FOREIGN),
             ("II", True, 0, HEADING_TERM), ("II", False, 1, TERM_VND), ("II", False, 2, TERM_FOREIGN),
             ("III", True, 0, HEADING_ORGANISATIONS), ("IV", True, 0, INDIVIDUALS)]
    schema = "section string, heading boolean, sub int, item string"
    grid = _spark(tables).createDataFrame(fixed, schema).unionByName(
        tables.business_types.select(F.lit("III").alias("section"), F.lit(False).alias("heading"),
                                     F.col("type_id").alias("sub"), type_label().alias("item")))
    ds = sorted({as_date(d) for d in dates})
    grid = (grid.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in ds])))
            .withColumn("scenario", F.lit(scenarios[0][0]) if len(scenarios) == 1
                        else F.explode(F.array(*[F.lit(n) for n, _ in scenarios]))))
    lines = (grid.join(sums, ["scenario", "as_of", "section", "heading", "sub"], "left")
             .withColumn("amount", F.coalesce("amount", zero()).cast(AMOUNT)))
    sec = F.create_map(*[x for k, v in SECTION_ORDER.items() for x in (F.lit(k), F.lit(v))])
    by_date = Window.partitionBy("scenario", "as_of").orderBy(sec[F.col("section")], F.col("heading").desc(), "sub")
    details = F.sum(F.when(~F.col("heading"), F.col("amount"))).over(Window.partitionBy("scenario", "as_of", "section"))
    total = F.when(F.col("section") == "IV", F.col("amount")).otherwise(F.coalesce(details, zero())).cast(AMOUNT)
    out = lines.withColumn("total", total).select(
        "scenario", "as_of",
        F.row_number().over(by_date).cast("int").alias("line_no"),
        "section", "item",
        money(F.when(F.col("heading"), F.col("total")).otherwise(F.col("amount"))).alias("amount"),
        F.when(F.col("heading"), F.lit(100).cast("decimal(18,2)"))
        .otherwise(percent_of(F.col("amount"), F.col("total"))).alias("pct"))
    return out if named else out.drop("scenario")


def deposit_report(tables: Tables, opening=DEFAULT_OPENING, closing=DEFAULT_CLOSING,
                   rates: Rates = STANDARD, end_of_day: bool = False, quotes: DataFrame | None = None) -> DataFrame:
    """The two-date report: line_no, section, item, opening/closing amount and pct.

    `end_of_day` counts the postings of the dates themselves, which the report leaves out by default.
    With `quotes` (as_of, currency, rate), each date's amounts are converted at its own rates.
    """
    o, c = as_date(opening), as_date(closing)
    lines = report_lines(tables, [o, c], rates, end_of_day=end_of_day, quotes=quotes)
    return (lines.groupBy("line_no", "section", "item").agg(
        F.max(F.when(F.col("as_of") == F.lit(o), F.col("amount"))).alias("opening_amount"),
        F.max(F.when(F.col("as_of") == F.lit(o), F.col("pct"))).alias("opening_pct"),
        F.max(F.when(F.col("as_of") == F.lit(c), F.col("amount"))).alias("closing_amount"),
        F.max(F.when(F.col("as_of") == F.lit(c), F.col("pct"))).alias("closing_pct"))
        .orderBy("line_no"))


def deposit_shares(tables: Tables, opening=DEFAULT_OPENING, closing=DEFAULT_CLOSING,
                   rates: Rates = STANDARD) -> DataFrame:
    """Each report line's share of its section at both dates (headings and IV at 100)."""
    return deposit_report(tables, opening, closing, rates).select(
        "line_no", "section", "item", "opening_pct", "closing_pct")


# ------------------------------------------------- entry points (spark, dir)
def deposit_shares_job(spark: SparkSession, source_dir: str, opening=DEFAULT_OPENING,
                       closing=DEFAULT_CLOSING) -> DataFrame:
    return deposit_shares(load_tables(spark, source_dir), opening, closing)


def deposit_report_job(spark: SparkSession, source_dir: str, opening=DEFAULT_OPENING,
                       closing=DEFAULT_CLOSING, end_of_day: bool = False) -> DataFrame:
    return deposit_report(load_tables(spark, source_dir), opening, closing, end_of_day=end_of_day)


def demand_by_currency_job(spark: SparkSession, source_dir: str, opening=DEFAULT_OPENING,
                           closing=DEFAULT_CLOSING) -> DataFrame:
    return demand_by_currency(load_tables(spark, source_dir), opening, closing)


def term_by_currency_job(spark: SparkSession, source_dir: str, opening=DEFAULT_OPENING,
                         closing=DEFAULT_CLOSING) -> DataFrame:
    return term_by_currency(load_tables(spark, source_dir), opening, closing)


def deposits_by_business_type_job(spark: SparkSession, source_dir: str, opening=DEFAULT_OPENING,
                                  closing=DEFAULT_CLOSING) -> DataFrame:
    return deposits_by_business_type(load_tables(spark, source_dir), opening, closing)


def individual_deposits_job(spark: SparkSession, source_dir: str, opening=DEFAULT_OPENING,
                            closing=DEFAULT_CLOSING) -> DataFrame:
    return individual_deposits(load_tables(spark, source_dir), opening, closing)
