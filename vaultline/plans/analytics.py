"""Approximate summaries, customer groups, rate sensitivity, jumps, forecast, segments.

Approximate jobs use Spark's mergeable sketches (approximate percentiles and
HyperLogLog++ distinct counts), which combine partial sketches map-side and
never gather a group's raw values in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, STANDARD, Rates, bucket, zero
from vaultline.functions.time import as_date, cutoff, month_ends
from vaultline.operators.positions import demand_by_account, live_deposits_at
from vaultline.operators.sequence import with_predecessor
from vaultline.operators.snapshot import latest_as_of
from vaultline.plans.asof import DEFAULT_AS_OF, customer_positions_as_of
from vaultline.plans.loads import clean_ledger_rows, deposits_load
from vaultline.plans.report import DEFAULT_CLOSING, DEFAULT_OPENING, deposit_report, report_lines
from vaultline.plans.series import grid_totals
from vaultline.operators.snapshot import visible_at_cutoff
from vaultline.sources.tables import Tables, job

DEFAULT_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
DEPOSIT_QUANTILES = (0.1, 0.5, 0.9, 0.99)
# Rank accuracy of the percentile sketch: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000
# Example sensitivity scenario for the custom-rate report (dong per unit).
SCENARIO_RATES = {"VND": 1, "USD": "25432.50", "EUR": "27645.25", "JPY": "167.35", "GBP": "32100", "CNY": "3510.80"}
SCENARIO_FALLBACK = 20000
# Scenarios of the sensitivity grid: the report's standard rates, the
# scenario table above, and dong 10% weaker against USD and EUR.
SENSITIVITY_SCENARIOS = {
    "standard": ({"VND": 1, "USD": 25000, "EUR": 33000}, 20000),
    "scenario": (SCENARIO_RATES, SCENARIO_FALLBACK),
    "usd_eur_up_10pct": ({"VND": 1, "USD": 27500, "EUR": 36300}, 20000),
}


def _quantile_rows(grouped_keys, values_col: str, qs: Sequence[float], df: DataFrame) -> DataFrame:
    """grouped_keys, q, value, count, sum_vnd: one row per group and quantile.

    The sketch keeps doubles, which round amounts of more than 15 digits. The
    few doubles found are looked up among the amounts, so that every value is
    a real one.
    """
    qs = [float(q) for q in qs]
    near = F.col(values_col).cast("double")
    agg = df.groupBy(*grouped_keys).agg(
        F.percentile_approx(near, qs, PERCENTILE_ACCURACY).alias("_vals"),
        F.count(F.lit(1)).alias("count"), F.sum(values_col).cast(AMOUNT).alias("sum_vnd"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_vals").alias("near"))
    found = agg.select(*grouped_keys, F.inline(pairs), "count", "sum_vnd")
    return (df.select(*grouped_keys, values_col, near.alias("near"))
            .join(F.broadcast(found), [*grouped_keys, "near"])
            .groupBy(*grouped_keys, "q", "count", "sum_vnd").agg(F.max(values_col).cast(AMOUNT).alias("value")))


def balance_quantiles_approx(tables: Tables, d=DEFAULT_AS_OF, qs: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """Approximate quantiles of line balances in dong at d per bucket (rank error <= 0.001 n)."""
    snap = latest_as_of(tables.postings(), [d]).where(F.col("balance").isNotNull())
    pop = snap.select(bucket(F.col("currency")).alias("bucket"),
                      STANDARD.to_base(F.col("balance"), F.col("currency")).alias("v"))
    return _quantile_rows(["bucket"], "v", qs, pop).select("bucket", "q", "value", "count")


def deposit_amount_percentiles_approx(tables: Tables, qs: Sequence[float] = DEPOSIT_QUANTILES) -> DataFrame:
    """Approximate percentiles of valid deposits' principal in dong per product and bucket."""
    v = (deposits_load(tables).where(F.col("amount").isNotNull())
         .select("product", bucket(F.col("currency")).alias("bucket"),
                 STANDARD.to_base(F.col("amount"), F.col("currency")).alias("v")))
    return _quantile_rows(["product", "bucket"], "v", qs, v).select("product", "bucket", "q", "value", "count", "sum_vnd")


def active_accounts_approx(tables: Tables, rsd: float = 0.01) -> DataFrame:
    """Per month and bucket: approximate distinct accounts, exact distinct postings."""
    p = tables.distinct_postings()
    return p.groupBy(F.trunc("txn_time", "month").alias("month"), bucket(F.col("currency")).alias("bucket")).agg(
        F.approx_count_distinct("account_id", rsd).alias("accounts"), F.count(F.lit(1)).alias("postings"))


def heavy_hitter_accounts_approx(tables: Tables, share: float = 0.001) -> DataFrame:
    """Accounts holding more than `share` of all ledger rows (repeats counted), with their counts.

    Counts are exact (a partial-aggregated count per account), which is within
    any approximation bound; their sum is the total row count.
    """
    counts = tables.ledger.groupBy("account_id").agg(F.count(F.lit(1)).alias("est_postings"))
    return counts.where(F.col("est_postings") > F.lit(share) * counts.agg(F.sum("est_postings")).scalar())


def related_customer_groups(tables: Tables) -> DataFrame:
    """Customers linked through a shared demand account, as connected groups.

    Each customer holds at most one account, so the customer-account graph is
    a forest of stars and its connected groups are exactly the holders of one
    account; one grouped aggregate finds them in a single pass.
    """
    c = tables.customers.select("customer_id", "account_id")
    groups = (c.where(F.col("account_id").isNotNull()).groupBy("account_id")
              .agg(F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")))
    return (c.join(groups, "account_id", "left")
            .select("customer_id", F.coalesce("group_id", "customer_id").alias("group_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size")))


def group_positions(tables: Tables, d=DEFAULT_AS_OF, rates: Rates = STANDARD) -> DataFrame:
    """Deposit position at d per related-customer group, each shared account counted once."""
    groups = related_customer_groups(tables).join(tables.customers.select("customer_id", "account_id"),
                                                  "customer_id")
    accounts = groups.where(F.col("account_id").isNotNull()).select("group_id", "account_id").distinct()
    demand = (accounts.join(demand_by_account(tables, [d], rates), "account_id")
              .groupBy("group_id").agg(F.sum("demand_vnd").alias("demand_vnd")))
    live = (live_deposits_at(tables, [d], rates).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.sum("amount_vnd").alias("v"))
            .join(groups.select("customer_id", "group_id"), "customer_id")
            .groupBy("group_id").agg(F.sum("v").alias("deposits_vnd")))
    members = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return (members.join(demand, "group_id", "left").join(live, "group_id", "left")
            .select("group_id", "members", F.coalesce("demand_vnd", zero()).cast(AMOUNT).alias("demand_vnd"),
                    F.coalesce("deposits_vnd", zero()).cast(AMOUNT).alias("deposits_vnd"))
            .withColumn("total_vnd", (F.col("demand_vnd") + F.col("deposits_vnd")).cast(AMOUNT)))


def report_at_custom_rates(tables: Tables, opening=DEFAULT_OPENING, closing=DEFAULT_CLOSING,
                           rates: Mapping | None = None, fallback=None) -> DataFrame:
    """The corrected two-date report with every conversion at caller-supplied rates."""
    table = dict(SCENARIO_RATES if rates is None else rates)
    fb = SCENARIO_FALLBACK if fallback is None else fallback
    return deposit_report(tables, opening, closing, Rates(table=table, fallback=fb))


def rate_sensitivity_grid(tables: Tables, opening=DEFAULT_OPENING, closing=DEFAULT_CLOSING,
                          scenarios: Mapping | None = None) -> DataFrame:
    """The corrected two-date report under several rate scenarios at once.

    `scenarios` maps a name to (rate table, fallback rate). The sources are
    read once; every balance and deposit is converted per scenario inside the
    same plan, so adding a scenario adds rows, not scans.
    """
    o, c = as_date(opening), as_date(closing)
    chosen = SENSITIVITY_SCENARIOS if scenarios is None else scenarios
    named = [(n, Rates(table=dict(t), fallback=f)) for n, (t, f) in chosen.items()]
    lines = report_lines(tables, [o, c], scenarios=named)
    at = lambda col, d: F.max(F.when(F.col("as_of") == F.lit(d), F.col(col)))
    return (lines.groupBy("scenario", "line_no", "section", "item").agg(
        at("amount", o).alias("opening_amount"), at("pct", o).alias("opening_pct"),
        at("amount", c).alias("closing_amount"), at("pct", c).alias("closing_pct"))
        .orderBy("scenario", "line_no"))


def balance_jumps(tables: Tables, k: int = 1000) -> DataFrame:
    """The k largest balance changes (in dong) between consecutive postings of a line."""
    p = clean_ledger_rows(tables.ledger).distinct()
    seq = with_predecessor(p, ["account_id", "currency"], ["txn_time", "txn_id"],
                           F.date_trunc("hour", F.col("txn_time")), ["balance"])
    jumps = (seq.where(F.col("has_prev") & F.col("balance").isNotNull() & F.col("prev_balance").isNotNull())
             .withColumn("change", (F.col("balance") - F.col("prev_balance")).cast("decimal(19,2)"))
             .withColumn("change_vnd", STANDARD.to_base(F.col("change"), F.col("currency"))))
    order = [F.abs("change_vnd").desc(), F.col("txn_id").asc()]
    top = jumps.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "txn_id", "account_id", "currency", "txn_time", "change", "change_vnd")


def account_turnover(tables: Tables, from_day="2023-12-31", to_day="2024-06-30") -> DataFrame:
    """Opening balance, money in, money out and closing balance per account and currency.

    Movements are differences of consecutive balances after from_day up to
    to_day; those next to an unknown balance count as unexplained. Of the
    postings before the period only each line's latest is compared, so the
    sequence covers the period alone.
    """
    f, t = as_date(from_day), as_date(to_day)
    if f > t:
        raise ValueError("from_day must not be after to_day")
    columns, line = ["account_id", "currency", "txn_time", "txn_id", "balance"], ["account_id", "currency"]
    postings = clean_ledger_rows(tables.ledger).select(columns).where(F.col("txn_time") <= cutoff(t))
    inside = F.col("txn_time") > cutoff(f)
    rows = latest_as_of(postings, [f]).select(columns).unionByName(postings.where(inside).distinct())
    seq = with_predecessor(rows, line, ["txn_time", "txn_id"], F.date_trunc("hour", F.col("txn_time")), ["balance"])
    known = lambda c: F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)"))
    move = known("balance") - known("prev_balance")
    unknown = F.col("balance").isNull() | (F.col("has_prev") & F.col("prev_balance").isNull())
    total = lambda when, value: F.coalesce(F.sum(F.when(inside & when, value)), F.lit(0)).cast("decimal(38,2)")
    last = lambda when: F.max(F.when(when, F.struct("txn_time", "txn_id", known("balance").alias("balance"))))["balance"]
    return seq.groupBy(*line).agg(
        F.coalesce(last(~inside), F.lit(0)).cast("decimal(18,2)").alias("opening_balance"),
        total(~unknown & (move > 0), move).alias("credits"), total(~unknown & (move < 0), -move).alias("debits"),
        total(unknown, move).alias("unexplained"), last(F.lit(True)).alias("closing_balance"),
        F.count(F.when(inside, 1)).alias("postings"))


def demand_balance_forecast(tables: Tables, first_month="2023-01-01", last_month="2024-12-01",
                            horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of month-end demand totals per bucket for the next months.

    Fits total = a + b * month_index on the month-end history with Spark's
    regression aggregates, then projects `horizon` months past the last one.
    """
    ends = month_ends(first_month, last_month)
    hist = grid_totals(tables.postings(), visible_at_cutoff(), ends[0], ends[-1], "month_end")
    base = ends[0]
    idx = (F.year("as_of") - base.year) * 12 + F.month("as_of") - base.month
    y = F.col("amount_vnd").cast("double")
    fit = hist.groupBy("bucket").agg(F.regr_slope(y, idx).alias("slope"), F.regr_intercept(y, idx).alias("icpt"),
                                     F.max(idx).alias("last_idx"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(int(horizon))))
    out = fit.select("bucket", "slope", "icpt", "last_idx", steps.alias("h"))
    target = F.col("last_idx") + F.col("h")
    month = F.last_day(F.add_months(F.lit(base.replace(day=1)), target))
    return out.select("bucket", month.alias("month_end"),
                      (F.col("icpt") + F.col("slope") * target).cast(AMOUNT).alias("forecast_vnd"),
                      F.col("slope").cast(AMOUNT).alias("trend_per_month"))


def customer_segments(tables: Tables, d=DEFAULT_AS_OF, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster customers by deposit mix at d (k-means on scaled features).

    Features: shares of demand, term and savings in the total, foreign share of
    the position, and log10(1 + total). Customers without a positive total form
    their own segment 0; the others get segments 1..k.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pos = customer_positions_as_of(tables, d)
    foreign = (demand_by_account(tables, [d], by_bucket=True).where(F.col("bucket") == "FOREIGN")
               .join(tables.customers.select("customer_id", "account_id"), "account_id")
               .groupBy("customer_id").agg(F.sum("demand_vnd").alias("f1")))
    foreign_dep = (live_deposits_at(tables, [d]).where(F.col("bucket") == "FOREIGN")
                   .groupBy("customer_id").agg(F.sum("amount_vnd").alias("f2")))
    t = F.col("total_vnd").cast("double")
    feats = (pos.join(foreign, "customer_id", "left").join(foreign_dep, "customer_id", "left")
             .select("customer_id", "customer_kind", "total_vnd",
                     *[F.when(t > 0, F.col(c).cast("double") / t).otherwise(0.0).alias(f"{c[:-4]}_share")
                       for c in ("demand_vnd", "term_vnd", "savings_vnd")],
                     F.when(t > 0, (F.coalesce("f1", F.lit(0)) + F.coalesce("f2", F.lit(0))).cast("double") / t)
                     .otherwise(0.0).alias("foreign_share"),
                     F.log10(1 + F.greatest(t, F.lit(0.0))).alias("size")))
    cols = ["demand_share", "term_share", "savings_share", "foreign_share", "size"]
    active = feats.where(F.col("total_vnd") > 0)
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(active)
    scaled = StandardScaler(inputCol="raw", outputCol="features").fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    labelled = model.transform(scaled).select("customer_id", (F.col("cluster") + 1).alias("segment"))
    return (feats.join(labelled, "customer_id", "left")
            .select("customer_id", F.coalesce("segment", F.lit(0)).cast("int").alias("segment"),
                    "customer_kind", "total_vnd", *cols))


balance_quantiles_approx_job = job(balance_quantiles_approx)
deposit_amount_percentiles_approx_job = job(deposit_amount_percentiles_approx)
active_accounts_approx_job = job(active_accounts_approx)
heavy_hitter_accounts_approx_job = job(heavy_hitter_accounts_approx)
related_customer_groups_job = job(related_customer_groups)
group_positions_job = job(group_positions)
report_at_custom_rates_job = job(report_at_custom_rates)
balance_jumps_job = job(balance_jumps)
rate_sensitivity_grid_job = job(rate_sensitivity_grid)
demand_balance_forecast_job = job(demand_balance_forecast)
customer_segments_job = job(customer_segments)
account_turnover_job = job(account_turnover)
