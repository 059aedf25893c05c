"""Dated exchange rates: the clean rate table and the reports that follow it.

A quote is valid when it has a date, a currency other than the dong and a rate
above 0. On any day, a currency's rate is its latest valid quote by then; of
several for one day, the one that arrived last corrects the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, DOMESTIC, MONEY, STANDARD
from vaultline.functions.text import clean_code
from vaultline.functions.time import as_date
from vaultline.operators.dimensions import bounded_broadcast
from vaultline.operators.positions import live_deposits_at
from vaultline.operators.snapshot import latest_as_of
from vaultline.plans.report import DEFAULT_CLOSING, DEFAULT_OPENING, deposit_report
from vaultline.sources.tables import Tables, load_tables, read_table

EXACT = "decimal(38,4)"
UNKNOWN = "UNKNOWN"


def _rejected() -> F.Column:
    """Why a quote with a clean currency can't be used, or NULL."""
    return (F.when(F.col("rate_date").isNull(), "missing_date")
            .when(F.col("currency").isNull(), "missing_currency")
            .when(F.col("currency") == DOMESTIC, "domestic_currency")
            .when(F.col("rate").isNull(), "missing_rate")
            .when(F.col("rate") <= 0, "rate_not_positive"))


def valid_quotes(exchange_rates: DataFrame) -> DataFrame:
    """Usable quotes with their currency in clean form; re-delivered ones are kept."""
    return exchange_rates.withColumn("currency", clean_code("currency")).where(_rejected().isNull())


def exchange_rate_quarantine(exchange_rates: DataFrame) -> DataFrame:
    """Quotes that can't be used, once per rate_id, with the first failing check; currency as delivered."""
    return (exchange_rates.withColumn("raw", F.col("currency")).withColumn("currency", clean_code("currency"))
            .withColumn("reason", _rejected()).where(F.col("reason").isNotNull())
            .select("rate_id", "reason", "rate_date", F.col("raw").alias("currency"), "rate").distinct())


def exchange_rates_load(exchange_rates: DataFrame, from_day="2021-01-01", to_day="2024-12-31") -> DataFrame:
    """day, currency, rate and quote_date: one rate per currency and calendar day from its first valid quote on.

    Each quote becomes the days up to the next one, so the work follows the rows
    returned. The last quote before the range carries into it.
    """
    first, last = F.lit(as_date(from_day)), F.lit(as_date(to_day))
    by_day = (valid_quotes(exchange_rates).where(F.col("rate_date") <= last)
              .groupBy("currency", "rate_date").agg(F.max_by("rate", "rate_id").alias("rate")))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = (by_day.withColumn("until", F.coalesce(F.date_sub(following, 1), last))
             .where(F.col("until") >= first))
    return spans.select(F.explode(F.sequence(F.greatest("rate_date", first), "until")).alias("day"),
                        "currency", "rate", F.col("rate_date").alias("quote_date"))


def write_exchange_rates(spark: SparkSession, source_dir: str, target_dir: str, **span) -> None:
    """Write the clean rate table and the quotes that it leaves out; span takes from_day and to_day."""
    raw = read_table(spark, source_dir, "exchange_rates")
    exchange_rates_load(raw, **span).write.mode("overwrite").parquet(f"{target_dir}/exchange_rates")
    exchange_rate_quarantine(raw).write.mode("overwrite").parquet(f"{target_dir}/exchange_rates_quarantine")


def rates_at(exchange_rates: DataFrame, dates: Sequence) -> DataFrame:
    """as_of, currency and rate: the latest valid quote of each currency at each date."""
    ds = sorted({as_date(d) for d in dates})
    quote = F.struct("rate_date", "rate_id", "rate")
    latest = valid_quotes(exchange_rates).groupBy("currency").agg(
        *[F.max(F.when(F.col("rate_date") <= F.lit(d), quote)).alias(f"_{i}") for i, d in enumerate(ds)])
    rows = F.inline(F.array(*[F.struct(F.lit(d).alias("as_of"), F.col(f"_{i}.rate").alias("rate")) for i, d in enumerate(ds)]))
    return latest.select("currency", rows).where("rate is not null")


def historical_rate_report(tables: Tables, exchange_rates: DataFrame, opening=DEFAULT_OPENING, closing=DEFAULT_CLOSING,
                           end_of_day: bool = False) -> DataFrame:
    """The two-date deposit report with each date's amounts at that date's own rates.

    A currency without a quote by the date keeps the report's standard rate.
    """
    return deposit_report(tables, opening, closing, end_of_day=end_of_day,
                          quotes=rates_at(exchange_rates, [opening, closing]))


def fx_effect_on_deposits(tables: Tables, exchange_rates: DataFrame, opening=DEFAULT_OPENING,
                          closing=DEFAULT_CLOSING) -> DataFrame:
    """The change in deposits per product and currency, split into money and rates.

    flow_vnd is the money that moved, at the opening rate; rate_vnd is what the
    closing amount gained or lost by the change of the rate. In every row,
    opening_vnd + flow_vnd + rate_vnd = closing_vnd. Both dates come from one pass
    over the sources.
    """
    o, c = as_date(opening), as_date(closing)
    demand = latest_as_of(tables.postings(), [o, c]).select("as_of", F.lit("demand").alias("product"), "currency",
                                                            F.col("balance").alias("amount"))
    live = live_deposits_at(tables, [o, c]).select("as_of", "product", "currency", "amount")
    at = lambda d: F.coalesce(F.sum(F.when(F.col("as_of") == F.lit(d), F.col("amount"))), F.lit(0)).cast(AMOUNT)
    sums = demand.unionByName(live).groupBy("product", F.coalesce("currency", F.lit(UNKNOWN)).alias("currency")).agg(
        at(o).alias("opening_amount"), at(c).alias("closing_amount"))
    quoted = lambda d: F.max(F.when(F.col("as_of") == F.lit(d), F.col("rate")))
    rates = rates_at(exchange_rates, [o, c]).where(F.col("currency") != UNKNOWN).groupBy("currency").agg(
        quoted(o).alias("opening_rate"), quoted(c).alias("closing_rate"))
    rated = sums.join(bounded_broadcast(rates), "currency", "left")
    for rate in ("opening_rate", "closing_rate"):
        rated = rated.withColumn(rate, F.coalesce(rate, STANDARD.rate(F.col("currency")).cast(MONEY)))
    oa, ca, orate, crate = (F.col(x) for x in ("opening_amount", "closing_amount", "opening_rate", "closing_rate"))
    return rated.select("product", "currency", oa, ca, orate, crate,
                        (oa * orate).cast(EXACT).alias("opening_vnd"), ((ca - oa) * orate).cast(EXACT).alias("flow_vnd"),
                        (ca * (crate - orate)).cast(EXACT).alias("rate_vnd"), (ca * crate).cast(EXACT).alias("closing_vnd"))


def exchange_rates_load_job(spark: SparkSession, source_dir: str, **span) -> DataFrame:
    return exchange_rates_load(read_table(spark, source_dir, "exchange_rates"), **span)


def exchange_rate_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return exchange_rate_quarantine(read_table(spark, source_dir, "exchange_rates"))


def historical_rate_report_job(spark: SparkSession, source_dir: str, **parameters) -> DataFrame:
    return historical_rate_report(load_tables(spark, source_dir), read_table(spark, source_dir, "exchange_rates"), **parameters)


def fx_effect_on_deposits_job(spark: SparkSession, source_dir: str, **parameters) -> DataFrame:
    return fx_effect_on_deposits(load_tables(spark, source_dir), read_table(spark, source_dir, "exchange_rates"), **parameters)
