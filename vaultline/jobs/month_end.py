"""The month-end close: load, store, check, then release.

A close writes, under one folder,

  postings, postings_quarantine, deposits, deposits_quarantine   the loaded sources
  balances, positions, prepared                                  month_end=...: the month's figures
  controls                                                       month_end=...: what the sources and the stored figures add up to
  report                                                         month_end=...: released reports

The month's figures come from the loaded tables, the controls from the raw ones. A
report is released only when every control agrees; otherwise an earlier release
stays. Closing a month again replaces that month's partitions alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, zero
from vaultline.functions.time import month_ends
from vaultline.jobs.writers import overwrite_partitions
from vaultline.plans import asof, loads, report, series
from vaultline.session import work_dir
from vaultline.sources.tables import Tables, load_tables

#: The stored report's total of each section that a control compares.
SECTION_TOTALS = {"term_vnd": report.HEADING_TERM, "organisations_vnd": report.HEADING_ORGANISATIONS, "individuals_vnd": report.INDIVIDUALS}


def loaded_tables(spark: SparkSession, target: str, source: Tables) -> Tables:
    """The source tables with the ledger and the deposits as loaded under target."""
    deposits = spark.read.parquet(f"{target}/deposits")
    of = lambda product: deposits.where(F.col("product") == product).drop("product")
    return Tables(spark.read.parquet(f"{target}/postings"), of("term"), of("savings"), source.customers, source.business_types)


def _value(rows: DataFrame, side: str, **controls: Column) -> DataFrame:
    """control, side and value, one row for each aggregate over rows."""
    sums = rows.agg(*[F.coalesce(c.cast(AMOUNT), zero()).alias(name) for name, c in controls.items()])
    pairs = F.inline(F.array(*[F.struct(F.lit(name).alias("control"), F.col(name).alias("value")) for name in controls]))
    return sums.select(F.lit(side).alias("side"), pairs)


def source_values(source: Tables, e) -> DataFrame:
    """What the raw tables give for each control."""
    ids = F.count_distinct("product", "deposit_id")
    total = F.sum("opening_amount")
    return reduce(DataFrame.union, [
        _value(source.ledger, "source", postings=F.count_distinct("txn_id")),
        _value(source.deposits(), "source", deposits=ids),
        _value(report.demand_by_currency(source, e, e), "source", demand_vnd=total),
        _value(asof.customer_positions_as_of(source, e), "source", positions_vnd=F.sum("total_vnd")),
        _value(report.term_by_currency(source, e, e), "source", term_vnd=total),
        _value(report.deposits_by_business_type(source, e, e), "source", organisations_vnd=total),
        _value(report.individual_deposits(source, e, e), "source", individuals_vnd=total)])


def stored_values(spark: SparkSession, target: str, e) -> DataFrame:
    """What the stored tables give for each control."""
    at = lambda table: spark.read.parquet(f"{target}/{table}").where(F.col("month_end") == F.lit(e))
    rows = lambda *tables: reduce(DataFrame.union, [spark.read.parquet(f"{target}/{t}").select(F.lit(1)) for t in tables])
    sections = {c: F.sum(F.when(F.col("item") == item, F.col("amount"))) for c, item in SECTION_TOTALS.items()}
    return reduce(DataFrame.union, [
        _value(rows("postings", "postings_quarantine"), "stored", postings=F.count("*")),
        _value(rows("deposits", "deposits_quarantine"), "stored", deposits=F.count("*")),
        _value(at("balances"), "stored", demand_vnd=F.sum("amount_vnd")),
        _value(at("positions"), "stored", positions_vnd=F.sum("total_vnd")),
        _value(at("prepared"), "stored", **sections)])


def close_month(spark: SparkSession, source_dir: str, target: str, month="2024-06-01") -> DataFrame:
    """Close the month of a date and return its controls: control, source_value, stored_value, passed."""
    e = month_ends(month, month)[0]
    loads.write_ledger(spark, source_dir, target)
    loads.write_deposits(spark, source_dir, target)
    source = load_tables(spark, source_dir)
    loaded = loaded_tables(spark, target, source)
    overwrite_partitions(series.month_end_balances(loaded, e, e), f"{target}/balances", "month_end")
    overwrite_partitions(series.customer_month_end_positions(loaded, e, e), f"{target}/positions", "month_end")
    overwrite_partitions(series.month_end_report_series(loaded, e, e), f"{target}/prepared", "month_end")
    side = lambda s: F.max(F.when(F.col("side") == s, F.col("value"))).alias(f"{s}_value")
    compared = source_values(source, e).union(stored_values(spark, target, e)).groupBy("control").agg(side("source"), side("stored"))
    overwrite_partitions(compared.withColumn("passed", F.col("source_value") == F.col("stored_value")).withColumn("month_end", F.lit(e)),
                         f"{target}/controls", "month_end")
    this_month = F.col("month_end") == F.lit(e)
    controls = spark.read.parquet(f"{target}/controls").where(this_month).drop("month_end")
    if controls.where(~F.col("passed")).isEmpty():
        overwrite_partitions(spark.read.parquet(f"{target}/prepared").where(this_month), f"{target}/report", "month_end")
    return controls


def month_end_close_job(spark: SparkSession, source_dir: str, month="2024-06-01") -> DataFrame:
    """Close a month into a new folder and return its controls."""
    return close_month(spark, source_dir, work_dir(spark, "month_end_close"), month)
