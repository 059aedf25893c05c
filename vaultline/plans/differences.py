"""Why the corrected report's figures differ from the source procedure's own, cause by cause.

The corrections are switched on one after the other. A cause's share is what a
line changes by when its correction joins those before it, so the shares of a line
add up to its whole difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.money import AMOUNT, DOMESTIC, zero
from vaultline.functions.time import as_date
from vaultline.operators.dimensions import bounded_broadcast, values
from vaultline.operators.positions import customer_position_parts
from vaultline.plans.as_written import amounts_per_customer, demand_per_code, term_by_currency_as_written, type_lines
from vaultline.plans.report import (DEFAULT_CLOSING, DEFAULT_OPENING, DEMAND_FOREIGN, DEMAND_VND, INDIVIDUALS, TERM_FOREIGN, TERM_VND,
                                    demand_by_bucket, term_by_bucket, type_label)
from vaultline.sources.tables import Tables, job

#: The corrections in the order in which they join, each named for the cause that it removes.
CAUSES = (
    "printed_twice",       # each business type has two lines, both with the closing amount
    "rounded_to_dong",     # the individuals' line has no decimals
    "joined_repeatedly",   # balances count once per row of the other date, or once per deposit
    "delivered_twice",     # repeated deposit rows count each time
    "customers_mismatched",  # customers are found by type names and by codes as keyed in
    "balance_unconverted",   # an account's last balance stands for all its currencies, in whatever currency
    "currency_unlisted",   # currencies other than VND, USD and EUR, or untidy codes, are left out or taken as dong
)
STAGES = ("as_written", *CAUSES)


def _stage(rows: DataFrame, section: str, line: Column, value: Column, first: str, last: str) -> DataFrame:
    """Sums per line and side that hold from one stage to another."""
    names = STAGES[STAGES.index(first):STAGES.index(last) + 1]
    sums = rows.groupBy("side", line.cast("int").alias("line")).agg(F.sum(value).cast(AMOUNT).alias("value"))
    return sums.select(F.lit(section).alias("section"), "line", "side", F.explode(F.array(*map(F.lit, names))).alias("stage"), "value")


def _by_currency(tables: Tables, sides: DataFrame, o, c) -> list[DataFrame]:
    """Sections I and II."""
    line = F.when(F.col("code") == DOMESTIC, 1).otherwise(2)
    corrected = F.when(F.col("bucket") == DOMESTIC, 1).otherwise(2)
    side = lambda name, own, other: F.struct(F.lit(name).alias("side"), (F.col("rate") * F.col(f"s_{own}")).cast(AMOUNT).alias("once"),
                                             F.greatest(f"n_{other}", F.lit(1)).alias("times"))
    demand = demand_per_code(tables, o, c).select("code", F.inline(F.array(side("opening", "o", "c"), side("closing", "c", "o"))))
    of_side = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_amount").alias("amount")) for s in ("opening", "closing")]))
    term = term_by_currency_as_written(tables, o, c).select("code", of_side)
    distinct = term_by_currency_as_written(_without_repeats(tables), o, c).select("code", of_side)
    amount = F.col("amount")
    return [
        _stage(demand, "I", line, F.col("once") * F.col("times"), "as_written", "rounded_to_dong"),
        _stage(demand, "I", line, F.col("once"), "joined_repeatedly", "balance_unconverted"),
        _stage(demand_by_bucket(tables, [o, c]).join(sides, "as_of"), "I", corrected, amount, "currency_unlisted", "currency_unlisted"),
        _stage(term, "II", line, amount, "as_written", "joined_repeatedly"),
        _stage(distinct, "II", line, amount, "delivered_twice", "balance_unconverted"),
        _stage(term_by_bucket(tables, [o, c]).join(sides, "as_of"), "II", corrected, amount, "currency_unlisted", "currency_unlisted")]


def _without_repeats(tables: Tables) -> Tables:
    return replace(tables, term_deposits=tables.term_deposits.distinct(), savings_deposits=tables.savings_deposits.distinct())


def _by_customer(tables: Tables, sides: DataFrame, o, c) -> list[DataFrame]:
    """Sections III and IV."""
    key = ["as_of", "customer_id"]
    once = amounts_per_customer(_without_repeats(tables), o, c).select(*key, F.col("p_term").alias("d_term"), F.col("p_sav").alias("d_sav"))
    types = bounded_broadcast(tables.clean_business_types().select("type_id", "business_type_code"))
    kinds = tables.clean_customers().join(types, "business_type_code", "left").select("customer_id", "customer_kind", "type_id")
    each = (amounts_per_customer(tables, o, c).join(once, key, "left").join(customer_position_parts(tables, [o, c]), key, "left")
            .join(kinds, "customer_id").join(sides, "as_of").fillna(0))
    lines = bounded_broadcast(type_lines(tables).select(F.col("type_id").alias("line_id"), "name_key"))
    col = F.col
    found = []
    for section, part, product, line, is_own, is_due in (
            ("III", "term", "term_vnd", "line_id", col("name_key").isNotNull(), col("type_id").isNotNull()),
            ("IV", "sav", "savings_vnd", None, col("is_cn"), col("customer_kind") == "CN")):
        p, k, d = col(f"p_{part}"), F.greatest(f"k_{part}", F.lit(1)), col(f"d_{part}")
        own = each.where(is_own)
        if line:
            own = own.groupBy("side", "name_key").agg(
                F.sum(p + col("b") * k).alias("joined"), F.sum(p + col("b")).alias("once"), F.sum(d + col("b")).alias("distinct")).join(lines, "name_key")
        else:
            own = own.select("side", (p + col("b") * k).alias("joined"), (p + col("b")).alias("once"), (d + col("b")).alias("distinct"))
        own_line, due_line = (col(line), col("type_id")) if line else (F.lit(0), F.lit(0))
        due, joined = each.where(is_due), col("joined")
        if line:
            found.append(_stage(own, section, own_line, F.when(col("side") == "closing", joined * 2).otherwise(joined), "as_written", "as_written"))
            found.append(_stage(own, section, own_line, joined, "printed_twice", "rounded_to_dong"))
        else:
            found.append(_stage(own, section, own_line, joined, "as_written", "rounded_to_dong").withColumn(
                "value", F.when(col("stage") == "rounded_to_dong", col("value")).otherwise(F.round("value", 0)).cast(AMOUNT)))
        found += [
            _stage(own, section, own_line, col("once"), "joined_repeatedly", "joined_repeatedly"),
            _stage(own, section, own_line, col("distinct"), "delivered_twice", "delivered_twice"),
            _stage(due, section, due_line, d + col("b"), "customers_mismatched", "customers_mismatched"),
            _stage(due, section, due_line, d + col("demand_vnd"), "balance_unconverted", "balance_unconverted"),
            _stage(due, section, due_line, col(product) + col("demand_vnd"), "currency_unlisted", "currency_unlisted")]
    return found


def report_difference_by_cause(tables: Tables, opening=DEFAULT_OPENING, closing=DEFAULT_CLOSING) -> DataFrame:
    """section, item, side, as_written_vnd, one column per cause, corrected_vnd.

    One row for each detail line of the corrected report and each date (side is
    'opening' or 'closing'). as_written_vnd is what the source procedure gives for
    the line, over all rows that it prints for it; with the columns of CAUSES added,
    it becomes corrected_vnd.
    """
    o, c = as_date(opening), as_date(closing)
    spark = tables.ledger.sparkSession
    sides = F.broadcast(values(spark, [("opening", o), ("closing", c)], "side string, as_of date"))
    named = values(spark, [("I", 1, DEMAND_VND), ("I", 2, DEMAND_FOREIGN), ("II", 1, TERM_VND), ("II", 2, TERM_FOREIGN), ("IV", 0, INDIVIDUALS)],
                   "section string, line int, item string").unionByName(
        tables.business_types.select(F.lit("III").alias("section"), F.col("type_id").alias("line"), type_label().alias("item")))
    grid = named.withColumn("side", F.explode(F.array(F.lit("opening"), F.lit("closing"))))
    stages = reduce(DataFrame.unionByName, _by_currency(tables, sides, o, c) + _by_customer(tables, sides, o, c))
    at = {s: F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("value"))), zero()).cast(AMOUNT) for s in STAGES}
    wide = grid.join(stages, ["section", "line", "side"], "left").groupBy("section", "line", "item", "side").agg(*[v.alias(s) for s, v in at.items()])
    steps = [(F.col(b) - F.col(a)).cast(AMOUNT).alias(b) for a, b in zip(STAGES, CAUSES)]
    return wide.select("section", "item", "side", F.col("as_written").alias("as_written_vnd"), *steps,
                       F.col(CAUSES[-1]).alias("corrected_vnd")).orderBy("section", "line", F.desc("side"))


report_difference_by_cause_job = job(report_difference_by_cause)
