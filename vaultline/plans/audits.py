"""Source-quality audits: defects, duplicates, codes, references and ties.

These jobs watch the raw feeds. They count raw rows (repeats included) unless
the audit is about distinct postings; every count is a grouped aggregate with
map-side combining, so hot accounts do not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import clean_code, literal_code, trim_space
from vaultline.functions.time import posting_order
from vaultline.operators.dimensions import bounded_broadcast
from vaultline.sources.tables import Tables, job

LISTED = ("VND", "USD", "EUR")


def ledger_quality_summary(tables: Tables) -> DataFrame:
    """month (of loaded_at), defect, rows: monthly counts of each ledger defect."""
    led = tables.ledger.withColumn("month", F.trunc("loaded_at", "month"))
    code = clean_code("currency")
    tidy = F.upper(trim_space("currency"))
    flags = {
        "null_time": F.col("txn_time").isNull(),
        "null_balance": F.col("balance").isNull(),
        "negative_balance": F.col("balance") < 0,
        "null_currency": code.isNull(),
        "unlisted_currency": code.isNotNull() & ~code.isin(*LISTED),
        "untidy_currency": F.col("currency").isNotNull() & (tidy != F.col("currency")),
        "late": F.col("loaded_at") > F.col("txn_time") + F.expr("INTERVAL 1 DAY"),
    }
    defects = F.filter(F.array(*[F.when(v, F.lit(k)) for k, v in flags.items()]), lambda x: x.isNotNull())
    per_row = (led.select("month", F.explode(defects).alias("defect"))
               .groupBy("month", "defect").agg(F.count(F.lit(1)).alias("rows")))
    copies = (led.groupBy("txn_id", "month").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .groupBy("month").agg(F.sum(F.col("n") - 1).alias("rows"))
              .select("month", F.lit("redelivered").alias("defect"), "rows"))
    return per_row.unionByName(copies).where(F.col("rows") > 0)


def currency_code_audit(tables: Tables) -> DataFrame:
    """source, raw_currency, normalised, listed, rows for every raw spelling."""
    parts = [getattr(tables, t).select(F.lit(t).alias("source"), F.col("currency").alias("raw_currency"))
             for t in ("ledger", "term_deposits", "savings_deposits")]
    raw = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = raw.groupBy("source", "raw_currency").agg(F.count(F.lit(1)).alias("rows"))
    norm = clean_code("raw_currency")
    return counts.select("source", "raw_currency", norm.alias("normalised"),
                         F.coalesce(norm.isin(*LISTED), F.lit(False)).alias("listed"), "rows")


def duplicate_postings(tables: Tables) -> DataFrame:
    """txn_ids delivered more than once, with copy count, arrival span and whether identical."""
    cols = tables.ledger.columns
    row = F.struct(*cols)
    return (tables.ledger.groupBy("txn_id").agg(
        F.min("account_id").alias("account_id"), F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") > 1)
        .select("txn_id", "account_id", "copies", "first_loaded", "last_loaded",
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def late_posting_summary(tables: Tables) -> DataFrame:
    """Per business date: postings, late ones (arrived a day or more later), max delay, share."""
    p = tables.distinct_postings()
    delay = F.datediff(F.to_date("loaded_at"), F.to_date("txn_time"))
    return (p.select(F.to_date("txn_time").alias("txn_date"), delay.alias("delay"))
            .groupBy("txn_date").agg(
                F.count(F.lit(1)).alias("postings"),
                F.count(F.when(F.col("delay") >= 1, 1)).alias("late_postings"),
                F.max("delay").cast("int").alias("max_delay_days"))
            .withColumn("late_share", F.col("late_postings") / F.col("postings")))


def posting_time_ties(tables: Tables) -> DataFrame:
    """(account, currency, txn_time) shared by several postings: who wins, do balances differ."""
    p = tables.distinct_postings()
    return (p.groupBy("account_id", "currency", "txn_time").agg(
        F.count(F.lit(1)).alias("postings"), F.max("txn_id").alias("winner_txn_id"),
        F.count("balance").alias("_nb"), F.min("balance").alias("_lo"), F.max("balance").alias("_hi"))
        .where(F.col("postings") >= 2)
        .select("account_id", "currency", "txn_time", "postings", "winner_txn_id",
                ((F.col("_nb") < F.col("postings")) | (F.col("_lo") != F.col("_hi"))).alias("balances_differ")))


def multi_currency_accounts(tables: Tables) -> DataFrame:
    """Accounts posting in two or more currencies (NULL counts as one)."""
    p = tables.distinct_postings().withColumn("_ord", posting_order())
    agg = p.groupBy("account_id").agg(
        F.collect_set("currency").alias("_set"),
        F.max(F.col("currency").isNull().cast("int")).alias("_null"),
        F.count(F.lit(1)).alias("postings"),
        F.max_by("currency", "_ord").alias("last_currency"))
    currencies = F.when(F.col("_null") == 1, F.concat(F.array_sort("_set"), F.array(F.lit(None).cast("string")))) \
        .otherwise(F.array_sort("_set"))
    return (agg.withColumn("currencies", currencies)
            .where(F.size("currencies") >= 2)
            .select("account_id", "currencies", "postings", "last_currency"))


def shared_accounts(tables: Tables) -> DataFrame:
    """Demand accounts held by two or more customers, with holders and their kinds."""
    c = tables.customers.where(F.col("account_id").isNotNull())
    return (c.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("holders"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        F.array_sort(F.collect_set(clean_code("customer_kind"))).alias("kinds"))
        .where(F.col("holders") >= 2))


def referential_integrity_check(tables: Tables) -> DataFrame:
    """check_name, violations: seven counts of broken references."""
    cust_ids = tables.customers.select("customer_id")
    counts = []
    for name, table in (("term", tables.term_deposits), ("savings", tables.savings_deposits)):
        known = table.where(F.col("customer_id").isNotNull())
        unknown = known.join(cust_ids, "customer_id", "left_anti").select("deposit_id")
        counts.append((f"{name}_unknown_customer", unknown))
        counts.append((f"{name}_null_customer",
                       table.where(F.col("customer_id").isNull()).select("deposit_id")))
    accounts = tables.customers.where(F.col("account_id").isNotNull()).select("account_id")
    ledger_accounts = tables.ledger.select("account_id").distinct()
    counts.append(("account_without_postings", accounts.join(ledger_accounts, "account_id", "left_anti")))
    counts.append(("postings_without_customer", ledger_accounts.join(accounts, "account_id", "left_anti")))
    types = bounded_broadcast(tables.clean_business_types().select("business_type_code"))
    coded = tables.clean_customers().where(F.col("business_type_code").isNotNull())
    counts.append(("unknown_business_type",
                   coded.join(types, "business_type_code", "left_anti").select("customer_id")))
    frames = [df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).alias("key"))
              for name, df in counts]
    keys = frames[0]
    for f in frames[1:]:
        keys = keys.unionByName(f)
    found = keys.groupBy("check_name").agg(F.count_distinct("key").alias("violations"))
    spark = tables.ledger.sparkSession
    names = spark.createDataFrame([(n,) for n, _ in counts], "check_name string")
    return names.join(found, "check_name", "left").select(
        "check_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def business_type_membership(tables: Tables) -> DataFrame:
    """Per business type (plus unmatched codes as type NULL): customers by kind, with account."""
    types = bounded_broadcast(tables.clean_business_types())
    c = tables.customers.select("customer_id", "account_id", clean_code("customer_kind").alias("kind"),
                                clean_code("business_type_code").alias("business_type_code"))
    c = c.where(F.col("business_type_code").isNotNull())
    joined = c.join(types, "business_type_code", "left")
    kind_counts = [
        F.count(F.when(F.col("kind") == "CN", 1)).alias("individuals"),
        F.count(F.when(F.col("kind") == "DN", 1)).alias("organisations"),
        F.count(F.when(~F.coalesce(F.col("kind"), F.lit("")).isin("CN", "DN"), 1)).alias("unknown_kind"),
        F.count("account_id").alias("with_account")]
    counts = joined.where(F.col("type_id").isNotNull()).groupBy("type_id").agg(*kind_counts)
    all_types = types.select("type_id", "business_type_code")
    matched = all_types.join(counts, "type_id", "left").na.fill(
        0, ["individuals", "organisations", "unknown_kind", "with_account"])
    # A global aggregate always yields one row, zeros when no code is unmatched.
    unmatched = joined.where(F.col("type_id").isNull()).agg(*kind_counts).select(
        F.lit(None).cast("int").alias("type_id"), F.lit(None).cast("string").alias("business_type_code"),
        "individuals", "organisations", "unknown_kind", "with_account")
    return matched.unionByName(unmatched)


def business_type_name_overlap(tables: Tables) -> DataFrame:
    """Ordered pairs of types whose (trimmed, lower-cased) name equals or contains another's."""
    t = bounded_broadcast(tables.business_types.where(F.col("type_name").isNotNull()).select(
        "type_id", F.lower(trim_space("type_name")).alias("name")))
    outer = t.select(F.col("type_id").alias("outer_type_id"), F.col("name").alias("outer_name"))
    inner = t.select(F.col("type_id").alias("inner_type_id"), F.col("name").alias("inner_name"))
    cond = (F.col("outer_type_id") != F.col("inner_type_id")) & (
        F.instr(F.col("outer_name"), F.col("inner_name")) > 0)
    return (outer.join(F.broadcast(inner), cond)
            .select("outer_type_id", "inner_type_id",
                    F.when(F.col("outer_name") == F.col("inner_name"), "equal").otherwise("contains")
                    .alias("relation")))


ledger_quality_summary_job = job(ledger_quality_summary)
currency_code_audit_job = job(currency_code_audit)
duplicate_postings_job = job(duplicate_postings)
late_posting_summary_job = job(late_posting_summary)
posting_time_ties_job = job(posting_time_ties)
multi_currency_accounts_job = job(multi_currency_accounts)
shared_accounts_job = job(shared_accounts)
referential_integrity_check_job = job(referential_integrity_check)
business_type_membership_job = job(business_type_membership)
business_type_name_overlap_job = job(business_type_name_overlap)
