"""Loading raw source tables into clean, typed, de-duplicated tables.

Each load has a quarantine twin holding the rows it rejects, so together they
cover every distinct key exactly once. Rows sharing an id are identical
copies, so de-duplication is a plain distinct: a hash aggregate whose shuffle
is spread by the near-unique id and never skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import clean_code, clean_name
from vaultline.operators.dimensions import bounded_broadcast
from vaultline.operators.intervals import valid_interval
from vaultline.sources.tables import Tables, load_tables

LEDGER_COLUMNS = ("txn_id", "account_id", "currency", "txn_time", "txn_date", "balance", "loaded_at")
DEPOSIT_COLUMNS = ("product", "deposit_id", "customer_id", "currency", "amount", "start_date", "maturity_date")


def clean_ledger_rows(rows: DataFrame) -> DataFrame:
    """Raw ledger rows -> clean posting rows (no de-duplication)."""
    return (rows.where(F.col("txn_time").isNotNull())
            .select("txn_id", "account_id", clean_code("currency").alias("currency"), "txn_time",
                    F.to_date("txn_time").alias("txn_date"), "balance", "loaded_at"))


def ledger_load(tables: Tables) -> DataFrame:
    """One row per distinct txn_id with a business time; currency normalised."""
    return clean_ledger_rows(tables.ledger).select(*LEDGER_COLUMNS).distinct()


def ledger_quarantine(tables: Tables) -> DataFrame:
    """Postings that cannot be placed in time (NULL txn_time), once per txn_id."""
    return (tables.ledger.where(F.col("txn_time").isNull())
            .select("txn_id", F.lit("missing_txn_time").alias("reason"), "account_id", "currency",
                    "balance", "loaded_at")
            .distinct())


def deposits_load(tables: Tables) -> DataFrame:
    """One row per (product, deposit_id) with a valid live interval."""
    return tables.deposits().where(valid_interval()).select(*DEPOSIT_COLUMNS).distinct()


def deposit_quarantine(tables: Tables) -> DataFrame:
    """Deposits whose live interval is missing or empty, with the first failed check."""
    reason = (F.when(F.col("start_date").isNull(), "missing_start")
              .when(F.col("maturity_date").isNull(), "missing_maturity")
              .when(F.col("maturity_date") <= F.col("start_date"), "maturity_not_after_start"))
    return (tables.deposits().withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("product", "deposit_id", "reason", "customer_id", "amount", "start_date", "maturity_date")
            .distinct())


def customers_load(tables: Tables) -> DataFrame:
    """Customers with clean kind, code, resolved type_id and a clean name."""
    types = bounded_broadcast(tables.clean_business_types()
                              .where(F.col("business_type_code").isNotNull())
                              .select("business_type_code", "type_id"))
    return (tables.clean_customers(with_names=True)
            .join(types, "business_type_code", "left")
            .select("customer_id", "account_id", "customer_kind", "business_type_code", "type_id",
                    "customer_name"))


# ------------------------------------------------------------- write jobs
def write_ledger(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Write the clean posting table (partitioned by txn_date) and its quarantine.

    Overwrites both tables, so re-running a load adds no rows.
    """
    t = load_tables(spark, source_dir)
    ledger_load(t).hint("rebalance", "txn_date").write.mode("overwrite").partitionBy("txn_date").parquet(f"{target_dir}/postings")
    ledger_quarantine(t).write.mode("overwrite").parquet(f"{target_dir}/postings_quarantine")


def write_deposits(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Write the clean deposit table and the rejected deposits."""
    t = load_tables(spark, source_dir)
    deposits_load(t).write.mode("overwrite").partitionBy("product").parquet(f"{target_dir}/deposits")
    deposit_quarantine(t).write.mode("overwrite").parquet(f"{target_dir}/deposits_quarantine")


def write_customers(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Write the clean customer table."""
    customers_load(load_tables(spark, source_dir)).write.mode("overwrite").parquet(f"{target_dir}/customers")


# ------------------------------------------------- entry points (spark, dir)
def ledger_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_load(load_tables(spark, source_dir))


def ledger_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_quarantine(load_tables(spark, source_dir))


def deposits_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deposits_load(load_tables(spark, source_dir))


def deposit_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deposit_quarantine(load_tables(spark, source_dir))


def customers_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_load(load_tables(spark, source_dir))
