"""Loading the source tables and their normalised views.

`load_tables` reads the five tables with their declared schemas. The `Tables`
methods return the normalised views every job shares: currency, kind and code
text is normalised once here, so no job re-implements it.

Nothing here shuffles; de-duplication is left to the jobs that need it, so a
job that only needs "the latest posting" never pays for a distinct.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.text import clean_code, clean_kind, clean_name
from vaultline.sources.schemas import TABLE_SCHEMAS

PRODUCTS = ("term", "savings")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<source_dir>/<name>.parquet` with the table's declared schema."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The five raw source tables, typed but otherwise as delivered."""

    ledger: DataFrame
    term_deposits: DataFrame
    savings_deposits: DataFrame
    customers: DataFrame
    business_types: DataFrame

    # -- ledger ---------------------------------------------------------
    def postings(self) -> DataFrame:
        """Ledger rows that can be placed in time, currency normalised.

        Re-delivered copies are kept (they are identical, so "latest posting"
        logic is unaffected); use `distinct_postings` when counting.
        """
        return (self.ledger
                .where(F.col("txn_time").isNotNull())
                .withColumn("raw_currency", F.col("currency"))
                .withColumn("currency", clean_code("currency")))

    def distinct_postings(self) -> DataFrame:
        """One row per txn_id with a business time.

        Copies of a txn_id are identical in every column, so a plain distinct
        (a hash aggregate on all columns) removes them without a sort.
        """
        return self.postings().distinct()

    # -- deposits ---------------------------------------------------------
    def deposits(self) -> DataFrame:
        """Term and savings rows pooled with a `product` column and clean currency.

        Repeated rows are kept; `distinct_deposits` removes them.
        """
        parts = [
            getattr(self, f"{p}_deposits").select(F.lit(p).alias("product"), "*")
            for p in PRODUCTS
        ]
        pooled = parts[0].unionByName(parts[1])
        return (pooled.withColumn("raw_currency", F.col("currency"))
                .withColumn("currency", clean_code("currency")))

    def distinct_deposits(self, rows: DataFrame | None = None) -> DataFrame:
        """One row per (product, deposit_id); copies are identical, so a distinct does."""
        return (rows if rows is not None else self.deposits()).distinct()

    # -- customers ----------------------------------------------------------
    def clean_customers(self, with_names: bool = False) -> DataFrame:
        """Customers with normalised kind and business-type code.

        The name clean-up needs a Unicode normalisation that Spark lacks, so it
        runs as a vectorised Pandas UDF and only when asked for.
        """
        cols = [
            "customer_id", "account_id",
            clean_kind("customer_kind").alias("customer_kind"),
            clean_code("business_type_code").alias("business_type_code"),
        ]
        if with_names:
            cols.append(clean_name("customer_name").alias("customer_name"))
        return self.customers.select(*cols)

    def clean_business_types(self) -> DataFrame:
        return self.business_types.select(
            "type_id", clean_code("business_type_code").alias("business_type_code"),
            "type_name")


def load_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Read the five source tables from `source_dir` (one Parquet file or folder each)."""
    return Tables(**{f.name: read_table(spark, source_dir, f.name) for f in fields(Tables)})


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None where nothing was written yet. Other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def job(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A plan over Tables as a job over a folder: (spark, source_dir, **parameters of the plan)."""
    def run(spark: SparkSession, source_dir: str, **parameters) -> DataFrame:
        return plan(load_tables(spark, source_dir), **parameters)
    run.__name__ = f"{plan.__name__}_job"
    run.__doc__ = plan.__doc__
    return run
