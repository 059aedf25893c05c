"""Declared schemas of the source tables.

Reading with these schemas (never inferring) keeps column types stable across
files and lets Spark push filters on typed columns down to the Parquet scan.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

LEDGER = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("txn_time", T.TimestampNTZType()),
    T.StructField("balance", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DEPOSITS = T.StructType([
    T.StructField("deposit_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("start_date", T.DateType()),
    T.StructField("maturity_date", T.DateType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_kind", T.StringType()),
    T.StructField("business_type_code", T.StringType()),
    T.StructField("customer_name", T.StringType()),
])

BUSINESS_TYPES = T.StructType([
    T.StructField("type_id", T.IntegerType()),
    T.StructField("business_type_code", T.StringType()),
    T.StructField("type_name", T.StringType()),
])

EXCHANGE_RATES = T.StructType([
    T.StructField("rate_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", MONEY),
])

REPORT = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("opening_amount", MONEY),
    T.StructField("opening_pct", MONEY),
    T.StructField("closing_amount", MONEY),
    T.StructField("closing_pct", MONEY),
])

TABLE_SCHEMAS = {
    "ledger": LEDGER,
    "term_deposits": DEPOSITS,
    "savings_deposits": DEPOSITS,
    "customers": CUSTOMERS,
    "business_types": BUSINESS_TYPES,
    "exchange_rates": EXCHANGE_RATES,
}
