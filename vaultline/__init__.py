"""vaultline: point-in-time deposit reporting on Spark.

The library turns raw bank-deposit tables (a demand-account ledger, term and
savings deposits, customers and business types) into balances as of any date,
dong amounts at fixed or caller-supplied exchange rates, segment roll-ups and
the two-date deposit report with subtotals and shares.

Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
