from vaultline.functions.money import (AMOUNT, BUCKETS, DOMESTIC, FOREIGN, MONEY, STANDARD, Rates,
                                       bucket, money, percent_of, sum_or_zero, zero)
from vaultline.functions.text import clean_code, clean_kind, clean_name, literal_code
from vaultline.functions.time import cutoff, posting_order

__all__ = ["AMOUNT", "BUCKETS", "DOMESTIC", "FOREIGN", "MONEY", "STANDARD", "Rates", "bucket",
           "money", "percent_of", "sum_or_zero", "zero", "clean_code", "clean_kind", "clean_name",
           "literal_code", "cutoff", "posting_order"]
