"""Text normalisation of codes, kinds and names.

Codes arrive with stray case and white space (`usd `, `VND\\t`, ` dn`). The
clean form trims every white-space character, upper-cases, and turns the empty
string into NULL. The literal form reproduces the source report's database
comparison, which ignores case and trailing blanks only.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The white-space characters trimmed from codes: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c) -> Column:
    """Trim white space, upper-case, empty becomes NULL."""
    v = F.upper(trim_space(c))
    return F.when(v != "", v)


def trim_space(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def literal_code(c) -> Column:
    """Upper-case and drop trailing blanks only (a case-insensitive,
    trailing-blank-insensitive equality as the source report's database does)."""
    return F.upper(F.rtrim(_col(c)))


def clean_kind(c) -> Column:
    """Customer kind: 'CN' (individual) or 'DN' (organisation), else NULL."""
    v = clean_code(c)
    return F.when(v.isin("CN", "DN"), v)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_name(c) -> Column:
    """Unicode NFC, trimmed, runs of white space collapsed; case kept."""
    v = _nfc(_col(c))
    v = F.regexp_replace(v, r"\s+", " ")
    return F.regexp_replace(v, r"^ | $", "")


def like_escape(c) -> Column:
    """Escape the backslash so a name keeps only '%' and '_' as wildcards."""
    return F.replace(_col(c), F.lit("\\"), F.lit("\\\\"))
