"""Text helpers shared by cleaning, modelling and analytics.

All of them are built-in Spark expressions except :func:`nfc`, because Spark has no Unicode
normalisation function; that one is an Arrow-batched pandas UDF with an ASCII fast path.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property: what "strip Unicode whitespace" removes.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of Unicode whitespace inside a Java regular expression.
WHITESPACE_RUN = r"(?U)\s+"


def strip(col: Column | str) -> Column:
    """Remove Unicode whitespace (tabs, newlines, NBSP, ...) at both ends; NULL stays NULL."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def _nfc_values(values: pd.Series) -> pd.Series:
    return values.map(lambda v: v if v is None or v.isascii() else unicodedata.normalize("NFC", v))


nfc = F.pandas_udf(_nfc_values, StringType())
nfc.__doc__ = "Unicode NFC normal form of a string column (Arrow-batched)."


def name_key(col: Column | str) -> Column:
    """Comparison key of a free-text name.

    NFC form, edge whitespace stripped, inner whitespace runs made one space, lower-cased, so
    spellings that differ only in case, padding or Unicode normal form share a key.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(strip(nfc(c)), WHITESPACE_RUN, " "))


def hash_key(col: Column | str) -> Column:
    """Stable 60-bit surrogate key: the first 15 hex digits of the MD5 of the UTF-8 text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("long")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
