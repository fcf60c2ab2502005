"""Symbol spelling: the canonical form used to spot variants of one symbol."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def canonical_text(symbol: str | None) -> str | None:
    """Surrounding white space removed, Unicode NFC, upper case."""
    if symbol is None:
        return None
    return unicodedata.normalize("NFC", symbol.strip()).upper()


def canonical_symbol(symbol: Column) -> Column:
    """Vectorised ``canonical_text`` (Spark SQL has no Unicode normalisation).

    The UDF body is a local function so that it ships to Python workers by
    value and needs no installed package there.
    """
    def canonical(symbols):
        import unicodedata as ud
        return symbols.map(lambda s: ud.normalize("NFC", s.strip()).upper(), na_action="ignore")

    return pandas_udf(canonical, StringType())(symbol)
