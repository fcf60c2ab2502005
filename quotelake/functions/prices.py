"""Reading prices and volumes sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, decimal point and exponent, or NaN / Infinity.
NUMBER_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"


def to_number(text: Column | str) -> Column:
    """Text as a DOUBLE, NULL where the text is not a number.

    Leading and trailing spaces are ignored.  Text such as ``null``, ``N/A``,
    empty text or ``4,120.50`` (thousands comma) gives NULL, and so does any
    suffix that Java's parser would accept (``1.5d``).
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def difference(latest: Column | str, value: Column | str) -> Column:
    """``latest - value`` with both read as numbers; NULL when either is not one."""
    return to_number(latest) - to_number(value)
