"""Quote CSV lines: fields bound by position to the fixed quote schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import QUOTE_COLUMNS

# Every field is read as text; the date is converted strictly afterwards.
_CSV_TEXT_DDL = ", ".join(f"f{i} STRING" for i in range(len(QUOTE_COLUMNS)))

STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """A DATE from ``yyyy-MM-dd`` text naming a real calendar day; else NULL."""
    t = _col(text)
    return F.when(t.rlike(STRICT_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def field_count(line: Column | str) -> Column:
    """Number of comma-separated fields, commas inside double quotes excepted."""
    unquoted = F.regexp_replace(_col(line), r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def quote_fields(line: Column | str) -> list[Column]:
    """The eight quote columns of a CSV data line.

    Fields bind by position; missing trailing fields and empty fields are NULL,
    extra fields are dropped, quoted fields lose their quotes.
    """
    # A quote inside a quoted field is written twice; backslashes are ordinary text.
    parsed = F.from_csv(_col(line), _CSV_TEXT_DDL, {"escape": '"'})
    cols = []
    for i, name in enumerate(QUOTE_COLUMNS):
        field = parsed.getField(f"f{i}")
        cols.append((strict_date(field) if name == "trade_date" else field).alias(name))
    return cols


def is_data_line(line_no: Column | str = "line_no", line: Column | str = "line") -> Column:
    """Lines after the header that are not empty."""
    return (_col(line_no) > 1) & (_col(line) != "")
