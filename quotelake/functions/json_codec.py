"""The quote message body: one JSON object with the eight text fields."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import QUOTE_COLUMNS, WIRE_FIELDS

# Fixed schema of the message body.  Date is read as text and converted by
# ``lenient_date`` so that only year-month-day forms become dates.
QUOTE_JSON_DDL = ", ".join(f"`{name}` STRING" for name in WIRE_FIELDS)

QUOTE_STRUCT = ", ".join(f"`{name}`: STRING" for name in WIRE_FIELDS)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# year-month-day with one- or two-digit month and day, optionally followed by a time of day
LENIENT_DATE_PATTERN = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
                        r" ?(Z|UTC|[+-][0-9]{2}:?[0-9]{2})?)?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(text: Column | str) -> Column:
    """A DATE from ``yyyy-M-d`` text, with or without a trailing time part; else NULL."""
    t = _col(text)
    return F.when(t.rlike(LENIENT_DATE_PATTERN), t.try_cast("date"))


def decode_quote(value: Column | str) -> Column:
    """Parse a message body with the fixed quote schema.

    Members bind by exact, case-sensitive name; other members are ignored.
    Text that is not one JSON object gives NULL instead of a struct.
    """
    raw = _col(value).cast("string")
    # The parser stops at the first value and ignores what follows.  So the body is read as the
    # first of two list elements: if the second is the mark, nothing else stood around the body.
    # The mark is a hash of the body, which a body cannot contain by accident.
    mark = F.hex(F.xxhash64(raw))
    listed = F.from_json(F.concat(F.lit("["), raw, F.lit(',{"Index":"'), mark, F.lit('"}]')),
                         f"array<struct<{QUOTE_STRUCT}>>", STRICT_JSON)
    # As a lambda's argument the list is parsed once, though it is used several times.
    return F.transform(F.array(listed), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))["Index"] == mark), F.get(found, F.lit(0))))[0]


NUMBER = r"-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
LARGEST_EXPONENT = 400  # a larger one is beyond any DOUBLE; such text stays as it was sent


def _bare(names: str) -> str:
    """Pattern of a member with one of these names whose value is a bare number (group 1)."""
    return f'"(?:{names})"\\s*:\\s*({NUMBER})'


def plain_number(number: Column) -> Column:
    """The shortest decimal text of a JSON number: all its digits, no exponent, no spare zeros."""
    whole = F.length(F.regexp_extract(number, "[0-9]+", 0))
    power = F.coalesce(F.regexp_extract(number, r"[eE][+]?(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))

    def text(power: Column) -> Column:
        # Zeros on both sides, so that the point always falls between two digits.
        zeros = F.repeat(F.lit("0"), F.abs(power))
        digits = F.concat(zeros, F.regexp_replace(number, "^-|[.]|[eE].*", ""), zeros)
        pointed = F.overlay(digits, F.lit("."), F.abs(power) + power + whole + 1, F.lit(0))
        text = F.concat(F.regexp_extract(number, "^-?", 0), pointed)
        for spare, kept in (("^(-?)0+(?=[0-9])", "$1"), ("[.]?0*$", ""), ("^-0$", "0")):
            text = F.regexp_replace(text, spare, kept)
        return F.when(power.between(-LARGEST_EXPONENT, LARGEST_EXPONENT), text).otherwise(number)

    return _once(power, text)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed and planned once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _as_sent(raw: Column, parsed: Column) -> Column:
    """The parsed struct, in which members sent as bare numbers have their shortest decimal text.

    The parser turns bare numbers into a DOUBLE's text, so their digits are read from the body.
    """
    def text(member: Column) -> Column:
        field, sent = member["field"], member["sent"]
        same = sent.try_cast("double") == field.try_cast("double")
        return F.when(field.rlike(f"^{NUMBER}$") & same, plain_number(sent)).otherwise(field)

    # All members go through one expression: planning a copy for each takes longer than a small batch.
    numbers = [name for name in WIRE_FIELDS if name != "Date"]
    members = F.array(*(F.struct(parsed[name].alias("field"), F.regexp_extract(
        raw, _bare(re.escape(name)), 1).alias("sent")) for name in numbers))
    return _once(F.transform(members, text), lambda texts: F.struct(*(
        (texts[numbers.index(name)] if name in numbers else parsed[name]).alias(name) for name in WIRE_FIELDS)))


def parsed_body(value: Column | str) -> Column:
    """The struct of a message body's quote members as they were sent, NULL if it is no JSON object."""
    raw = _col(value).cast("string")
    bare = raw.rlike(_bare("|".join(WIRE_FIELDS)))
    return _once(decode_quote(raw), lambda parsed: F.when(
        parsed.isNotNull() & bare, _as_sent(raw, parsed)).otherwise(parsed))


# For the streams of the daily runs, which would build it again for every small batch.
named_body = lru_cache(maxsize=8)(parsed_body)


def quote_fields(parsed: Column | str) -> list[Column]:
    """The eight quote columns from the struct that ``parsed_body`` gives."""
    fields = {name: _col(parsed).getField(wire) for wire, name in zip(WIRE_FIELDS, QUOTE_COLUMNS)}
    return [(lenient_date(field) if name == "trade_date" else field).alias(name)
            for name, field in fields.items()]


def quote_columns(value: Column | str) -> list[Column]:
    """The eight parsed quote columns of a message body, under their snake_case names.

    Text members keep their spaces, case and Unicode form; a member sent as a
    bare JSON number gives its shortest decimal text.  Prefer ``named_body`` in a
    projection of its own + ``quote_fields`` in jobs, which parse each body once.
    """
    return quote_fields(parsed_body(value))


def is_json_object(value: Column | str) -> Column:
    """True when the text is one JSON object (NULL, empty, arrays and bad text are not)."""
    return decode_quote(value).isNotNull()


def member_names(value: Column | str) -> Column:
    """The distinct top-level member names of a JSON object, NULL for anything else."""
    text = _col(value).cast("string")
    return F.when(is_json_object(text), F.array_distinct(F.json_object_keys(text)))


def encode_quote(*, symbol: Column | str = "symbol", trade_date: Column | str = "trade_date",
                 open: Column | str = "open", high: Column | str = "high",
                 low: Column | str = "low", close: Column | str = "close",
                 adj_close: Column | str = "adj_close", volume: Column | str = "volume") -> Column:
    """The JSON message text of a quote, members in wire order, NULL members left out.

    Values are written as JSON strings; the date as ``yyyy-MM-dd``.  Non-ASCII
    characters are written as themselves.
    """
    parts = [symbol, trade_date, open, high, low, close, adj_close, volume]
    fields = []
    for wire, part in zip(WIRE_FIELDS, parts):
        c = _col(part)
        if wire == "Date":
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.alias(wire))
    return F.to_json(F.struct(*fields))
