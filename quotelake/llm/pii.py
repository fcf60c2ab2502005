"""Personal data in texts: patterns propose spans, validators confirm them, context scores them.

Every text is searched whole.  Each kind has a pattern and a validator: card numbers must pass
the Luhn check, account numbers (IBAN) the mod-97 check.  Confirmed e-mail addresses, IP
addresses, card and phone numbers are always reported.  Account numbers and phone numbers
written without a country code are reported only if their score reaches ``MIN_SCORE``; words
nearby such as "call" or "account" raise it.

Offsets count code points, ends are exclusive.  A null text has no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, StringType, StructField, StructType)

from quotelake.llm.tables import read_table

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
# Length of an account number (IBAN), without spaces, by country code.
IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20
    EG29 ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30
    KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24
    PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22
    VG24 XK20""".split()}
LOCAL_PHONE = re.compile(r"(?<![\w+.])\(?0[0-9]{1,4}\)?[ -][0-9]{3,4}[ -]?[0-9]{3,4}(?![\w.])")

# Order in which spans are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "local_phone"]
BASE_KINDS = KINDS[:4]
# Score of a confirmed span, before its context is read.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "tel", "call", "mobile"),
    "iban": ("iban", "account", "bank", "transfer"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
MIN_SCORE = 0.5
SPAN_TYPE = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("score", DoubleType())]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """Every second digit from the right doubled, digit sums added: a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(text: str) -> bool:
    """Country and check digits moved to the end, letters as 10 to 35: 1 modulo 97."""
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country says, in one piece or in groups of four."""
    for start in IBAN_START.finditer(text):
        groups, rest = divmod(IBAN_LENGTHS.get(start[1], 4) - 4, 4)
        tail = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        end = groups and re.compile(f"(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}(?![A-Za-z0-9])").match(
            text, start.end())
        if end and iban_valid(text[start.start():end.end()]):
            yield start.start(), end.end()


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``: the run of name characters before it, a dotted domain after."""
    free = 0  # where the last address or ``@`` ended
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose validator agrees, by kind and then by start."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or "0") <= 255
               for p in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(number := digits(m[0])) <= 19 \
                and luhn_valid(number):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in ibans(text):
        yield "iban", start, end
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


class Covered:
    """Finds out whether a stretch overlaps any of the given spans, by binary search."""

    def __init__(self, spans: list[Span]):
        ordered = sorted((s.start, s.end) for s in spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def find_spans(text: str | None) -> list[Span]:
    """All reported spans of one text.  Spans of the added kinds overlap no span of another kind."""
    found: list[Span] = []
    covered, covered_for = Covered(found), None
    for kind, start, end in confirmed(text or ""):
        if kind not in BASE_KINDS and kind != covered_for:
            covered, covered_for = Covered(found), kind
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        words = set(re.findall(r"[a-z]+", near.lower()))
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_GAIN * bool(words & {*CONTEXT_WORDS[kind]}))
        if kind in BASE_KINDS or score >= MIN_SCORE and not covered.overlaps(start, end):
            found.append(Span(kind, start, end, score))
    return found


@F.pandas_udf(SPAN_TYPE)
def personal_spans(texts: pd.Series) -> pd.Series:
    """Column function: the spans of personal data in each text."""
    return pd.Series([[s._asdict() for s in find_spans(t)] for t in texts])


def redacted(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlaps merge."""
    if text is None:
        return None
    parts, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done:span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


@F.pandas_udf(StringType())
def masked(texts: pd.Series) -> pd.Series:
    """Column function: the texts with personal data masked; null stays null."""
    return texts.map(redacted)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows with personal data in ``text`` masked; other columns are untouched."""
    return docs.withColumn(text, masked(text))


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each base kind, a digest of the base spans, and all spans."""
    found = docs.select("doc_id", personal_spans("text").alias("found"))
    kinds = F.col("found.kind")
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *(F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}")
                     for k in BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search every stored document for personal data."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))
