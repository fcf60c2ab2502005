"""Jobs without reference SQL, checked by round trips, brute force or error bounds."""

from __future__ import annotations

import unicodedata

from quotelake.functions.json_codec import quote_columns
from quotelake.operators.messages import parse_quotes
from quotelake.plans import message_jobs, quote_jobs
from quotelake.plans.tables import read_table
from quotelake.schemas import QUOTE_COLUMNS
from tests.compare import duckdb_rows


def test_json_encode_round_trips_every_quote(spark, odd):
    quotes = read_table(spark, odd, "parsed_quotes")
    encoded = quote_jobs.json_encode(spark, odd)
    back = encoded.select("ingest_seq", *quote_columns("value"))
    original = quotes.select("ingest_seq", *QUOTE_COLUMNS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_largest_close_gaps_is_the_top_of_a_full_sort(spark, sf001):
    gold = message_jobs.one_batch_gold(spark, sf001).where("close_diff IS NOT NULL").collect()

    def order(r):
        date_key = -(r.trade_date.toordinal()) if r.trade_date else float("inf")
        return (-abs(r.close_diff), r.symbol.encode("utf-8"), date_key, r.close or "")

    expected = sorted(gold, key=order)[:20]
    got = message_jobs.largest_close_gaps(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, len(expected) + 1))
    assert [(r.symbol, r.trade_date, r.close, r.close_diff) for r in got] == \
        [(r.symbol, r.trade_date, r.close, r.close_diff) for r in expected]


def test_approx_distinct_symbols_within_five_percent(spark, sf001):
    got = {r.year_month: r for r in message_jobs.approx_distinct_symbols(spark, sf001).collect()}
    _, exact = duckdb_rows(message_jobs.EXACT_SYMBOLS_PER_MONTH_SQL, sf001)
    assert set(got) == {row[0] for row in exact}
    for month, messages, symbols in exact:
        assert got[month].messages == messages
        assert abs(got[month].approx_symbols - symbols) <= 0.05 * symbols


def test_symbol_variants_match_brute_force(spark, odd):
    messages = read_table(spark, odd, "quote_messages")
    counts: dict = {}
    for r in parse_quotes(messages).select("symbol").collect():
        if r.symbol is not None:
            counts[r.symbol] = counts.get(r.symbol, 0) + 1
    canon = {s: unicodedata.normalize("NFC", s.strip()).upper() for s in counts}
    spellings: dict = {}
    for s, c in canon.items():
        spellings.setdefault(c, set()).add(s)
    expected = {(s, canon[s], counts[s]) for s in counts if len(spellings[canon[s]]) > 1}
    got = {tuple(r) for r in message_jobs.symbol_variant_report(spark, odd).collect()}
    assert got == expected and expected
