"""SCD2 laws on small random inputs (made up here): fold equals run-by-run merging."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions.timeutil import ts_lit
from quotelake.operators import latest, scd2
from quotelake.schemas import HISTORY_SCHEMA

UTC = dt.timezone.utc
RUNS = [dt.datetime(2024, 1, d, 7, 37, 44, tzinfo=UTC) for d in (2, 3, 4)]
QUOTE_SCHEMA = ("run_at timestamp, ingest_seq bigint, ingested_at timestamp, symbol string, "
                "trade_date date, close string, adj_close string")

symbols = st.sampled_from(["AAA", "BBB", "aaa", None])
dates = st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 5)))
quote = st.tuples(st.integers(0, 2), symbols, dates, st.sampled_from(["1", "2", "null", None]))
stored = st.tuples(symbols, dates, st.booleans(), st.integers(0, 3), st.booleans())


def _history_rows(items):
    rows = []
    for symbol, date, current, day, closed in items:
        start = dt.datetime(2023, 12, 1 + day, tzinfo=UTC)
        rows.append((symbol, date, "9", "9", current, start,
                     start + dt.timedelta(hours=1) if closed else None))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(quote, min_size=1, max_size=12), st.lists(stored, max_size=5))
def test_fold_equals_applying_each_run(spark, quotes, history_items):
    rows = [(RUNS[r], i, RUNS[r] - dt.timedelta(hours=1), s, d, c, c)
            for i, (r, s, d, c) in enumerate(quotes)]
    feed = spark.createDataFrame(rows, QUOTE_SCHEMA)
    history = spark.createDataFrame(_history_rows(history_items), HISTORY_SCHEMA)
    folded = scd2.fold_runs(history, feed, "run_at")
    stepwise = history
    for at in RUNS:
        batch = feed.where(F.col("run_at") == ts_lit(at)).drop("run_at")
        if batch.count():
            stepwise = scd2.apply(stepwise, latest.latest_per_key(batch), ts_lit(at))
            stepwise = spark.createDataFrame(stepwise.collect(), HISTORY_SCHEMA)
    assert sorted(map(tuple, folded.collect()), key=repr) == \
        sorted(map(tuple, stepwise.collect()), key=repr)


def test_apply_closes_only_flagged_rows_of_updated_symbols(spark):
    at = dt.datetime(2024, 4, 1, tzinfo=UTC)
    t0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
    history = spark.createDataFrame([
        ("AAA", None, "1", "1", True, t0, None),
        ("AAA", None, "1", "1", True, t0, None),
        ("BBB", None, "2", "2", False, t0, t0),
        (None, None, "3", "3", True, t0, None),
    ], HISTORY_SCHEMA)
    updates = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 1), "5", "5"), ("BBB", None, "6", "6"), (None, None, "7", "7")],
        "symbol string, trade_date date, close string, adj_close string")
    out = scd2.apply(history, updates, ts_lit(at)).collect()
    assert len(out) == 7
    closed = [r for r in out if r.symbol == "AAA" and not r.is_current]
    assert len(closed) == 2 and all(r.valid_to.replace(tzinfo=None) == dt.datetime(2024, 4, 1)
                                   for r in closed)
    assert sum(1 for r in out if r.symbol is None and r.is_current) == 2
    assert sum(1 for r in out if r.symbol == "BBB" and r.is_current) == 1
