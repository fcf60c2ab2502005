"""Quarantine, close revisions, price alerts and separate schedules, on feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import statistics

import pytest

from quotelake.operators.performance import performance
from quotelake.operators.revisions import numbered_revisions
from quotelake.schemas import MESSAGE_SCHEMA
from quotelake.sources.tables import PipelineConfig
from quotelake.sources.topic import read_message_folder
from quotelake.streaming.pipeline import DailyRefresh
from tests.test_pipeline import T0, T1, UTC, _deliver, _history, _job, folders
from tests.test_stopped_runs import forget_last_batch

T2 = T1 + dt.timedelta(days=1)
D = dt.date.fromisoformat


def send(spark, topic: str, first_offset: int, quotes: list) -> None:
    """Quotes (symbol, trade_date, close), or bodies as text, as messages in this order."""
    rows = []
    for offset, quote in enumerate(quotes, first_offset):
        body = quote if isinstance(quote, str) else json.dumps(dict(zip(("Index", "Date", "Close"), quote)))
        rows.append((None, body.encode(), "t", 0, offset, T0 + dt.timedelta(seconds=offset), 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(topic)


def job(spark, folders, env: str, **options) -> DailyRefresh:
    topic, root = folders
    return DailyRefresh(spark, PipelineConfig(root=root, env=env), lambda s: read_message_folder(s, topic),
                        **options)


def test_revisions_open_only_on_a_change(spark, folders):
    run = job(spark, folders, "revised", revisions=True)
    send(spark, folders[0], 0, [("A", "2024-01-02", "1"), ("A", "2024-01-02", "2"), ("A", "2023-12-29", "9"),
                                ("A", "bad", "7"), (None, "2024-01-02", "7")])
    run.run(T0)
    send(spark, folders[0], 10, [("A", "2024-01-02", "2"), ("A", "2023-12-29", None), ("B", "2024-01-02", "5")])
    run.run(T1)
    forget_last_batch(run.cfg.checkpoint("revisions"))
    run.revise()
    job(spark, folders, "revised").rewrite("orc")  # by an operator, who need not know the job's options
    run = job(spark, folders, "revised", revisions=True)
    send(spark, folders[0], 20, [("A", "2024-01-02", "2.0"), ("A", "2023-12-29", None)])
    run.run(T2)
    got = {(r.symbol, str(r.trade_date), r.revision, r.close, r.valid_from.astimezone(UTC),
            r.valid_to and r.valid_to.astimezone(UTC))
           for r in numbered_revisions(run.table("close_revisions")).collect()}
    assert got == {("A", "2024-01-02", 1, "2", T0, T2), ("A", "2024-01-02", 2, "2.0", T2, None),
                   ("A", "2023-12-29", 1, "9", T0, T1), ("A", "2023-12-29", 2, None, T1, None),
                   ("B", "2024-01-02", 1, "5", T1, None)}


def test_alerts_compare_with_the_close_before_the_run(spark, folders):
    run = job(spark, folders, "alerted", alert_percent=5)
    send(spark, folders[0], 0, [("A", "2024-01-02", "1.10"), ("Z", "2024-01-02", "0"), ("N", "2024-01-02", "null")])
    run.run(T0)
    assert run.table("price_alerts").count() == 0
    send(spark, folders[0], 10, [
        ("A", "2024-01-03", "1.155"), ("A", "2024-01-03", "1.045"), ("A", "2024-01-03", "1.1550001"),
        ("A", "2024-01-02", " 0.5 "), ("A", "2024-01-01", "9"), ("A", None, "9"), ("A", "2024-01-03", "NaN"),
        ("Z", "2024-01-03", "9"), ("N", "2024-01-03", "9"), ("new", "2024-01-03", "9"), ("A", "2024-01-03", "1e30")])
    run.run(T1)
    alerts = sorted(run.table("price_alerts").collect())
    assert [(a.offset, a.known_close) for a in alerts] == [(12, "1.10"), (13, "1.10"), (20, "1.10")]
    assert all(a.run_at.astimezone(UTC) == T1 for a in alerts)
    assert alerts[1].change_pct == pytest.approx(100 * (0.5 - 1.1) / 1.1)


def test_unusable_messages_stay_out_and_spellings_are_one(spark, folders):
    run = job(spark, folders, "cleaned", clean=True, resend_window=dt.timedelta(hours=72))
    send(spark, folders[0], 0, [
        ("ÅX", "2024-01-02", "1"), (" åx", "2024-01-03", "4"), "oops", (" ", "2024-01-02", "1"),
        ("B", "bad", "1"), ("B", "2024-01-02", "N/A"), (None, "2024-01-02", "1"), ("ÅX", "2024-01-02", "1")])
    run.run(T0)
    send(spark, folders[0], 10, [("åx ", "2024-01-04", "6")])
    run.run(T1)
    gold = spark.table("cleaned_gold.traced_close_diff").orderBy("offset").collect()
    assert [(r.offset, r.symbol, r.latest_close, r.close_diff) for r in gold] == [
        (0, "ÅX", "4", 3.0), (1, "ÅX", "4", 0.0), (10, "ÅX", "6", 0.0)]
    reasons = {r.offset: r.reason for r in run.table("quarantine").collect()}
    assert reasons == {2: "not_json", 3: "no_symbol", 4: "bad_date", 5: "bad_close", 6: "no_symbol"}
    assert run.table("messages").count() == 8 and run.history().count() == 2


def test_the_history_may_run_less_often_than_the_parser(spark, folders):
    topic, root = folders
    run = _job(spark, topic, root, "fanout")
    for number, at in enumerate((T0, T1)):
        _deliver(spark, topic, number)
        run.land(at)
        run.parse()
    run.update_history(T2)
    assert run.table("quotes").count() == 11
    assert {(s, c) for s, _, c, *_ in _history(run)} == {
        ("AAA", "15.0"), ("BBB", "50.0"), ("CCC", "7.0"), ("DDD", "null"), (None, "2.0")}


def test_performance_over_years(spark):
    series = {"A": [("2021-12-30", 10.0), ("2021-12-31", 20.0), ("2022-06-01", 15.0), ("2023-01-02", 5.0),
                    ("2023-01-03", 8.0)], "B": [("2023-01-02", 5.0)], "C": [("2022-12-30", 4.0), ("2023-01-02", 5.0)]}
    rows = [(s, D(d), p) for s, days in series.items() for d, p in days]
    got = {r.symbol: r for r in performance(spark.createDataFrame(
        rows, "symbol string, trade_date date, price double")).collect()}
    a, b, c = got["A"], got["B"], got["C"]
    assert (a.days, a.first_date, a.last_date) == (5, D("2021-12-30"), D("2023-01-03"))
    assert a.total_return_pct == pytest.approx(-20) and a.max_drawdown_pct == pytest.approx(75)
    assert a.volatility_pct == pytest.approx(statistics.stdev([100, -25, -200 / 3, 60]))
    assert (b.volatility_pct, b.max_drawdown_pct, b.total_return_pct) == (None, 0, 0)
    assert c.max_drawdown_pct == 0 and c.total_return_pct == pytest.approx(25)
