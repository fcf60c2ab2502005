"""Message bodies that are or only look like one JSON object; all are made up for the tests."""

from __future__ import annotations

import datetime as dt

from quotelake.functions.json_codec import member_names, quote_columns, is_json_object
from quotelake.operators.messages import parse_quotes, quarantine_reasons

NO_OBJECT = ['{"Index":"A"} junk', '{"Index":"A"}] junk', '{"Index":"A"}]', '{"Index":"A"}}', '{"Index":"A"},',
             '{"Index":"A"}{"Index":"B"}', '{"Index":"A"} {"Index":"B"}', '{"Index":"A"},{"Index":"B"}',
             '{"Index":"A"},{"Index":"end"}]', "{'Index':'A'}", '{"Index":"A","Close":NaN}', '[{"Index":"A"}]',
             '{"Index":"A"', '{"Index":"A",', "oops", "null", "1", '"A"', "[]", "", " ", None]


def test_one_rule_says_what_is_an_object(spark):
    bodies = ['{"Index":"A"}', ' {"Index": "A"} ', '{"Index":"A","x":{"y":[1]}}'] + NO_OBJECT
    df = spark.createDataFrame([(i, i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
                               "partition int, offset int, timestamp timestamp, value string")
    rows = df.select("offset", is_json_object("value").alias("is_object"), member_names("value").alias("names"),
                     *quote_columns("value")).orderBy("offset").collect()
    assert [r.is_object for r in rows] == [True] * 3 + [False] * len(NO_OBJECT)
    assert [r.symbol for r in rows] == ["A"] * 3 + [None] * len(NO_OBJECT)
    assert [r.names for r in rows[2:]] == [["Index", "x"]] + [None] * len(NO_OBJECT)
    reasons = {r.offset: r.reason for r in quarantine_reasons(df).collect()}
    assert [reasons[i] for i in range(len(bodies))] == ["bad_date"] * 3 + ["not_json"] * len(NO_OBJECT)


def test_bare_numbers_get_their_shortest_text(spark):
    sent = {"1.50": "1.5", "100.0": "100", "100": "100", "10000000.0": "10000000", "0.000": "0", "-0.0": "0",
            "12345678901234567890.5": "12345678901234567890.5", "1e-20": "0.00000000000000000001",
            "1.25E3": "1250", "-1.5e-3": "-0.0015", "1e22": "1" + "0" * 22, "0.10": "0.1", "120e-1": "12",
            "123456789012345678901234567890": "123456789012345678901234567890"}
    rows = [(n, f'{{"Close": {n}, "Open":"{n}","Adj Close":{n}}}') for n in sent]
    df = spark.createDataFrame(rows, "n string, value string")
    for r in df.select("n", *quote_columns("value")).collect():
        assert (r.close, r.adj_close, r.open) == (sent[r.n], sent[r.n], r.n)


def test_dates_may_carry_a_time_of_day_and_nothing_else(spark):
    day = dt.date(2024, 1, 2)
    sent = {"2024-01-02": day, "2024-1-2": day, "2024-01-02T16:00:00": day, "2024-01-02 16:00": day,
            "2024-01-02T16:00:00.123Z": day, "2024-01-02T16:00:00+01:00": day, "2024-01-02 foo": None,
            "2024-01-02T": None, "2024-01-02 ": None, " 2024-01-02": None, "2024-02-30": None, "2024-01": None,
            "20240102": None, "": None}
    df = spark.createDataFrame([(d, f'{{"Date":"{d}"}}') for d in sent], "d string, value string")
    got = {r.d: r.trade_date for r in df.select("d", *quote_columns("value")).collect()}
    assert got == sent


def test_the_parser_is_planned_in_little_time(spark):
    # A daily run parses a small batch in each of its streams, so planning must not outweigh parsing.
    messages = spark.createDataFrame([('{"Index":"A","Close":1.50}',)], "value string")
    plan = parse_quotes(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 20_000
