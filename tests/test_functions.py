"""Column functions on small rows built here; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions.csv_lines import field_count, quote_fields as csv_quote_fields
from quotelake.functions.json_codec import encode_quote, is_json_object, quote_columns
from quotelake.functions.prices import to_number
from quotelake.functions.symbols import canonical_symbol, canonical_text
from quotelake.functions.timeutil import next_run_instant, ts_lit, utc_year_month

UTC = dt.timezone.utc


def test_price_text(spark):
    cases = {" 1.5 ": 1.5, "1e3": 1000.0, "-2.25": -2.25, "0.0": 0.0, ".5": 0.5, "7.": 7.0,
             "null": None, "N/A": None, "": None, "4,120.50": None, "1.5d": None,
             "1_000": None, "abc": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in df.select("t", to_number("t").alias("n")).collect()}
    assert got == cases
    special = spark.createDataFrame([("NaN",), ("Infinity",), ("-inf",)], "t string")
    values = [r.n for r in special.select(to_number("t").alias("n")).collect()]
    assert values[0] != values[0] and values[1] == float("inf") and values[2] == float("-inf")


def test_json_body_parsing(spark):
    bodies = [
        '{"Index":"A","Date":"2024-1-5","Close":1.50,"Adj Close":"2","src":"x"}',
        '{"Index":" a ","Date":"2024-01-02T16:00:00","close":"9"}',
        '{"Index":"A","Date":"bad"}', '{"Index":"A","Date":"2024"}',
        "oops", '{"Index":"A",', '[{"Index":"A"}]', "", None,
        '{"Index":"B","Volume":12345678.5}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "value string")
    rows = df.select(is_json_object("value").alias("obj"), *quote_columns("value")).collect()
    assert rows[0].symbol == "A" and rows[0].trade_date == dt.date(2024, 1, 5)
    assert rows[0].close == "1.5" and rows[0].adj_close == "2"
    assert rows[1].symbol == " a " and rows[1].trade_date == dt.date(2024, 1, 2)
    assert rows[1].close is None
    assert rows[2].trade_date is None and rows[3].trade_date is None
    for r in rows[4:9]:
        assert not r.obj and r.symbol is None and r.close is None
    assert rows[9].volume == "12345678.5"


def test_encode_round_trip(spark):
    schema = ("symbol string, trade_date date, open string, high string, low string, "
              "close string, adj_close string, volume string")
    rows = [("ÅLMI30", dt.date(2024, 1, 2), "1", 'a"b\\c', "\tx\n", None, "", "10"),
            (None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    encoded = df.select(encode_quote().alias("value"))
    values = [r.value for r in encoded.collect()]
    assert values[1] == "{}"
    assert values[0].startswith('{"Index":"ÅLMI30","Date":"2024-01-02","Open":"1"')
    back = encoded.select(*quote_columns("value"))
    assert [tuple(r) for r in back.collect()] == rows


def test_csv_fields(spark):
    lines = ["A,2024-01-02,1,2,3,4,5,6", 'B,2024-1-2,"4,120.50",,x', "C,bad,1,2,3,4,5,6,7,8",
             "D,2024-02-30,null"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(field_count("line").alias("n"), *csv_quote_fields("line")).collect()
    assert [r.n for r in rows] == [8, 5, 10, 3]
    assert rows[0].trade_date == dt.date(2024, 1, 2) and rows[0].volume == "6"
    assert rows[1].trade_date is None and rows[1].open == "4,120.50" and rows[1].high is None
    assert rows[1].volume is None
    assert rows[2].volume == "6" and rows[3].trade_date is None and rows[3].open == "null"


def test_canonical_symbols(spark):
    decomposed = "ÅLMI30"
    assert canonical_text(f" {decomposed} ") == "ÅLMI30" == canonical_text("ålmi30")
    df = spark.createDataFrame([(decomposed,), ("ktx500 ",), (None,)], "s string")
    got = [r.c for r in df.select(canonical_symbol(F.col("s")).alias("c")).collect()]
    assert got == ["ÅLMI30", "KTX500", None]


def test_run_instants_and_months(spark):
    stamps = [dt.datetime(2024, 1, 2, 7, 37, 44, tzinfo=UTC),
              dt.datetime(2024, 1, 2, 7, 37, 44, 1, tzinfo=UTC),
              dt.datetime(2024, 1, 31, 23, 59, tzinfo=UTC)]
    df = spark.createDataFrame([(i,) for i in range(3)], "i int").select(
        "i", F.when(F.col("i") == 0, ts_lit(stamps[0])).when(F.col("i") == 1, ts_lit(stamps[1]))
        .otherwise(ts_lit(stamps[2])).alias("ts"))
    rows = df.select(next_run_instant("ts", dt.time(7, 37, 44)).alias("run"),
                     utc_year_month("ts").alias("ym")).collect()
    assert [r.run.replace(tzinfo=None) for r in rows] == [
        dt.datetime(2024, 1, 2, 7, 37, 44), dt.datetime(2024, 1, 3, 7, 37, 44),
        dt.datetime(2024, 2, 1, 7, 37, 44)]
    assert [r.ym for r in rows] == ["2024-01", "2024-01", "2024-01"]


def test_only_one_whole_json_object_is_a_quote(spark):
    # Made-up bodies: the first is a quote, the others only contain one.
    bodies = ['{"Index":"A","Close":1.5}', '{"Index":"A"} junk', '{"Index":"A"}{"Index":"B"}',
              '{"Index":"A"},{"Index":"B"}', "{'Index':'A'}", '{"Index":"A","Close":NaN}',
              '[{"Index":"A"}]', '{"Index":"A"', "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, value string")
    got = rows.select("n", *quote_columns("value")).orderBy("n").collect()
    assert [r.symbol for r in got] == ["A"] + [None] * 9


def test_quotes_inside_quoted_csv_fields(spark):
    line = spark.createDataFrame([('"a""b",2024-01-02,"1\\",2',)], "line string")
    row = line.select(*csv_quote_fields("line")).first()
    assert (row.symbol, row.open, row.high) == ('a"b', "1\\", "2")
