"""Report operators on rows made up for the tests, against exact answers."""

from __future__ import annotations

import datetime as dt
import math
import random

from quotelake.operators import performance
from quotelake.operators import reports as R


def test_quantiles_stay_within_the_rank_bound(spark):
    rng = random.Random(7)
    rows = [("HOT", float(rng.randint(-500, 500))) for _ in range(20000)]  # a skewed symbol
    rows += [("ONE", 3.0), ("TIES", 1.0), ("TIES", 1.0), ("TIES", 2.0), ("NONE", None)]
    gold = spark.createDataFrame(rows, "symbol string, close_diff double")
    got = {r.symbol: r for r in R.diff_quantiles(gold).collect()}
    assert "NONE" not in got
    values: dict = {}
    for symbol, x in rows:
        if x is not None:
            values.setdefault(symbol, []).append(x)
    for symbol, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[symbol].n == n
        for q, estimate in ((0.5, got[symbol].p50), (0.9, got[symbol].p90),
                            (0.99, got[symbol].p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == estimate]
            assert any(abs(r - exact) <= 0.01 * n for r in ranks), (symbol, q)


def test_summary_statistics(spark):
    gold = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("A", None), ("B", 2.0), ("C", None)],
                                 "symbol string, close_diff double")
    got = {r.symbol: r for r in R.diff_summary(gold).collect()}
    assert (got["A"].quotes, got["A"].priced, got["A"].mean_diff) == (3, 2, 2.0)
    assert math.isclose(got["A"].stddev_diff, math.sqrt(2.0))
    assert got["B"].stddev_diff is None and got["C"].mean_diff is None and got["C"].priced == 0


def test_beta_follows_returns_within_a_week(spark):
    # Made-up closes: B moves twice as far as A, so against their mean the betas are 2/3 and 4/3.
    day = dt.date(2024, 1, 1)
    rows, a, b = [], 100.0, 100.0
    for i in range(25):
        rows += [("A", day, a), ("B", day, b), ("FLAT", day + dt.timedelta(3000), 5.0)]
        day += dt.timedelta(8 if i == 10 else 1)  # no return over eight days
        a, b = a * (1 + 0.01 * (-1) ** i), b * (1 + 0.02 * (-1) ** i)
    closes = spark.createDataFrame(rows, "symbol string, trade_date date, price double")
    got = {r.symbol: r for r in performance.market_beta(closes).collect()}
    assert {s: r.days for s, r in got.items()} == {"A": 23, "B": 23, "FLAT": 23}
    assert math.isclose(got["A"].beta, 2 / 3) and math.isclose(got["B"].beta, 4 / 3)
    assert math.isclose(got["A"].correlation, 1)
    assert got["FLAT"].beta is None and got["FLAT"].correlation is None


def test_sources_are_compared_by_their_last_close(spark):
    day = dt.date(2024, 1, 2)

    def quotes(*rows):
        return spark.createDataFrame(rows, "symbol string, trade_date date, close string, n int"), ["n"]

    got = {r.symbol: r for r in performance.compare_sources({
        "one": quotes(("A", day, "100", 1), ("A", day, "110", 2), ("B", day, "7", 1), (None, day, "1", 1)),
        "two": quotes(("A", day, "100.0", 1), ("B", day, None, 1), ("C", None, "1", 1))}).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].one_close, got["A"].two_close, got["A"].spread_pct) == ("110", "100.0", 10.0)
    assert got["B"].in_two and got["B"].two_close is None and got["B"].spread_pct is None
