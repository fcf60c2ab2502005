"""Price series per symbol: bars, performance, trend, market beta, and comparison of sources.

Quotes are first reduced to one close per symbol and day.  For performance, even that series is not
sorted in one task.  It is cut into calendar years, each year gives a summary of fixed size, and only the
summaries of a symbol are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import to_number
from quotelake.operators.common import pick_latest

DAY = ["symbol", "trade_date"]
PRICES = ["open", "high", "low", "close"]


def finite(price: F.Column) -> F.Column:
    """The price, or NULL if it is infinite or not a number."""
    return F.when(F.abs(price) < float("inf"), price)


def daily_closes(quotes: DataFrame) -> DataFrame:
    """(symbol, trade_date, price): per trading day the last close above zero to arrive."""
    priced = quotes.select(*DAY, "ingested_at", "ingest_seq", finite(to_number("close")).alias("price"))
    return pick_latest(priced.where("symbol IS NOT NULL AND trade_date IS NOT NULL AND price > 0"), DAY,
                       ["ingested_at", "ingest_seq"]).select(*DAY, "price")


def performance(closes: DataFrame) -> DataFrame:
    """One row per symbol: its days, first and last date, total return, volatility of the returns from
    one day with a close to the next, and deepest fall from any close to a later one, in percent.

    ``closes``: symbol, trade_date, price, one row per day.
    """
    year = Window.partitionBy("symbol", "year").orderBy("trade_date")
    days = closes.withColumn("year", F.year("trade_date")).select(
        "*", F.lag("price").over(year).alias("before"), F.max("price").over(year).alias("peak"))
    years = days.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("days"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"), F.min_by("price", "trade_date").alias("first"),
        F.max_by("price", "trade_date").alias("last"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max(100 * (1 - F.col("price") / F.col("peak"))).alias("fall"))
    order = Window.partitionBy("symbol").orderBy("year")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    years = years.select("*", F.lag("last").over(order).alias("before"), F.max("high").over(earlier).alias("peak"))

    def returns(rows: DataFrame, price: str) -> DataFrame:
        return rows.where("before IS NOT NULL").select(
            "symbol", (100 * (F.col(price) / F.col("before") - 1)).alias("change"))

    volatility = returns(days, "price").union(returns(years, "first")).groupBy("symbol").agg(
        F.stddev_samp("change").alias("volatility_pct"))
    total = years.groupBy("symbol").agg(
        F.sum("days").alias("days"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (100 * (F.max_by("last", "year") / F.min_by("first", "year") - 1)).alias("total_return_pct"),
        F.greatest(F.max("fall"), F.max(100 * (1 - F.col("low") / F.col("peak"))), F.lit(0.0))
        .alias("max_drawdown_pct"))
    return total.join(volatility, "symbol", "left").select(
        "symbol", "days", "first_date", "last_date", "total_return_pct", "volatility_pct", "max_drawdown_pct")


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Price bars per symbol and calendar month from each day's last consistent quote.

    A quote is consistent if its four prices are finite and open and close lie between low and high.
    Days and months are grouped aggregates, so a busy symbol is reduced before each shuffle.
    """
    priced = quotes.select(*DAY, "ingested_at", "ingest_seq",
                           *(finite(to_number(c)).alias(c) for c in [*PRICES, "volume"]))
    usable = priced.where("symbol IS NOT NULL AND trade_date IS NOT NULL AND open BETWEEN low AND high "
                          "AND close BETWEEN low AND high")
    days = pick_latest(usable, DAY, ["ingested_at", "ingest_seq"])
    return days.groupBy("symbol", F.trunc("trade_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"))


def trend(closes: DataFrame) -> DataFrame:
    """Every daily close with its moving averages and the range of the past 52 weeks.

    ``closes``: symbol, trade_date, price, one row per day.  Averages over 20 and 50 closes stay NULL until
    there are as many.  A symbol has at most one row per calendar day here, so its windows stay small
    however often it was quoted.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    year = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date")).rangeBetween(-363, 0)

    # Prices are added up as decimal numbers, without the error of a floating-point sum, where all of them fit.
    exact = F.col("price").try_cast("decimal(38,18)")

    def average(days: int) -> F.Column:
        last = order.rowsBetween(1 - days, 0)
        fit = F.count_if(exact.cast("double") == F.col("price")).over(last) == days
        return F.when(F.count("price").over(last) == days, F.coalesce(
            F.when(fit, F.try_avg(exact).over(last).cast("double")), F.avg("price").over(last)))

    return closes.select(
        "symbol", "trade_date", F.col("price").alias("close"), average(20).alias("ma_20"),
        average(50).alias("ma_50"), F.max("price").over(year).alias("high_52w"),
        F.min("price").over(year).alias("low_52w"))


def market_beta(closes: DataFrame, max_gap_days: int = 7, min_returns: int = 20) -> DataFrame:
    """Beta and correlation of every symbol's daily returns with the mean return of all symbols.

    A return needs an earlier close at most ``max_gap_days`` before.  Symbols with fewer than
    ``min_returns`` are left out.  What a constant series leaves undefined is NULL.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    before = F.when(F.date_diff("trade_date", F.lag("trade_date").over(order)) <= max_gap_days,
                    F.lag("price").over(order))
    returns = closes.select("symbol", "trade_date", (100 * (F.col("price") / before - 1)).alias("change")) \
        .where("change IS NOT NULL")
    market = returns.groupBy("trade_date").agg(F.avg("change").alias("market"))
    moves = F.min("market") < F.max("market")
    # The built-in correlation fails on a constant series.
    deviations = F.stddev_pop("change") * F.stddev_pop("market")
    return (returns.join(market, "trade_date").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(moves, F.try_divide(F.covar_pop("change", "market"), F.var_pop("market"))).alias("beta"),
        F.when(moves & (F.min("change") < F.max("change")),
               F.try_divide(F.covar_pop("change", "market"), deviations)).alias("correlation")).where(F.col("days") >= min_returns))


def compare_sources(sources: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per symbol and trading day that any source has, with each source's last close.

    ``sources`` maps a name to quotes (symbol, trade_date, close) and the columns that order their
    arrival.  ``spread_pct`` is how far the highest usable close lies above the lowest, in percent.
    Every source is reduced to one row per day before the sources meet in one more aggregate.
    """
    last = None
    for name, (quotes, order) in sources.items():
        known = quotes.where("symbol IS NOT NULL AND trade_date IS NOT NULL").select(*DAY, "close", *order)
        one = pick_latest(known, DAY, order).select(*DAY, "close", F.lit(name).alias("source"))
        last = one if last is None else last.union(one)

    def of(name: str, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("source") == name, value))

    price = finite(to_number("close"))
    price = F.when(price > 0, price)
    high, low = F.max(price), F.min(price)
    return last.groupBy(*DAY).agg(
        *(of(n, F.col("close")).alias(f"{n}_close") for n in sources),
        *(F.coalesce(of(n, F.lit(True)), F.lit(False)).alias(f"in_{n}") for n in sources),
        F.when(F.count(price) > 1, 100 * (high - low) / low).alias("spread_pct"))
