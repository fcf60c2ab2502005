"""Closes that change: corrections of a trading day, and jumps from the close known before."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import to_number
from quotelake.operators.common import pick_latest

DAY = ["symbol", "trade_date"]
EXACT = "decimal(28,10)"  # so wide that a percentage of it is still exact


def changed_closes(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``latest`` (one per symbol and trading day) whose close or adjusted close is new or
    differs as text from the day's newest stored revision.  NULL equals NULL."""
    newest = pick_latest(stored.select(*DAY, "batch_id", "close", "adj_close"), DAY, ["batch_id"]).select(
        *DAY, F.lit(True).alias("known"), F.col("close").alias("old_close"), F.col("adj_close").alias("old_adj"))
    same = F.col("close").eqNullSafe(F.col("old_close")) & F.col("adj_close").eqNullSafe(F.col("old_adj"))
    return latest.join(newest, DAY, "left").where(F.col("known").isNull() | ~same).select(
        *DAY, "close", "adj_close", "trade_year")


def numbered_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions of each symbol and trading day in order, each valid until the next."""
    day = Window.partitionBy(*DAY).orderBy("batch_id")
    return revisions.select(*DAY, F.row_number().over(day).cast("int").alias("revision"), "close",
                            "adj_close", "valid_from", F.lead("valid_from").over(day).alias("valid_to"))


def price_jumps(quotes: DataFrame, known: DataFrame, percent: float) -> DataFrame:
    """Quotes whose close differs from their symbol's known close by more than ``percent``.

    ``known``: symbol, trade_date, close.  A quote of an earlier trading day is no news, and one
    without a date, or with a close that is no finite number, cannot be compared.  Prices are compared
    as decimal numbers of 18 + 10 digits, so a change of exactly ``percent`` is no jump; larger
    prices are compared as floating-point numbers.
    """
    before = known.where("symbol IS NOT NULL").select(
        "symbol", F.col("trade_date").alias("known_date"), F.col("close").alias("known_close"))
    close, old = to_number("close"), to_number("known_close")
    finite = (F.abs(close) < float("inf")) & (old > 0) & (old < float("inf"))

    def exact(text: str) -> Column:
        return F.trim(text).try_cast(EXACT)

    limit = F.lit(Decimal(str(percent)))
    jumped = F.coalesce(F.abs(exact("close") - exact("known_close")) * F.lit(100) > limit * exact("known_close"),
                        F.abs(close - old) * 100 > float(percent) * old)
    return (quotes.join(before, "symbol").where((F.col("trade_date") >= F.col("known_date")) & finite & jumped)
            .select("partition", "offset", "symbol", "trade_date", "close", "known_close",
                    (100 * (close - old) / old).alias("change_pct")))
