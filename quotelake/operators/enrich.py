"""Attaching a symbol's latest close to quotes, and the distance between the two."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import difference
from quotelake.functions.timeutil import utc_date
from quotelake.operators.common import pick_latest

KEY = "symbol"


def enrich(quotes: DataFrame, snapshot: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Inner equi-join of quotes with a snapshot on the exact symbol.

    Adds the snapshot's close and adj_close as latest_close and
    latest_adj_close; quotes with a NULL or unmatched symbol are dropped, and a
    symbol with several snapshot rows gives one row per snapshot row.  The
    snapshot has a row per symbol, so adaptive execution broadcasts it once its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    latest = snapshot.where(F.col(KEY).isNotNull()).select(
        KEY, F.col("close").alias("latest_close"),
        F.col("adj_close").alias("latest_adj_close"))
    return quotes.join(latest, KEY, "inner").select(*carry, "latest_close", "latest_adj_close")


def with_close_diff(df: DataFrame) -> DataFrame:
    """Add close_diff = latest_close - close, as numbers, unrounded."""
    return df.withColumn("close_diff", difference("latest_close", "close"))


def against_latest(quotes: DataFrame, order: Sequence[str],
                   carry: Sequence[str] = ("symbol", "trade_date", "close", "adj_close"),
                   ) -> DataFrame:
    """Every quote with a non-NULL symbol against that symbol's latest row in ``quotes``.

    The latest row has the latest trade_date (NULL last), ties broken by
    ``order``.  Output: ``carry``, latest_close, latest_adj_close, close_diff.
    """
    keyed = quotes.where(F.col(KEY).isNotNull())
    latest = pick_latest(keyed.select(KEY, "trade_date", *order, "close", "adj_close"),
                         [KEY], ["trade_date", *order])
    return with_close_diff(enrich(keyed, latest, carry))


def as_of_close(quotes: DataFrame, history: DataFrame, at: str = "ingested_at") -> DataFrame:
    """As-of join: the history row of each quote's symbol whose validity covers ``at``.

    Where several rows cover it the latest valid_from wins, then the highest
    close text; where none does the known columns are NULL.  Candidate rows are
    found by an equi-join on (symbol, UTC day): each history row is listed once
    per day its validity touches and its symbol has quotes, so a quote only
    meets the few versions alive on its day, never all versions of its symbol.
    """
    keyed = quotes.where(F.col(KEY).isNotNull()).select(
        "ingest_seq", KEY, "close", at, utc_date(at).alias("__day"))
    quoted = keyed.groupBy(KEY).agg(F.collect_set("__day").alias("__quoted"))
    alive = history.where(F.col(KEY).isNotNull()
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    days = alive.join(quoted, KEY).select(
        KEY, "valid_from", "valid_to",
        F.col("close").alias("__known_close"), F.col("trade_date").alias("__known_date"),
        F.explode(F.filter("__quoted", lambda day: (day >= utc_date("valid_from")) & F.coalesce(
            day <= utc_date("valid_to"), F.lit(True)))).alias("__day"))
    covers = (F.col("valid_from") <= F.col(at)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    best = F.max(F.when(covers, F.struct("valid_from", "__known_close", "__known_date")))
    return (keyed.join(days, [KEY, "__day"], "left")
            .groupBy("ingest_seq", KEY, "close").agg(best.alias("__best"))
            .select("ingest_seq", KEY, "close",
                    F.col("__best.__known_close").alias("known_close"),
                    F.col("__best.__known_date").alias("known_trade_date")))


def largest_gaps(gold: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows farthest from their latest close, ranked 1..k.

    Order: |close_diff| descending, symbol ascending, trade_date descending with
    NULLs last, close ascending.  ``orderBy`` + ``limit`` plans as a top-k that
    keeps k rows per partition, so only k rows per task reach the final merge.
    """
    ordering = [F.abs("close_diff").desc(), F.col(KEY).asc(),
                F.col("trade_date").desc_nulls_last(), F.col("close").asc()]
    top = gold.where(F.col("close_diff").isNotNull()).orderBy(*ordering).limit(k)
    rank = F.row_number().over(Window.orderBy(*ordering)).cast("int")
    return top.select(rank.alias("rank"), KEY, "trade_date", "close", "latest_close",
                      "close_diff")
