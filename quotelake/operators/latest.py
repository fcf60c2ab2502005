"""Per-key winners and recency ranks over quote rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.common import null_safe_join, pick_latest

ARRIVAL_ORDER = ("ingested_at", "ingest_seq")


def dedupe_key_date(quotes: DataFrame, keys: Sequence[str] = ("symbol", "trade_date"),
                    arrival: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Keep one row per (symbol, trade_date), the last to arrive."""
    return pick_latest(quotes, keys, arrival)


def latest_per_key(quotes: DataFrame, keys: Sequence[str] = ("symbol",),
                   order: Sequence[str] = ("trade_date",) + ARRIVAL_ORDER) -> DataFrame:
    """Exactly one newest row per key: latest date (NULL dates last), then latest arrival."""
    return pick_latest(quotes, keys, order)


def rank_by_recency(quotes: DataFrame, keys: Sequence[str] = ("symbol",),
                    order: str = "trade_date", name: str = "recency_rank") -> DataFrame:
    """Add ``rank()`` of each row within its key by ``order`` descending, NULLs last.

    The rank is 1 plus the number of the key's rows with a strictly later
    value.  Rows are first counted per (key, value); the window then runs over
    those distinct pairs, which are few per key, and the rank joins back.  A
    key holding most of the rows therefore never sorts in a single task.
    """
    pairs = quotes.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("__rows"))
    before = (Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = pairs.select(*keys, order,
                         (F.coalesce(F.sum("__rows").over(before), F.lit(0)) + 1)
                         .cast("int").alias(name))
    return null_safe_join(quotes, ranks, list(keys) + [order])
