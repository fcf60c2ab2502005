"""Type-2 history of a key's values: merge, change sets, chaining and folding.

A history row is (symbol, trade_date, close, adj_close, is_current, valid_from,
valid_to).  Validity is processing time: a version opens when a run writes it
and closes when a later run writes the next version of its key.  Dates and
prices are never compared, and NULL keys never match, so their versions stay
open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.common import pick_latest
from quotelake.schemas import HISTORY_COLUMNS

KEY = "symbol"
VALUES = ["trade_date", "close", "adj_close"]


def flagged_open(history: DataFrame) -> DataFrame:
    """Rows whose current flag is set (valid_to is not consulted)."""
    return history.where(F.col("is_current"))


def current_snapshot(history: DataFrame) -> DataFrame:
    """The snapshot table: symbol and prices of every flagged row, without its date."""
    return flagged_open(history).select(KEY, "close", "adj_close")


def _update_keys(updates: DataFrame) -> DataFrame:
    return updates.where(F.col(KEY).isNotNull()).select(KEY).distinct()


def superseding(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Updates whose key has flagged rows in history, with how many they meet."""
    open_counts = (flagged_open(history).where(F.col(KEY).isNotNull())
                   .groupBy(KEY).agg(F.count(F.lit(1)).alias("open_versions")))
    return (updates.where(F.col(KEY).isNotNull()).join(open_counts, KEY, "inner")
            .select(KEY, *VALUES, "open_versions"))


def changes(updates: DataFrame, history: DataFrame, at: Column) -> DataFrame:
    """A batch's change set: one insert per update, one close per flagged row it replaces."""
    inserts = updates.select(F.lit("insert").alias("action"), KEY, *VALUES,
                             at.alias("effective_at"))
    closes = (flagged_open(history).join(_update_keys(updates), KEY, "left_semi")
              .select(F.lit("close").alias("action"), KEY, *VALUES, at.alias("effective_at")))
    return inserts.unionByName(closes)


def apply(history: DataFrame, updates: DataFrame, at: Column) -> DataFrame:
    """Merge one batch of updates (one row per key) into a history, at clock ``at``.

    Every stored row is kept.  A flagged row whose non-NULL key has an update is
    closed at ``at``; then each update adds exactly one open version, whether
    its key had zero, one or several open versions.
    """
    hits = _update_keys(updates).withColumn("__hit", F.lit(True))
    marked = history.join(hits, KEY, "left")
    closing = F.col("is_current") & F.col("__hit").isNotNull()
    kept = marked.select(
        KEY, *VALUES,
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "valid_from",
        F.when(closing, at).otherwise(F.col("valid_to")).alias("valid_to"))
    inserts = updates.select(KEY, *VALUES, F.lit(True).alias("is_current"),
                             at.alias("valid_from"),
                             F.lit(None).cast("timestamp").alias("valid_to"))
    return kept.unionByName(inserts).select(*HISTORY_COLUMNS)


def chain(versions: DataFrame, key: str = KEY, start: str = "valid_from",
          order: str | None = None) -> DataFrame:
    """History rows from versions: each version of a non-NULL key ends where the next starts.

    Versions of a key follow each other in ``order`` (``start`` by default).
    The window is per key over its versions, one per run, so its size is
    bounded by the number of runs rather than by the data.
    """
    following = Window.partitionBy(key).orderBy(order or start)
    valid_to = F.when(F.col(key).isNotNull(), F.lead(start).over(following))
    return (versions.withColumn("valid_to", valid_to)
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*HISTORY_COLUMNS))


def fold_runs(history: DataFrame, quotes: DataFrame, run_col: str,
              order: tuple[str, ...] = ("trade_date", "ingested_at", "ingest_seq")) -> DataFrame:
    """``apply`` folded over runs, computed in one pass.

    ``quotes`` carries the instant of the run that takes each row in ``run_col``.
    Each run's updates are its per-key winners; they chain into versions, and a
    stored flagged row is closed by the first run that updates its key.  This
    equals applying the runs one after another, without a loop or its lineage.
    """
    winners = pick_latest(quotes.select(run_col, KEY, *VALUES, *[c for c in order
                                                                   if c not in VALUES]),
                          (run_col, KEY), order)
    versions = chain(winners.select(KEY, *VALUES, F.col(run_col).alias("valid_from")))
    first_touch = (winners.where(F.col(KEY).isNotNull()).groupBy(KEY)
                   .agg(F.min(run_col).alias("__closed_at")))
    marked = history.join(first_touch, KEY, "left")
    closing = F.col("is_current") & F.col("__closed_at").isNotNull()
    kept = marked.select(
        KEY, *VALUES,
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "valid_from",
        F.when(closing, F.col("__closed_at")).otherwise(F.col("valid_to")).alias("valid_to"))
    return kept.select(*HISTORY_COLUMNS).unionByName(versions)
