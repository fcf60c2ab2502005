"""Audits, repairs and views over a stored type-2 history.

Several of these order a symbol's versions: exact repeat rows are dropped, then
the rows of each non-NULL symbol are ordered by valid_from, ties by trade_date,
close and adj_close ascending with NULLs first.  A symbol gains one version per
daily run, so these per-symbol windows stay small however large the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import difference, to_number
from quotelake.schemas import HISTORY_COLUMNS

KEY = "symbol"


def version_order() -> Window:
    return Window.partitionBy(KEY).orderBy(
        F.col("valid_from").asc_nulls_first(), F.col("trade_date").asc_nulls_first(),
        F.col("close").asc_nulls_first(), F.col("adj_close").asc_nulls_first())


def distinct_versions(history: DataFrame) -> DataFrame:
    """Exact repeats dropped, NULL symbols left out."""
    return history.select(*HISTORY_COLUMNS).distinct().where(F.col(KEY).isNotNull())


def _same_values(prefix: str = "__prev_") -> Column:
    return (F.col("trade_date").eqNullSafe(F.col(prefix + "trade_date"))
            & F.col("close").eqNullSafe(F.col(prefix + "close"))
            & F.col("adj_close").eqNullSafe(F.col(prefix + "adj_close")))


def with_previous(history: DataFrame) -> DataFrame:
    """Distinct versions with the previous version's date and prices (``__prev_*``)."""
    w = version_order()
    return distinct_versions(history).select(
        *HISTORY_COLUMNS,
        F.lag(F.lit(True)).over(w).isNotNull().alias("__has_prev"),
        *[F.lag(c).over(w).alias("__prev_" + c) for c in ("trade_date", "close", "adj_close")])


def as_of(history: DataFrame, at: Column) -> DataFrame:
    """Rows whose validity covers ``at``: valid_from <= at < valid_to (or open)."""
    covers = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return (history.where(F.col(KEY).isNotNull() & covers)
            .select(KEY, "trade_date", "close", "adj_close", "valid_from"))


def integrity_faults(history: DataFrame) -> DataFrame:
    """One row per (symbol, fault) found, with the symbol's row count.

    Faults: no_open, many_open, flag_mismatch, duplicate_rows, bad_interval,
    gap_or_overlap (among distinct rows by valid_from, a shared valid_from or a
    valid_to that is not the next row's valid_from).
    """
    rows = history.where(F.col(KEY).isNotNull()).select(*HISTORY_COLUMNS)
    copies = rows.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    w = Window.partitionBy(KEY).orderBy("valid_from")
    chained = copies.select(
        "*",
        F.lead("valid_from").over(w).alias("__next_from"),
        F.lag("valid_from").over(w).alias("__prev_from"))
    per_symbol = chained.groupBy(KEY).agg(
        F.sum("__copies").alias("rows"),
        F.sum(F.when(F.col("valid_to").isNull(), F.col("__copies")).otherwise(0)).alias("__open"),
        F.max((F.col("is_current") != F.col("valid_to").isNull()).cast("int")).alias("__flag"),
        F.max((F.col("__copies") > 1).cast("int")).alias("__dup"),
        F.max((F.col("valid_to") <= F.col("valid_from")).cast("int")).alias("__bad"),
        F.max((F.col("valid_from").eqNullSafe(F.col("__next_from"))
               | F.col("valid_from").eqNullSafe(F.col("__prev_from"))
               | (F.col("__next_from").isNotNull()
                  & ~F.col("valid_to").eqNullSafe(F.col("__next_from")))).cast("int"))
        .alias("__gap"))
    faults = F.array_compact(F.array(
        F.when(F.col("__open") == 0, F.lit("no_open")),
        F.when(F.col("__open") > 1, F.lit("many_open")),
        F.when(F.col("__flag") == 1, F.lit("flag_mismatch")),
        F.when(F.col("__dup") == 1, F.lit("duplicate_rows")),
        F.when(F.col("__bad") == 1, F.lit("bad_interval")),
        F.when(F.col("__gap") == 1, F.lit("gap_or_overlap"))))
    return per_symbol.select(KEY, F.explode(faults).alias("fault"), "rows")


def repair(history: DataFrame) -> DataFrame:
    """Drop exact repeats and re-chain each symbol so that exactly the newest stays open."""
    w = version_order()
    fixed = distinct_versions(history).select(
        KEY, "trade_date", "close", "adj_close", "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"))
    fixed = fixed.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)
    keyless = history.where(F.col(KEY).isNull()).select(*HISTORY_COLUMNS).distinct()
    return fixed.unionByName(keyless)


def compact_unchanged(history: DataFrame) -> DataFrame:
    """Merge each run of consecutive versions holding the same date and prices into one."""
    w = version_order()
    marked = with_previous(history).select(
        "*", F.row_number().over(w).alias("__pos"),
        (~(F.col("__has_prev") & _same_values())).cast("int").alias("__starts"))
    grouped = marked.withColumn(
        "__run", F.sum("__starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy(KEY, "__run").agg(
        F.min_by("trade_date", "__pos").alias("trade_date"),
        F.min_by("close", "__pos").alias("close"),
        F.min_by("adj_close", "__pos").alias("adj_close"),
        F.max_by("is_current", "__pos").alias("is_current"),
        F.min_by("valid_from", "__pos").alias("valid_from"),
        F.max_by("valid_to", "__pos").alias("valid_to"))
    keyless = history.where(F.col(KEY).isNull()).select(*HISTORY_COLUMNS).distinct()
    return merged.select(*HISTORY_COLUMNS).unionByName(keyless)


def version_sequence(history: DataFrame) -> DataFrame:
    """Each version's number in time order (equal valid_from share one) and the total."""
    by_time = Window.partitionBy(KEY).orderBy("valid_from")
    return distinct_versions(history).select(
        KEY, "valid_from", "trade_date", "close",
        F.rank().over(by_time).cast("int").alias("version_no"),
        F.count(F.lit(1)).over(Window.partitionBy(KEY)).alias("versions"))


def close_changes(history: DataFrame) -> DataFrame:
    """How each version moved the close against the version before it."""
    prev = with_previous(history)
    change = difference("close", "__prev_close")
    prev_number = to_number("__prev_close")
    return prev.select(
        KEY, "valid_from", "close", F.col("__prev_close").alias("previous_close"),
        change.alias("change"),
        F.when(prev_number != 0, F.lit(100.0) * change / prev_number).alias("pct_change"))


def late_versions(history: DataFrame) -> DataFrame:
    """Versions whose trade date is older than the version they replaced."""
    prev = with_previous(history)
    return (prev.where(F.col("__prev_trade_date") > F.col("trade_date"))
            .select(KEY, "valid_from", "trade_date",
                    F.col("__prev_trade_date").alias("previous_trade_date"),
                    F.datediff("__prev_trade_date", "trade_date").alias("days_back")))


def unchanged_versions(history: DataFrame) -> DataFrame:
    """Per symbol: versions, and those repeating the previous version's date and prices."""
    prev = with_previous(history)
    return (prev.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("__has_prev") & _same_values(), F.lit(1))).alias("unchanged_versions"))
        .where(F.col("unchanged_versions") > 0))


def silent_symbols(history: DataFrame, cutoff: Column) -> DataFrame:
    """Symbols whose open rows (valid_to NULL) all started before ``cutoff``."""
    open_rows = history.where(F.col(KEY).isNotNull() & F.col("valid_to").isNull())
    return (open_rows.groupBy(KEY).agg(
        F.max("valid_from").alias("last_valid_from"),
        F.max_by("close", "valid_from").alias("close"),
        F.count(F.lit(1)).alias("open_versions"))
        .where(F.col("last_valid_from") < cutoff))
