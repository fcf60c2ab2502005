"""Monitoring reports over quotes, runs and gold rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.prices import to_number
from quotelake.functions.timeutil import utc_date
from quotelake.operators.common import pick_latest


def run_volume(parsed: DataFrame) -> DataFrame:
    """Per run: messages, unreadable ones, NULL symbols, symbols, versions and date range.

    ``parsed`` has run_at, an ``unreadable`` flag and the quote columns.
    """
    stats = parsed.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("unreadable"), F.lit(1))).alias("unreadable"),
        F.count(F.when(F.col("symbol").isNull(), F.lit(1))).alias("null_symbol"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("trade_date").alias("oldest_trade_date"),
        F.max("trade_date").alias("newest_trade_date"))
    versions = F.col("symbols") + F.when(F.col("null_symbol") > 0, 1).otherwise(0)
    return stats.select("run_at", "messages", "unreadable", "null_symbol", "symbols",
                        versions.alias("versions"), "oldest_trade_date", "newest_trade_date")


def first_seen_per_run(parsed: DataFrame) -> DataFrame:
    """Each exact symbol in the first run that carried it."""
    return (parsed.groupBy("symbol")
            .agg(F.min("run_at").alias("run_at"), F.count("symbol").alias("__named"))
            .where(F.col("__named") > 0).select("run_at", "symbol"))


def diff_summary(gold: DataFrame) -> DataFrame:
    """Per symbol: rows, priced rows, mean, min, max and sample stddev of close_diff."""
    return gold.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count("close_diff").alias("priced"),
        F.avg("close_diff").alias("mean_diff"),
        F.min("close_diff").alias("min_diff"),
        F.max("close_diff").alias("max_diff"),
        F.stddev_samp("close_diff").alias("stddev_diff"))


def diff_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact count and approximate p50, p90, p99 of close_diff.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregate combines map-side; rank error is at most n / accuracy.
    """
    priced = gold.where(F.col("close_diff").isNotNull())
    q = F.percentile_approx("close_diff", [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "symbol", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"))


def distinct_symbols_per_month(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact message count and a HyperLogLog++ estimate of distinct symbols."""
    return parsed.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("symbol", rsd).alias("approx_symbols"))


def ohlc_issues(quotes: DataFrame) -> DataFrame:
    """Quotes whose bar fails a check: first of missing_price, low_above_high, outside_range."""
    o, h, l, c = (to_number(x) for x in ("open", "high", "low", "close"))
    issue = (F.when(o.isNull() | h.isNull() | l.isNull() | c.isNull(), F.lit("missing_price"))
             .when(l > h, F.lit("low_above_high"))
             .when((o < l) | (o > h) | (c < l) | (c > h), F.lit("outside_range")))
    return (quotes.select("ingest_seq", "symbol", "trade_date", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def late_arrivals(quotes: DataFrame, days: int = 5) -> DataFrame:
    """Quotes whose trade date lies more than ``days`` before their UTC arrival date."""
    late = F.datediff(utc_date("ingested_at"), F.col("trade_date"))
    return (quotes.where(F.col("trade_date").isNotNull())
            .select("ingest_seq", "symbol", "trade_date", "ingested_at", late.alias("days_late"))
            .where(F.col("days_late") > days))


def conflicting_closes(quotes: DataFrame) -> DataFrame:
    """Symbol-days quoted with two or more distinct closes, and the last close to arrive."""
    keyed = quotes.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    return (keyed.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.countDistinct("close").alias("distinct_closes"),
        F.max_by("close", F.struct("ingested_at", "ingest_seq")).alias("last_close"))
        .where(F.col("distinct_closes") > 1))


def reconcile_symbols(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Symbols in history or quotes, with open-version and quote counts (zero if absent)."""
    open_versions = (history.where(F.col("symbol").isNotNull()).groupBy("symbol")
                     .agg(F.count(F.when(F.col("valid_to").isNull(), F.lit(1)))
                          .alias("open_versions")))
    counts = (quotes.where(F.col("symbol").isNotNull()).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("quotes")))
    return open_versions.join(counts, "symbol", "full_outer").select(
        "symbol", F.coalesce("open_versions", F.lit(0)).alias("open_versions"),
        F.coalesce("quotes", F.lit(0)).alias("quotes"))


def stale_enrichment(enriched: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per symbol: enriched rows, and those whose frozen latest close differs from now.

    Rows are counted per (symbol, latest_close) before the join, so the join
    sees one row per distinct frozen close rather than one per enriched row.
    """
    frozen = enriched.groupBy("symbol", "latest_close").agg(F.count(F.lit(1)).alias("__rows"))
    now = snapshot.where(F.col("symbol").isNotNull()).select(
        "symbol", F.col("close").alias("current_close"))
    joined = frozen.join(now, "symbol", "left")
    differs = ~F.col("latest_close").eqNullSafe(F.col("current_close"))
    return joined.groupBy("symbol").agg(
        F.sum("__rows").alias("rows"),
        F.sum(F.when(differs, F.col("__rows")).otherwise(0)).alias("stale"),
        F.first("current_close", ignorenulls=True).alias("current_close"))


def restatement_shift(enriched: DataFrame, versions: DataFrame) -> DataFrame:
    """Per symbol, how far close differences move if the latest close of the whole feed is used
    instead of that of each quote's own run.

    ``versions`` are the closes that the runs recorded, of which the latest of all is one.
    """
    latest = pick_latest(versions.where("symbol IS NOT NULL").select("symbol", "trade_date", "batch_id", "close"),
                         ["symbol"], ["trade_date", "batch_id"])
    restated = latest.select("symbol", to_number("close").alias("restated"))

    def finite(x):
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    pairs = enriched.join(restated, "symbol").withColumns({
        "price": to_number("close"), "frozen": to_number("latest_close")})
    pairs = pairs.withColumns({"before": finite(F.col("frozen") - F.col("price")),
                               "after": finite(F.col("restated") - F.col("price"))})
    shift = F.when(F.col("before") & F.col("after"), F.abs(F.col("restated") - F.col("frozen")))
    return pairs.select("symbol", "before", "after", shift.alias("shift")).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("shift").alias("compared"),
        F.count_if(F.col("before") != F.col("after")).alias("one_sided"),
        F.count_if(F.col("shift") > 0).alias("changed"), F.avg("shift").alias("mean_abs_shift"),
        F.max("shift").alias("max_abs_shift"))
