"""Jobs over ``parsed_quotes``, a feed of quotes that arrive already parsed.

Rows arrive with ``ingested_at`` and a unique ``ingest_seq`` that breaks ties
among equal arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json_codec import encode_quote
from quotelake.functions.prices import to_number
from quotelake.functions.timeutil import next_run_instant, ts_lit
from quotelake.operators import enrich as E
from quotelake.operators import latest as L
from quotelake.operators import reports as R
from quotelake.operators import scd2
from quotelake.plans.tables import LAST_RUN, MERGE_AT, RUN_TIME, read_table, sql_number, \
    sql_run_at

QUOTE_COLS = "ingest_seq, ingested_at, symbol, trade_date, open, high, low, close, adj_close, volume"


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parsed_quotes")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "close_history")


def dedupe_key_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quote per (symbol, trade_date): the last to arrive."""
    return L.dedupe_key_date(_quotes(spark, tables_dir))


DEDUPE_KEY_DATE_SQL = f"""
SELECT {QUOTE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY ingested_at DESC, ingest_seq DESC) AS pos
  FROM parsed_quotes) WHERE pos = 1
"""


def rank_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote's rank among its symbol's quotes by trade date, newest first."""
    return L.rank_by_recency(_quotes(spark, tables_dir)).select(
        "ingest_seq", "symbol", "trade_date", "recency_rank")


RANK_BY_RECENCY_SQL = """
SELECT ingest_seq, symbol, trade_date,
       CAST(rank() OVER (PARTITION BY symbol ORDER BY trade_date DESC NULLS LAST) AS INTEGER)
         AS recency_rank
FROM parsed_quotes
"""


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest quote of each symbol: what history records from one batch."""
    return L.latest_per_key(_quotes(spark, tables_dir))


LATEST_PER_KEY_SQL = f"""
SELECT {QUOTE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC NULLS LAST,
                               ingested_at DESC, ingest_seq DESC) AS pos
  FROM parsed_quotes) WHERE pos = 1
"""

_UPDATES_CTE = f"WITH updates AS ({LATEST_PER_KEY_SQL})"
_MERGE_AT_SQL = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"


def scd2_superseding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates of the batch that replace flagged versions, with how many each meets."""
    updates = L.latest_per_key(_quotes(spark, tables_dir))
    return scd2.superseding(updates, _history(spark, tables_dir))


SCD2_SUPERSEDING_SQL = _UPDATES_CTE + """
SELECT u.symbol, u.trade_date, u.close, u.adj_close, o.open_versions
FROM updates u JOIN (SELECT symbol, count(*) AS open_versions FROM close_history
                     WHERE is_current AND symbol IS NOT NULL GROUP BY symbol) o
  ON u.symbol = o.symbol
"""


def scd2_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change set of one batch merged at the merge clock."""
    updates = L.latest_per_key(_quotes(spark, tables_dir))
    return scd2.changes(updates, _history(spark, tables_dir), ts_lit(MERGE_AT))


SCD2_CHANGES_SQL = _UPDATES_CTE + f"""
SELECT 'insert' AS action, symbol, trade_date, close, adj_close, {_MERGE_AT_SQL} AS effective_at
FROM updates
UNION ALL
SELECT 'close', h.symbol, h.trade_date, h.close, h.adj_close, {_MERGE_AT_SQL}
FROM close_history h
WHERE h.is_current AND h.symbol IN (SELECT symbol FROM updates WHERE symbol IS NOT NULL)
"""


def scd2_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after merging one batch at the merge clock."""
    updates = L.latest_per_key(_quotes(spark, tables_dir))
    return scd2.apply(_history(spark, tables_dir), updates, ts_lit(MERGE_AT))


SCD2_APPLY_SQL = _UPDATES_CTE + f"""
SELECT h.symbol, h.trade_date, h.close, h.adj_close,
       CASE WHEN h.is_current AND u.symbol IS NOT NULL THEN false ELSE h.is_current END
         AS is_current,
       h.valid_from,
       CASE WHEN h.is_current AND u.symbol IS NOT NULL THEN {_MERGE_AT_SQL} ELSE h.valid_to END
         AS valid_to
FROM close_history h LEFT JOIN (SELECT symbol FROM updates WHERE symbol IS NOT NULL) u
  ON h.symbol = u.symbol
UNION ALL
SELECT symbol, trade_date, close, adj_close, true, {_MERGE_AT_SQL}, CAST(NULL AS TIMESTAMPTZ)
FROM updates
"""


def stream_static_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote with its symbol's current close from the history's snapshot."""
    snapshot = scd2.current_snapshot(_history(spark, tables_dir))
    return E.enrich(_quotes(spark, tables_dir), snapshot,
                    ["ingest_seq", "symbol", "trade_date", "close", "adj_close"])


STREAM_STATIC_ENRICH_SQL = """
SELECT q.ingest_seq, q.symbol, q.trade_date, q.close, q.adj_close,
       h.close AS latest_close, h.adj_close AS latest_adj_close
FROM parsed_quotes q JOIN close_history h ON q.symbol = h.symbol AND h.is_current
"""


def restated_close_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote against its symbol's latest close over the whole feed."""
    return E.against_latest(_quotes(spark, tables_dir), ["ingested_at", "ingest_seq"],
                            carry=["ingest_seq", "symbol", "trade_date", "close"]).drop(
        "latest_adj_close")


RESTATED_CLOSE_DIFF_SQL = _UPDATES_CTE + f"""
SELECT q.ingest_seq, q.symbol, q.trade_date, q.close, u.close AS latest_close,
       {sql_number('u.close')} - {sql_number('q.close')} AS close_diff
FROM parsed_quotes q JOIN updates u ON q.symbol = u.symbol
"""


def price_text_to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices and volume of each quote as numbers, NULL where not a number."""
    q = _quotes(spark, tables_dir)
    return q.select("ingest_seq", *[to_number(c).alias(f"{c}_value") for c in
                                    ("open", "high", "low", "close", "adj_close", "volume")])


PRICE_TEXT_TO_NUMBER_SQL = "SELECT ingest_seq, " + ", ".join(
    f"{sql_number(c)} AS {c}_value"
    for c in ("open", "high", "low", "close", "adj_close", "volume")) + " FROM parsed_quotes"


def _with_runs(quotes: DataFrame) -> DataFrame:
    run_at = next_run_instant("ingested_at", RUN_TIME)
    return quotes.withColumn("run_at", run_at).where(F.col("run_at") <= ts_lit(LAST_RUN))


def scd2_fold_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after every daily run's batch is merged in turn."""
    quotes = _with_runs(_quotes(spark, tables_dir))
    return scd2.fold_runs(_history(spark, tables_dir), quotes, "run_at")


SCD2_FOLD_BATCHES_SQL = f"""
WITH runs AS (
  SELECT *, {sql_run_at('ingested_at')} AS run_at FROM parsed_quotes),
winners AS (
  SELECT * FROM (
    SELECT run_at, symbol, trade_date, close, adj_close,
           row_number() OVER (PARTITION BY run_at, symbol ORDER BY trade_date DESC NULLS LAST,
                              ingested_at DESC, ingest_seq DESC) AS pos
    FROM runs WHERE run_at <= TIMESTAMPTZ '2024-03-29 07:37:44+00') WHERE pos = 1),
versions AS (
  SELECT symbol, trade_date, close, adj_close, run_at AS valid_from,
         CASE WHEN symbol IS NOT NULL
              THEN lead(run_at) OVER (PARTITION BY symbol ORDER BY run_at) END AS valid_to
  FROM winners),
touched AS (SELECT symbol, min(run_at) AS closed_at FROM winners
            WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT h.symbol, h.trade_date, h.close, h.adj_close,
       CASE WHEN h.is_current AND t.closed_at IS NOT NULL THEN false ELSE h.is_current END
         AS is_current,
       h.valid_from,
       CASE WHEN h.is_current AND t.closed_at IS NOT NULL THEN t.closed_at ELSE h.valid_to END
         AS valid_to
FROM close_history h LEFT JOIN touched t ON h.symbol = t.symbol
UNION ALL
SELECT symbol, trade_date, close, adj_close, valid_to IS NULL, valid_from, valid_to FROM versions
"""


def point_in_time_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote with the close its symbol's history held when the quote arrived."""
    history = scd2_fold_batches(spark, tables_dir)
    return E.as_of_close(_quotes(spark, tables_dir), history)


POINT_IN_TIME_ENRICH_SQL = f"""
WITH history AS ({SCD2_FOLD_BATCHES_SQL}),
candidates AS (
  SELECT q.ingest_seq, q.symbol, q.close, h.close AS known_close,
         h.trade_date AS known_trade_date,
         row_number() OVER (PARTITION BY q.ingest_seq
                            ORDER BY h.valid_from DESC NULLS LAST, h.close DESC NULLS LAST)
           AS pos
  FROM parsed_quotes q LEFT JOIN history h
    ON q.symbol = h.symbol AND h.valid_from <= q.ingested_at
       AND (h.valid_to IS NULL OR h.valid_to > q.ingested_at)
  WHERE q.symbol IS NOT NULL)
SELECT ingest_seq, symbol, close, known_close, known_trade_date FROM candidates WHERE pos = 1
"""


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote as the topic's JSON message text."""
    return _quotes(spark, tables_dir).select("ingest_seq", encode_quote().alias("value"))


def conflicting_quotes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days quoted with different closes."""
    return R.conflicting_closes(_quotes(spark, tables_dir))


CONFLICTING_QUOTES_REPORT_SQL = """
SELECT symbol, trade_date, count(*) AS quotes, count(DISTINCT close) AS distinct_closes,
       arg_max_null(close, (ingested_at, ingest_seq)) AS last_close
FROM parsed_quotes WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
GROUP BY symbol, trade_date HAVING count(DISTINCT close) > 1
"""


def ohlc_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes whose price bar fails a consistency check."""
    return R.ohlc_issues(_quotes(spark, tables_dir))


OHLC_CONSISTENCY_CHECK_SQL = f"""
SELECT * FROM (
  SELECT ingest_seq, symbol, trade_date,
    CASE WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL THEN 'missing_price'
         WHEN l > h THEN 'low_above_high'
         WHEN o < l OR o > h OR c < l OR c > h THEN 'outside_range' END AS issue
  FROM (SELECT *, {sql_number('open')} AS o, {sql_number('high')} AS h,
               {sql_number('low')} AS l, {sql_number('close')} AS c FROM parsed_quotes))
WHERE issue IS NOT NULL
"""


def late_quote_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes arriving more than five days after their trading day."""
    return R.late_arrivals(_quotes(spark, tables_dir), days=5)


LATE_QUOTE_ARRIVALS_SQL = """
SELECT * FROM (
  SELECT ingest_seq, symbol, trade_date, ingested_at,
         CAST(CAST(timezone('UTC', ingested_at) AS DATE) - trade_date AS INTEGER) AS days_late
  FROM parsed_quotes WHERE trade_date IS NOT NULL) WHERE days_late > 5
"""


def symbol_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with open versions, quotes, or only one of the two."""
    return R.reconcile_symbols(_history(spark, tables_dir), _quotes(spark, tables_dir))


SYMBOL_RECONCILIATION_SQL = """
SELECT coalesce(h.symbol, q.symbol) AS symbol, coalesce(h.open_versions, 0) AS open_versions,
       coalesce(q.quotes, 0) AS quotes
FROM (SELECT symbol, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions
      FROM close_history WHERE symbol IS NOT NULL GROUP BY symbol) h
FULL OUTER JOIN (SELECT symbol, count(*) AS quotes FROM parsed_quotes
                 WHERE symbol IS NOT NULL GROUP BY symbol) q ON h.symbol = q.symbol
"""
