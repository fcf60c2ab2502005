"""Jobs over ``quote_messages``, the rows of the quote topic.

Each message carries a JSON quote body in ``value``; (partition, offset)
identifies it, and ``timestamp`` is the producer's create time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json_codec import is_json_object
from quotelake.functions.timeutil import next_run_instant, utc_year_month
from quotelake.operators import enrich as E
from quotelake.operators import messages as M
from quotelake.operators import reports as R
from quotelake.functions.json_codec import LENIENT_DATE_PATTERN
from quotelake.schemas import QUOTE_COLUMNS
from quotelake.session import shared_dir, work_dir
from quotelake.plans.tables import RUN_TIME, read_table, sql_number, sql_run_at

# Tie-breaker among messages with equal trade dates: the latest delivery wins.
DELIVERY_ORDER = ["timestamp", "partition", "offset"]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_messages")


def one_batch_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed as one batch: each quote against its symbol's latest close.

    Parsing JSON is the costly step and both the latest-row aggregate and the
    join need the parsed rows, so the narrow parsed projection is checkpointed
    to the shared folder once and read by both.
    """
    shared_dir(spark)
    parsed = (M.parse_quotes(_messages(spark, tables_dir), *DELIVERY_ORDER)
              .select(*DELIVERY_ORDER, "symbol", "trade_date", "close", "adj_close")
              .checkpoint(eager=True))
    return E.against_latest(parsed, DELIVERY_ORDER)


SQL_PARSED_MESSAGES = """
parsed AS (
  SELECT "partition", "offset", "timestamp", j IS NOT NULL AS is_object,
         json_extract_string(j, '$."Index"') AS symbol,
         json_extract_string(j, '$."Date"') AS date_text,
         json_extract_string(j, '$."Close"') AS close,
         json_extract_string(j, '$."Adj Close"') AS adj_close
  FROM (SELECT *, CASE WHEN json_type(t) = 'OBJECT' THEN t END AS j
        FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS t
              FROM quote_messages)))
"""


def largest_close_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty quotes lying farthest from their symbol's latest close."""
    return E.largest_gaps(one_batch_gold(spark, tables_dir), k=20)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each partition's offsets that would mean lost messages."""
    return M.offset_gaps(_messages(spark, tables_dir))


OFFSET_GAP_REPORT_SQL = """
SELECT "partition", after_offset, next_offset, next_offset - after_offset - 1 AS missing
FROM (SELECT "partition", "offset" AS after_offset,
             lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS next_offset
      FROM (SELECT DISTINCT "partition", "offset" FROM quote_messages))
WHERE next_offset - after_offset > 1
"""


def lagging_create_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose create time lags behind an earlier offset of their partition."""
    return M.lagging_create_times(_messages(spark, tables_dir))


LAGGING_CREATE_TIMES_SQL = """
SELECT "partition", "offset", "timestamp",
       (epoch_us(before_max) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
FROM (SELECT "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS before_max
      FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM quote_messages))
WHERE "timestamp" < before_max
"""


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return M.duplicate_payloads(_messages(spark, tables_dir))


DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT decode(value) AS value, count(*) AS copies, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM quote_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) > 1
"""


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON member names the fixed quote schema does not know."""
    return M.unknown_fields(_messages(spark, tables_dir))


UNKNOWN_FIELD_REPORT_SQL = """
SELECT field, count(*) AS messages, min("timestamp") AS first_seen
FROM (SELECT DISTINCT "partition", "offset", "timestamp", unnest(json_keys(decode(value))) AS field
      FROM quote_messages
      WHERE CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END = 'OBJECT')
WHERE field NOT IN ('Index', 'Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume')
GROUP BY field
"""


def symbol_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that differ only in case, surrounding spaces or Unicode form."""
    parsed = M.parse_quotes(_messages(spark, tables_dir))
    return M.symbol_variants(parsed)


def quarantine_split(checked: DataFrame, quotes_path: str, quarantine_path: str) -> None:
    """Write usable messages as quote rows and the others, with their reason, apart."""
    (checked.where(~F.col("quarantined"))
     .select("partition", "offset", "timestamp", *QUOTE_COLUMNS)
     .write.mode("append").parquet(quotes_path))
    (checked.where(F.col("quarantined"))
     .select("partition", "offset", "timestamp", "reason")
     .write.mode("append").parquet(quarantine_path))


def malformed_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split messages into usable quotes and a quarantine; each message with its reason.

    Messages are parsed and checked once (checkpointed), both tables are
    written below the shared folder, and the result is read back from them.
    """
    shared_dir(spark)
    checked = M.quarantine_reasons(_messages(spark, tables_dir)).checkpoint(eager=True)
    out = work_dir(spark, "quarantine")
    quotes_path, quarantine_path = f"{out}/quotes", f"{out}/quarantine"
    quarantine_split(checked, quotes_path, quarantine_path)
    usable = spark.read.parquet(quotes_path).select(
        "partition", "offset", F.lit(None).cast("string").alias("reason"),
        F.lit(False).alias("quarantined"))
    held = spark.read.parquet(quarantine_path).select(
        "partition", "offset", "reason", F.lit(True).alias("quarantined"))
    return usable.unionByName(held)


def run_volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run: messages, unreadable ones, symbols touched, versions written."""
    messages = _messages(spark, tables_dir)
    parsed = M.parse_quotes(messages.select(
        "value", next_run_instant("timestamp", RUN_TIME).alias("run_at"),
        (~is_json_object("value")).alias("unreadable")), "run_at", "unreadable")
    return R.run_volume(parsed)


def new_symbols_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols seen for the first time in each daily run."""
    messages = _messages(spark, tables_dir)
    parsed = M.parse_quotes(messages.select(
        "value", next_run_instant("timestamp", RUN_TIME).alias("run_at")), "run_at")
    return R.first_seen_per_run(parsed)


def approx_distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of message time: messages and an estimate of distinct symbols."""
    messages = _messages(spark, tables_dir)
    parsed = M.parse_quotes(messages.select(
        "value", utc_year_month("timestamp").alias("year_month")), "year_month")
    return R.distinct_symbols_per_month(parsed)


NEW_SYMBOLS_PER_RUN_SQL = f"""
WITH {SQL_PARSED_MESSAGES.strip()}
SELECT min({sql_run_at('"timestamp"')}) AS run_at, symbol
FROM parsed WHERE symbol IS NOT NULL GROUP BY symbol
"""

ONE_BATCH_GOLD_SQL = f"""
WITH {SQL_PARSED_MESSAGES.strip()},
keyed AS (SELECT *, CASE WHEN regexp_matches(date_text, '{LENIENT_DATE_PATTERN}')
                         THEN TRY_CAST(regexp_extract(date_text,
                                                      '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                                       AS DATE) END AS trade_date
          FROM parsed WHERE symbol IS NOT NULL),
latest AS (SELECT * FROM (
  SELECT symbol, close, adj_close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC NULLS LAST,
                            "timestamp" DESC, "partition" DESC, "offset" DESC) AS pos
  FROM keyed) WHERE pos = 1)
SELECT k.symbol, k.trade_date, k.close, k.adj_close, l.close AS latest_close,
       l.adj_close AS latest_adj_close,
       {sql_number('l.close')} - {sql_number('k.close')} AS close_diff
FROM keyed k JOIN latest l ON k.symbol = l.symbol
"""


RUN_VOLUME_STATS_SQL = f"""
WITH {SQL_PARSED_MESSAGES.strip()},
dated AS (SELECT *, {sql_run_at('"timestamp"')} AS run_at,
                 CASE WHEN regexp_matches(date_text, '{LENIENT_DATE_PATTERN}')
                      THEN TRY_CAST(regexp_extract(date_text, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                                    AS DATE) END AS trade_date
          FROM parsed)
SELECT run_at, count(*) AS messages, count(*) FILTER (WHERE NOT is_object) AS unreadable,
       count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
       count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) + CASE WHEN count(*) FILTER (WHERE symbol IS NULL) > 0
                                     THEN 1 ELSE 0 END AS versions,
       min(trade_date) AS oldest_trade_date, max(trade_date) AS newest_trade_date
FROM dated GROUP BY run_at
"""

EXACT_SYMBOLS_PER_MONTH_SQL = f"""
WITH {SQL_PARSED_MESSAGES.strip()}
SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m') AS year_month, count(*) AS messages,
       count(DISTINCT symbol) AS symbols
FROM parsed GROUP BY 1
"""

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""
WITH {SQL_PARSED_MESSAGES.strip()},
checked AS (
  SELECT "partition", "offset",
         CASE WHEN NOT is_object THEN 'not_json'
              WHEN symbol IS NULL OR trim(symbol) = '' THEN 'no_symbol'
              WHEN NOT coalesce(regexp_matches(date_text, '{LENIENT_DATE_PATTERN}'), false)
                   OR TRY_CAST(regexp_extract(date_text, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                               AS DATE) IS NULL THEN 'bad_date'
              WHEN {sql_number('close')} IS NULL THEN 'bad_close' END AS reason
  FROM parsed)
SELECT "partition", "offset", reason, reason IS NOT NULL AS quarantined FROM checked
"""
