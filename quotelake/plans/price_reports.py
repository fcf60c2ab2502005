"""Price reports over ``parsed_quotes``, and its comparison with the other sources of quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.json_codec import LENIENT_DATE_PATTERN
from quotelake.operators import messages, performance
from quotelake.plans import csv_jobs, message_jobs
from quotelake.plans.tables import read_table, sql_number


def _finite(column: str) -> str:
    return f"(CASE WHEN isfinite({sql_number(column)}) THEN {sql_number(column)} END)"


SQL_DAILY_CLOSES = f"""
closes AS (
  SELECT symbol, trade_date, arg_max(price, (ingested_at, ingest_seq)) AS price
  FROM (SELECT *, {_finite('close')} AS price FROM parsed_quotes)
  WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND price > 0 GROUP BY ALL)
"""


def index_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total return, volatility and deepest fall of every symbol over its daily closes."""
    return performance.performance(performance.daily_closes(read_table(spark, tables_dir, "parsed_quotes")))


INDEX_PERFORMANCE_REPORT_SQL = f"""
WITH priced AS (
  SELECT symbol, trade_date, ingested_at, ingest_seq, {_finite('close')} AS price FROM parsed_quotes),
closes AS (
  SELECT symbol, trade_date, arg_max(price, (ingested_at, ingest_seq)) AS price FROM priced
  WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND price > 0 GROUP BY ALL),
days AS (
  SELECT *, 100 * (price / lag(price) OVER w - 1) AS change, 100 * (1 - price / max(price) OVER w) AS fall
  FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, count(*) AS days, min(trade_date) AS first_date, max(trade_date) AS last_date,
       100 * (arg_max(price, trade_date) / arg_min(price, trade_date) - 1) AS total_return_pct,
       stddev_samp(change) AS volatility_pct, max(fall) AS max_drawdown_pct
FROM days GROUP BY symbol
"""


def monthly_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close and volume of every symbol and month."""
    return performance.monthly_bars(read_table(spark, tables_dir, "parsed_quotes"))


MONTHLY_PRICE_BARS_SQL = f"""
WITH priced AS (
  SELECT symbol, trade_date, ingested_at, ingest_seq,
         {", ".join(f"{_finite(c)} AS {c}" for c in ("open", "high", "low", "close", "volume"))}
  FROM parsed_quotes),
days AS (
  SELECT * FROM priced
  WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    AND open BETWEEN low AND high AND close BETWEEN low AND high
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, ingest_seq DESC) = 1)
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS days,
       arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_date) AS close, sum(volume) AS volume
FROM days GROUP BY ALL
"""


def index_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily close with its 20 and 50 day averages and the range of the past 52 weeks."""
    return performance.trend(performance.daily_closes(read_table(spark, tables_dir, "parsed_quotes")))


INDEX_TREND_REPORT_SQL = f"""
WITH {SQL_DAILY_CLOSES.strip()}
SELECT symbol, trade_date, price AS close,
       CASE WHEN count(*) OVER (w ROWS 19 PRECEDING) = 20 THEN favg(price) OVER (w ROWS 19 PRECEDING) END AS ma_20,
       CASE WHEN count(*) OVER (w ROWS 49 PRECEDING) = 50 THEN favg(price) OVER (w ROWS 49 PRECEDING) END AS ma_50,
       max(price) OVER (w RANGE INTERVAL 363 DAYS PRECEDING) AS high_52w,
       min(price) OVER (w RANGE INTERVAL 363 DAYS PRECEDING) AS low_52w
FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""


def index_market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each symbol's daily returns move with the mean return of all symbols."""
    return performance.market_beta(performance.daily_closes(read_table(spark, tables_dir, "parsed_quotes")))


INDEX_MARKET_BETA_SQL = f"""
WITH {SQL_DAILY_CLOSES.strip()},
returns AS (
  SELECT symbol, trade_date, 100 * (price / lag(price) OVER w - 1) AS change
  FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
  QUALIFY trade_date - lag(trade_date) OVER w <= 7),
paired AS (SELECT *, avg(change) OVER (PARTITION BY trade_date) AS market FROM returns)
SELECT symbol, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN covar_pop(change, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(change) < max(change) THEN corr(change, market) END
         AS correlation
FROM paired GROUP BY symbol HAVING count(*) >= 20
"""


def source_close_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last close of every symbol and trading day in the topic, the second feed and the CSV files."""
    topic = messages.parse_quotes(read_table(spark, tables_dir, "quote_messages"), *message_jobs.DELIVERY_ORDER)
    return performance.compare_sources({
        "topic": (topic, message_jobs.DELIVERY_ORDER),
        "feed": (read_table(spark, tables_dir, "parsed_quotes"), ["ingested_at", "ingest_seq"]),
        "csv": (csv_jobs.csv_quote_parse(spark, tables_dir), csv_jobs.FILE_ORDER)})


SOURCE_CLOSE_RECONCILIATION_SQL = f"""
WITH {message_jobs.SQL_PARSED_MESSAGES.strip()},
topic AS (
  SELECT symbol, CASE WHEN regexp_matches(date_text, '{LENIENT_DATE_PATTERN}')
                      THEN TRY_CAST(regexp_extract(date_text, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AS DATE)
                 END AS trade_date, close, "timestamp", "partition", "offset" FROM parsed),
t AS (SELECT symbol, trade_date, close FROM topic QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
f AS (SELECT symbol, trade_date, close FROM parsed_quotes QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, ingest_seq DESC) = 1),
c AS (SELECT symbol, trade_date, close FROM ({csv_jobs.CSV_QUOTE_PARSE_SQL}) QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY file_name DESC, line_no DESC) = 1),
pairs AS (
  SELECT symbol, trade_date FROM t UNION SELECT symbol, trade_date FROM f UNION SELECT symbol, trade_date FROM c),
closes AS (
  SELECT p.*, t.close AS topic_close, f.close AS feed_close, c.close AS csv_close,
         t.symbol IS NOT NULL AS in_topic, f.symbol IS NOT NULL AS in_feed, c.symbol IS NOT NULL AS in_csv
  FROM pairs p LEFT JOIN t USING (symbol, trade_date) LEFT JOIN f USING (symbol, trade_date)
  LEFT JOIN c USING (symbol, trade_date) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL),
priced AS (
  SELECT *, list_filter([{", ".join(_finite(f"{c}_close") for c in ("topic", "feed", "csv"))}],
                        lambda x: x > 0) AS prices FROM closes)
SELECT * EXCLUDE (prices), CASE WHEN len(prices) > 1
       THEN 100 * (list_max(prices) - list_min(prices)) / list_min(prices) END AS spread_pct
FROM priced
"""
