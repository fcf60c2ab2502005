"""Jobs over ``close_history``, a stored type-2 history of closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.timeutil import ts_lit
from quotelake.operators import history_audit as H
from quotelake.operators import scd2
from quotelake.plans.tables import UTC, read_table, sql_number

# Instant for the point-in-time lookup of the stored history.
AS_OF = dt.datetime(2023, 7, 1, tzinfo=UTC)
# Open versions starting before this instant count as silent.
SILENT_CUTOFF = dt.datetime(2023, 10, 1, tzinfo=UTC)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "close_history")


def current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current close of every symbol, as the snapshot table holds it."""
    return scd2.current_snapshot(_history(spark, tables_dir))


CURRENT_SNAPSHOT_SQL = "SELECT symbol, close, adj_close FROM close_history WHERE is_current"


def history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's close as the history knew it at the lookup instant."""
    return H.as_of(_history(spark, tables_dir), ts_lit(AS_OF))


HISTORY_AS_OF_SQL = """
SELECT symbol, trade_date, close, adj_close, valid_from FROM close_history
WHERE symbol IS NOT NULL AND valid_from <= TIMESTAMPTZ '2023-07-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2023-07-01 00:00:00+00')
"""


def history_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults left in the history by outside edits and retried runs."""
    return H.integrity_faults(_history(spark, tables_dir))


HISTORY_INTEGRITY_REPORT_SQL = """
WITH rows AS (SELECT * FROM close_history WHERE symbol IS NOT NULL),
copies AS (SELECT symbol, trade_date, close, adj_close, is_current, valid_from, valid_to,
                  count(*) AS n
           FROM rows GROUP BY ALL),
chained AS (SELECT *, lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS nf,
                   lag(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS pf
            FROM copies),
per AS (
  SELECT symbol, sum(n) AS rows,
         sum(CASE WHEN valid_to IS NULL THEN n ELSE 0 END) AS open_n,
         bool_or(is_current <> (valid_to IS NULL)) AS flag,
         bool_or(n > 1) AS dup,
         bool_or(coalesce(valid_to <= valid_from, false)) AS bad,
         bool_or(valid_from IS NOT DISTINCT FROM nf OR valid_from IS NOT DISTINCT FROM pf
                 OR (nf IS NOT NULL AND valid_to IS DISTINCT FROM nf)) AS gap
  FROM chained GROUP BY symbol)
SELECT symbol, 'no_open' AS fault, rows FROM per WHERE open_n = 0
UNION ALL SELECT symbol, 'many_open', rows FROM per WHERE open_n > 1
UNION ALL SELECT symbol, 'flag_mismatch', rows FROM per WHERE flag
UNION ALL SELECT symbol, 'duplicate_rows', rows FROM per WHERE dup
UNION ALL SELECT symbol, 'bad_interval', rows FROM per WHERE bad
UNION ALL SELECT symbol, 'gap_or_overlap', rows FROM per WHERE gap
"""

_ORDERED = """
WITH d AS (SELECT DISTINCT * FROM close_history WHERE symbol IS NOT NULL),
o AS (SELECT *,
        row_number() OVER w AS pos,
        lag(trade_date) OVER w AS p_date, lag(close) OVER w AS p_close,
        lag(adj_close) OVER w AS p_adj, lag(valid_from) OVER w AS p_from,
        lead(valid_from) OVER w AS n_from
      FROM d
      WINDOW w AS (PARTITION BY symbol ORDER BY valid_from, trade_date NULLS FIRST,
                   close NULLS FIRST, adj_close NULLS FIRST))
"""


def history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with repeats dropped and each symbol's versions re-chained."""
    return H.repair(_history(spark, tables_dir))


HISTORY_REPAIR_SQL = _ORDERED + """
SELECT symbol, trade_date, close, adj_close, n_from IS NULL AS is_current, valid_from,
       n_from AS valid_to FROM o
UNION ALL
SELECT DISTINCT * FROM close_history WHERE symbol IS NULL
"""


def history_compact_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with consecutive unchanged versions merged."""
    return H.compact_unchanged(_history(spark, tables_dir))


HISTORY_COMPACT_UNCHANGED_SQL = _ORDERED + """,
m AS (SELECT *, sum(CASE WHEN pos > 1 AND trade_date IS NOT DISTINCT FROM p_date
                          AND close IS NOT DISTINCT FROM p_close
                          AND adj_close IS NOT DISTINCT FROM p_adj THEN 0 ELSE 1 END)
                 OVER (PARTITION BY symbol ORDER BY pos) AS run FROM o)
SELECT symbol, arg_min_null(trade_date, pos) AS trade_date, arg_min_null(close, pos) AS close,
       arg_min_null(adj_close, pos) AS adj_close, arg_max_null(is_current, pos) AS is_current,
       min(valid_from) AS valid_from, arg_max_null(valid_to, pos) AS valid_to
FROM m GROUP BY symbol, run
UNION ALL
SELECT DISTINCT * FROM close_history WHERE symbol IS NULL
"""


def version_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's versions numbered in time order, with the total."""
    return H.version_sequence(_history(spark, tables_dir))


VERSION_SEQUENCE_SQL = """
SELECT symbol, valid_from, trade_date, close,
       CAST(rank() OVER (PARTITION BY symbol ORDER BY valid_from) AS INTEGER) AS version_no,
       count(*) OVER (PARTITION BY symbol) AS versions
FROM (SELECT DISTINCT * FROM close_history WHERE symbol IS NOT NULL)
"""


def version_close_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each version moved the close against the one it replaced."""
    return H.close_changes(_history(spark, tables_dir))


def late_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions holding an older trade date than the version they replaced."""
    return H.late_versions(_history(spark, tables_dir))


LATE_VERSION_REPORT_SQL = _ORDERED + """
SELECT symbol, valid_from, trade_date, p_date AS previous_trade_date,
       CAST(p_date - trade_date AS INTEGER) AS days_back
FROM o WHERE p_date > trade_date
"""


def unchanged_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, versions that repeat the previous version's date and prices."""
    return H.unchanged_versions(_history(spark, tables_dir))


UNCHANGED_VERSION_REPORT_SQL = _ORDERED + """
SELECT symbol, count(*) AS versions,
       count(*) FILTER (WHERE pos > 1 AND trade_date IS NOT DISTINCT FROM p_date
                        AND close IS NOT DISTINCT FROM p_close
                        AND adj_close IS NOT DISTINCT FROM p_adj) AS unchanged_versions
FROM o GROUP BY symbol HAVING unchanged_versions > 0
"""


def silent_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose open versions all started before the cutoff."""
    return H.silent_symbols(_history(spark, tables_dir), ts_lit(SILENT_CUTOFF))


SILENT_SYMBOLS_SQL = """
SELECT symbol, max(valid_from) AS last_valid_from, arg_max_null(close, valid_from) AS close,
       count(*) AS open_versions
FROM close_history WHERE symbol IS NOT NULL AND valid_to IS NULL
GROUP BY symbol HAVING max(valid_from) < TIMESTAMPTZ '2023-10-01 00:00:00+00'
"""


VERSION_CLOSE_CHANGE_SQL = _ORDERED.replace("FROM d\n", "FROM d\n", 1) + f"""
SELECT symbol, valid_from, close, p_close AS previous_close,
       {sql_number('close')} - {sql_number('p_close')} AS change,
       CASE WHEN {sql_number('p_close')} <> 0
            THEN 100.0 * ({sql_number('close')} - {sql_number('p_close')}) / {sql_number('p_close')}
       END AS pct_change
FROM o
"""
