"""Jobs over ``quote_csv_lines``: the lines of the CSV files dropped for the producer.

Each file's first line is a header; empty lines carry nothing.  The other lines
bind by position to the fixed eight-field quote schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.csv_lines import field_count, is_data_line, quote_fields, strict_date
from quotelake.operators import enrich as E
from quotelake.plans.tables import read_table, sql_number
from quotelake.schemas import CSV_HEADER, QUOTE_COLUMNS

FILE_ORDER = ["file_name", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_csv_lines")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed quote rows of the data lines, keeping file_name and line_no."""
    return lines.where(is_data_line()).select("file_name", "line_no", *quote_fields("line"))


def csv_quote_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dropped CSV files read into typed quote rows."""
    return parse_lines(_lines(spark, tables_dir))


_SQL_FIELDS = """
fields AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                        lambda f: nullif(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                         THEN substr(f, 2, length(f) - 2) ELSE f END, '')) AS f
  FROM quote_csv_lines WHERE line_no > 1 AND line <> '')
"""

CSV_QUOTE_PARSE_SQL = f"""
WITH {_SQL_FIELDS.strip()}
SELECT file_name, line_no, f[1] AS symbol,
       CASE WHEN regexp_matches(f[2], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN TRY_CAST(f[2] AS DATE) END AS trade_date,
       f[3] AS open, f[4] AS high, f[5] AS low, f[6] AS close, f[7] AS adj_close,
       f[8] AS volume
FROM fields
"""


def csv_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per dropped file: header, field counts, dates, empty and repeated lines."""
    lines = _lines(spark, tables_dir)
    data = is_data_line()
    second = F.from_csv(F.col("line"), "a STRING, b STRING", {"escape": '"'}).getField("b")
    counts = field_count("line")
    return lines.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(CSV_HEADER))),
                   F.lit(False)).alias("header_ok"),
        F.count(F.when(data, F.lit(1))).alias("data_lines"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") == ""), F.lit(1)))
        .alias("empty_lines"),
        F.count(F.when(data & (counts < len(QUOTE_COLUMNS)), F.lit(1))).alias("short_lines"),
        F.count(F.when(data & (counts > len(QUOTE_COLUMNS)), F.lit(1))).alias("long_lines"),
        F.count(F.when(data & second.isNotNull() & strict_date(second).isNull(), F.lit(1)))
        .alias("bad_dates"),
        (F.count(F.when(data, F.lit(1))) - F.count_distinct(F.when(data, F.col("line"))))
        .alias("duplicate_lines"))


CSV_FILE_VALIDATION_SQL = """
WITH t AS (
  SELECT *, line_no > 1 AND line <> '' AS data,
         len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ',')) AS n,
         nullif((list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                 lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                           THEN substr(f, 2, length(f) - 2) ELSE f END))[2], '') AS d
  FROM quote_csv_lines)
SELECT file_name,
       coalesce(bool_or(line_no = 1 AND line = 'Index,Date,Open,High,Low,Close,Adj Close,Volume'),
                false) AS header_ok,
       count(*) FILTER (WHERE data) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND line = '') AS empty_lines,
       count(*) FILTER (WHERE data AND n < 8) AS short_lines,
       count(*) FILTER (WHERE data AND n > 8) AS long_lines,
       count(*) FILTER (WHERE data AND d IS NOT NULL
                        AND NOT coalesce(regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                         AND TRY_CAST(d AS DATE) IS NOT NULL, false))
         AS bad_dates,
       count(*) FILTER (WHERE data) - count(DISTINCT line) FILTER (WHERE data) AS duplicate_lines
FROM t GROUP BY file_name
"""


def gold_from_lines(lines: DataFrame) -> DataFrame:
    """Every data row of one delivery against its symbol's latest row in that delivery."""
    return E.against_latest(parse_lines(lines), FILE_ORDER)


CSV_TO_GOLD_ONE_BATCH_SQL = f"""
WITH parsed AS ({CSV_QUOTE_PARSE_SQL}),
keyed AS (SELECT * FROM parsed WHERE symbol IS NOT NULL),
latest AS (SELECT * FROM (
  SELECT symbol, close, adj_close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC NULLS LAST,
                            file_name DESC, line_no DESC) AS pos FROM keyed) WHERE pos = 1)
SELECT k.symbol, k.trade_date, k.close, k.adj_close, l.close AS latest_close,
       l.adj_close AS latest_adj_close,
       {sql_number('l.close')} - {sql_number('k.close')} AS close_diff
FROM keyed k JOIN latest l ON k.symbol = l.symbol
"""
