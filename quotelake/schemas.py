"""Column names and schemas of the quote data model.

The wire format (CSV header, JSON member names) keeps the producer's names;
parsed tables use snake_case names.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# The eight quote fields of the CSV files and of the JSON message body, in wire order.
WIRE_FIELDS = ["Index", "Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
# Their parsed names, in the same order.
QUOTE_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]
WIRE_TO_COLUMN = dict(zip(WIRE_FIELDS, QUOTE_COLUMNS))
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

# The fixed schema of the producer's CSV files: the date typed, everything else text.
CSV_SCHEMA = StructType(
    [StructField("Index", StringType()), StructField("Date", DateType())]
    + [StructField(name, StringType()) for name in WIRE_FIELDS[2:]])

# The header line most CSV deliveries carry.
CSV_HEADER = ",".join(WIRE_FIELDS)

# Columns of a message read from the quote topic (Spark's Kafka source row).
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Stored tables end in ``part``, the number of the batch that wrote a row: a batch processed again
# replaces its own part.  Rows that were there when the tables were last rewritten are in part -1.
PART = StructField("part", LongType())

# The raw landing table: message columns decoded to text plus the month partition.
LANDED_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("year_month", StringType()),
    PART,
])

# Parsed quotes as stored: the message's position and time, then the eight fields.
PARSED_SCHEMA = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType()),
     StructField("timestamp", TimestampType()),
     StructField("symbol", StringType()), StructField("trade_date", DateType())]
    + [StructField(c, StringType()) for c in ["open", "high", "low", "close", "adj_close",
                                              "volume"]] + [PART])

QUOTE_SCHEMA = StructType(
    [StructField("symbol", StringType()), StructField("trade_date", DateType())]
    + [StructField(c, StringType()) for c in PRICE_COLUMNS])

HISTORY_COLUMNS = ["symbol", "trade_date", "close", "adj_close", "is_current",
                   "valid_from", "valid_to"]
HISTORY_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
    StructField("close", StringType()),
    StructField("adj_close", StringType()),
    StructField("is_current", BooleanType()),
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
])

# Versions as the streaming history job stores them: one row per key and batch.
VERSION_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
    StructField("close", StringType()),
    StructField("adj_close", StringType()),
    StructField("valid_from", TimestampType()),
    StructField("batch_id", LongType()),
    PART,
])

SNAPSHOT_COLUMNS = ["symbol", "close", "adj_close"]
# Snapshots as stored: the newest and the one before, in two slots that take turns.
SNAPSHOT_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
    StructField("close", StringType()),
    StructField("adj_close", StringType()),
    StructField("batch_id", LongType()),
    StructField("slot", LongType()),
])

ENRICHED_COLUMNS = ["symbol", "trade_date", "close", "adj_close", "latest_close",
                    "latest_adj_close"]
ENRICHED_SCHEMA = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
    StructField("close", StringType()),
    StructField("adj_close", StringType()),
    StructField("latest_close", StringType()),
    StructField("latest_adj_close", StringType()),
    PART,
])

# Messages that no quote was read from, with the first check that they fail.
QUARANTINE_SCHEMA = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("reason", StringType()),
    PART,
])

# Closes of a trading day as first sent and as corrected later.
REVISION_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
    StructField("close", StringType()),
    StructField("adj_close", StringType()),
    StructField("valid_from", TimestampType()),
    StructField("batch_id", LongType()),
    StructField("trade_year", IntegerType()),
    PART,
])

# Quotes whose close jumped away from the close known before their run.
ALERT_SCHEMA = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("run_at", TimestampType()),
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
    StructField("close", StringType()),
    StructField("known_close", StringType()),
    StructField("change_pct", DoubleType()),
    PART,
])

GOLD_COLUMNS = ENRICHED_COLUMNS + ["close_diff"]
