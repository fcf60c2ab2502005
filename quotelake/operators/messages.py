"""Messages of the quote topic: decoding, parsing and completeness audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.json_codec import member_names, named_body, quote_fields
from quotelake.functions.prices import to_number
from quotelake.functions.symbols import canonical_symbol
from quotelake.functions.timeutil import utc_year_month
from quotelake.schemas import WIRE_FIELDS

# Offsets are audited in blocks of this many: each window then holds at most one
# block of one partition, however many messages a topic partition has seen.
OFFSET_BLOCK = 1 << 20


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Landing form of messages: key and value as UTF-8 text, plus the UTC month."""
    return messages.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
        "timestampType", utc_year_month("timestamp").alias("year_month"))


def parse_quotes(messages: DataFrame, *keep: str) -> DataFrame:
    """The eight quote columns of each message body, after the ``keep`` columns.

    The body is parsed in a projection of its own: the optimizer does not inline
    an expensive expression that later columns use several times, so each
    payload is parsed once.
    """
    return messages.select(*keep, named_body("value").alias("__body")).select(*keep, *quote_fields("__body"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct offsets of each partition.

    Gaps inside a block come from a window over the block's offsets; gaps
    between blocks from a window over per-block (min, max) summaries.
    """
    offsets = messages.select("partition", "offset").distinct().withColumn(
        "__block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
    within = Window.partitionBy("partition", "__block").orderBy("offset")
    inner = offsets.select("partition", F.col("offset").alias("after_offset"),
                           F.lead("offset").over(within).alias("next_offset"))
    blocks = offsets.groupBy("partition", "__block").agg(
        F.min("offset").alias("__lo"), F.max("offset").alias("__hi"))
    across = Window.partitionBy("partition").orderBy("__block")
    outer = blocks.select("partition", F.col("__hi").alias("after_offset"),
                          F.lead("__lo").over(across).alias("next_offset"))
    gaps = inner.unionByName(outer).where(F.col("next_offset") - F.col("after_offset") > 1)
    return gaps.select("partition", "after_offset", "next_offset",
                       (F.col("next_offset") - F.col("after_offset") - 1).alias("missing"))


def lagging_create_times(messages: DataFrame) -> DataFrame:
    """Messages whose timestamp is earlier than the latest one at a lower offset.

    The running maximum is split in two: the maximum of all earlier blocks
    (window over per-block maxima) and of earlier rows in the same block.
    """
    rows = messages.select("partition", "offset", "timestamp").distinct().withColumn(
        "__block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
    blocks = rows.groupBy("partition", "__block").agg(F.max("timestamp").alias("__block_max"))
    earlier_blocks = (Window.partitionBy("partition").orderBy("__block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    prefix = blocks.select("partition", "__block",
                           F.max("__block_max").over(earlier_blocks).alias("__prefix_max"))
    earlier_rows = (Window.partitionBy("partition", "__block").orderBy("offset")
                    .rowsBetween(Window.unboundedPreceding, -1))
    running = rows.withColumn("__row_max", F.max("timestamp").over(earlier_rows))
    joined = running.join(prefix, ["partition", "__block"], "left")
    latest_before = F.greatest("__row_max", "__prefix_max")
    lag = (F.unix_micros(latest_before) - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (joined.where(F.col("timestamp") < latest_before)
            .select("partition", "offset", "timestamp", lag.alias("lag_seconds")))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Value bytes delivered more than once (NULL and empty values left out)."""
    return (messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
            .groupBy("value").agg(F.count(F.lit(1)).alias("copies"),
                                  F.min("timestamp").alias("first_seen"),
                                  F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") > 1)
            .select(F.col("value").cast("string").alias("value"), "copies", "first_seen",
                    "last_seen"))


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Top-level member names outside the quote schema, with message counts."""
    names = messages.select("timestamp", F.explode(member_names("value")).alias("field"))
    return (names.where(~F.col("field").isin(*WIRE_FIELDS))
            .groupBy("field").agg(F.count(F.lit(1)).alias("messages"),
                                  F.min("timestamp").alias("first_seen")))


def symbol_variants(parsed: DataFrame) -> DataFrame:
    """Exact symbol texts sharing a canonical form with another exact text.

    Messages are counted per exact symbol first, so the canonical form (a
    vectorised UDF, since SQL has no Unicode normalisation) runs once per symbol.
    NULL symbols are dropped after counting: a filter on the rows would make
    Spark parse every message a second time.
    """
    same = Window.partitionBy("canonical")
    return (parsed.groupBy("symbol").agg(F.count("symbol").alias("messages"))
            .where(F.col("messages") > 0)
            .withColumn("canonical", canonical_symbol("symbol"))
            .withColumn("__spellings", F.count(F.lit(1)).over(same))
            .where(F.col("__spellings") > 1).select("symbol", "canonical", "messages"))


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Each message with its first failed check (NULL when usable) and the quote columns."""
    place = ["partition", "offset", "timestamp"]
    parsed = messages.select(*place, named_body("value").alias("__body")).select(
        *place, F.col("__body").isNotNull().alias("__object"), *quote_fields("__body"))
    reason = (F.when(~F.col("__object"), F.lit("not_json"))
              .when(F.col("symbol").isNull() | (F.trim("symbol") == ""), F.lit("no_symbol"))
              .when(F.col("trade_date").isNull(), F.lit("bad_date"))
              .when(to_number("close").isNull(), F.lit("bad_close")))
    return parsed.withColumn("reason", reason).withColumn(
        "quarantined", F.col("reason").isNotNull()).drop("__object")


def canonical_quotes(judged: DataFrame) -> DataFrame:
    """Judged messages with their symbols in canonical form; one that is empty in it has no symbol.

    The form is computed once per distinct symbol.
    """
    symbols = judged.where("symbol IS NOT NULL").select("symbol").distinct().withColumn(
        "canonical", canonical_symbol(F.col("symbol")))
    return judged.join(symbols, "symbol", "left").withColumns({
        "symbol": F.col("canonical"),
        "reason": F.when(F.col("canonical") == "", F.coalesce("reason", F.lit("no_symbol")))
        .otherwise(F.col("reason"))}).drop("canonical")
