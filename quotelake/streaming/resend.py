"""Telling re-sent payloads from first sightings before messages land.

A message is a re-send when another message with the same non-empty value
bytes came earlier in (timestamp, partition, offset) order with a timestamp at
most ``window`` before its own.  Copies of one payload can make up a large
share of a batch, so no step collects a payload's copies into one group:

- Time is cut into buckets of ``window`` width.  Two copies in one bucket lie
  less than ``window`` apart, so only the first copy of a bucket can survive.
  Per (payload, bucket) the first copy and the latest time are aggregates that
  combine map-side.
- The first copy survives when the latest copy in an earlier bucket is more than
  ``window`` older.  The window function runs over a payload's buckets, a handful per batch.
- State is one row per payload digest and bucket, for the last ``window`` of message
  time, written to one of two slots by batch parity so that a retried batch reads the same
  previous state and replaces its own.

A message that arrives late is judged by its own time: copies from after it do not make it a
re-send, and one older than the state covers lands.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType)

from quotelake.sources.tables import PipelineConfig

FIRST = StructType([StructField("us", LongType()), StructField("partition", IntegerType()),
                    StructField("offset", LongType())])
STATE_SCHEMA = StructType([
    StructField("digest", StringType()), StructField("bucket", LongType()), StructField("first", FIRST),
    StructField("last_us", LongType()), StructField("batch_id", LongType())])


def _blank() -> F.Column:
    return F.col("value").isNull() | (F.length("value") == 0)


def sightings(batch: DataFrame, state: DataFrame, window_us: int) -> DataFrame:
    """Per payload and bucket: its first copy and latest time in batch and state together, the
    batch's own first copy, and the latest time in an earlier bucket."""
    us = F.unix_micros("timestamp")
    first = F.struct(us.alias("us"), "partition", "offset")
    seen = (batch.where(~_blank())
            .groupBy(F.sha2("value", 256).alias("digest"), F.floor(us / F.lit(window_us)).alias("bucket"))
            .agg(F.min(first).alias("first"), F.max(us).alias("last_us")))
    both = seen.withColumn("arrived", F.col("first")).unionByName(
        state.select("digest", "bucket", "first", "last_us"), allowMissingColumns=True)
    merged = both.groupBy("digest", "bucket").agg(
        F.min("first").alias("first"), F.max("last_us").alias("last_us"), F.min("arrived").alias("arrived"))
    before = Window.partitionBy("digest").orderBy("bucket")
    return merged.withColumn("before_us", F.lag("last_us").over(before))


def first_sightings(found: DataFrame, window_us: int) -> DataFrame:
    """(partition, offset) of the batch's non-empty messages that are not re-sends."""
    fresh = F.col("before_us").isNull() | (F.col("before_us") < F.col("arrived.us") - F.lit(window_us))
    return found.where((F.col("arrived") == F.col("first")) & fresh).select(
        "arrived.partition", "arrived.offset")


def without_resends(batch: DataFrame, batch_id: int, cfg: PipelineConfig, window_us: int) -> DataFrame:
    """The batch's messages that are not re-sends; also writes the state for the next batch."""
    spark = batch.sparkSession
    slots = cfg.landing_path("sightings")

    def slot(number: int) -> str:
        return os.path.join(slots, f"slot={number % 2}")

    if batch_id == 0:
        state = spark.createDataFrame([], STATE_SCHEMA)
        state.write.mode("overwrite").parquet(slot(1))
    state = spark.read.schema(STATE_SCHEMA).parquet(slot(batch_id - 1))
    found = sightings(batch, state, window_us)
    newest = F.lit(found.agg(F.max("last_us")).first()[0]).cast("long")
    (found.where(F.col("last_us") >= newest - window_us)
     .select("digest", "bucket", "first", "last_us", F.lit(batch_id).cast("long").alias("batch_id"))
     .write.mode("overwrite").parquet(slot(batch_id)))
    return batch.where(_blank()).unionByName(
        batch.join(first_sightings(found, window_us), ["partition", "offset"], "left_semi"))
