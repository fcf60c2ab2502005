"""The producer: CSV files dropped in a folder become keyless JSON quote messages."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.csv_lines import is_data_line, quote_fields
from quotelake.functions.json_codec import encode_quote
from quotelake.schemas import MESSAGE_SCHEMA
from quotelake.sources.csv_files import numbered_lines, read_csv_lines_stream
from quotelake.sources.topic import BrokerOptions, write_message_folder, write_topic

LINE_SCHEMA = "file_name string, line_no int, line string, modified timestamp, batch int"


def folder_positions(lines: DataFrame, topic: str | None) -> DataFrame:
    """Lines with the topic columns that a broker would add, for publishing to a folder.

    Each file is a topic partition and its lines are the offsets.  The message time is the
    file's time of change, so later files, and later lines of a file, count as later.
    """
    return lines.withColumns({
        "topic": F.lit(topic).cast("string"),
        "partition": F.shiftright(F.crc32(F.col("file_name").cast("binary")), 1).cast("int"),
        "offset": F.col("line_no").cast("long"), "timestamp": F.col("modified"),
        "timestampType": F.lit(0)})


def csv_messages(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One message per data line: NULL key, the quote's JSON as value, the columns in ``keep``.

    Headers carry the source file and line number so that a consumer can
    trace a message back to its line.
    """
    quotes = lines.where(is_data_line()).select("file_name", "line_no", *quote_fields("line"), *keep)
    headers = F.array(
        F.struct(F.lit("file_name").alias("key"), F.col("file_name").cast("binary").alias("value")),
        F.struct(F.lit("line_no").alias("key"),
                 F.col("line_no").cast("string").cast("binary").alias("value")))
    return quotes.select(F.lit(None).cast("binary").alias("key"),
                         encode_quote().cast("binary").alias("value"), headers.alias("headers"), *keep)


def publish_messages(messages: DataFrame, checkpoint: str, *, message_folder: str | None = None,
                     topic: str | None = None, broker: BrokerOptions | None = None,
                     name: str = "publisher") -> StreamingQuery:
    """Publish a stream of messages, then stop: to the topic when broker options
    are given, else to a message folder.  The checkpoint makes a restart
    publish only what was not published yet."""
    if broker is not None:
        writer = write_topic(messages, topic, broker, checkpoint)
    else:
        writer = write_message_folder(messages, message_folder, checkpoint)
    return writer.queryName(name).trigger(availableNow=True).start()


def number_new_lines(spark: SparkSession, drop_folder: str, checkpoint: str) -> DataFrame:
    """Store the numbered lines of all CSV files not read yet, and return them as a stream.

    A batch that is processed again replaces its own lines.
    """
    stored = os.path.join(checkpoint, "lines")
    spark.createDataFrame([], LINE_SCHEMA).write.mode("ignore").partitionBy("batch").parquet(stored)

    def store(lines: DataFrame, batch: int) -> None:
        (numbered_lines(lines).withColumn("batch", F.lit(batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(stored))

    (read_csv_lines_stream(spark, drop_folder).writeStream.foreachBatch(store)
     .option("checkpointLocation", os.path.join(checkpoint, "files")).queryName("producer-lines")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.readStream.schema(LINE_SCHEMA).parquet(stored).drop("batch")


def publish_csv_folder(spark: SparkSession, drop_folder: str, checkpoint: str, *,
                       message_folder: str | None = None, topic: str | None = None,
                       broker: BrokerOptions | None = None) -> StreamingQuery:
    """Publish every CSV file not yet published, then stop.

    Messages go to the topic when broker options are given, else to a message
    folder.  The checkpoint records the files already read, so a restart
    publishes only new files.
    """
    lines = number_new_lines(spark, drop_folder, checkpoint)
    messages = csv_messages(lines) if broker else csv_messages(
        folder_positions(lines, topic), MESSAGE_SCHEMA.fieldNames()[2:])
    return publish_messages(messages, os.path.join(checkpoint, "messages"), message_folder=message_folder,
                            topic=topic, broker=broker, name="producer")
