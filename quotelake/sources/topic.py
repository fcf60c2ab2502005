"""The quote topic: Spark's Kafka connector, or a message folder where no broker exists.

A message folder holds Parquet files whose rows have the Kafka source columns
(key, value, topic, partition, offset, timestamp, timestampType).  A producer
writing to one sets the columns that a broker would add.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quotelake.schemas import MESSAGE_SCHEMA

_SECRET_HINTS = ("password", "jaas", "secret", "token")


@dataclass(frozen=True)
class BrokerOptions:
    """Connection options for the Kafka connector.

    ``options`` are passed through unchanged (for example
    ``kafka.sasl.jaas.config``); ``repr`` hides values that look secret so the
    options can be logged.
    """

    bootstrap_servers: str
    security_protocol: str | None = None
    sasl_mechanism: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def as_spark_options(self) -> dict[str, str]:
        out = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.security_protocol:
            out["kafka.security.protocol"] = self.security_protocol
        if self.sasl_mechanism:
            out["kafka.sasl.mechanism"] = self.sasl_mechanism
        out.update(self.options)
        return out

    def __repr__(self) -> str:
        shown = {k: ("***" if any(h in k.lower() for h in _SECRET_HINTS) else v)
                 for k, v in self.as_spark_options().items()}
        return f"BrokerOptions({shown})"


def scram_jaas_config(username: str, password: str) -> str:
    """The JAAS line for SASL/SCRAM logins."""
    return ("org.apache.kafka.common.security.scram.ScramLoginModule required "
            f'username="{username}" password="{password}";')


def read_topic(spark: SparkSession, topic: str, broker: BrokerOptions,
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one topic; a first start reads from ``starting_offsets``."""
    return (spark.readStream.format("kafka").options(**broker.as_spark_options())
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def write_topic(messages: DataFrame, topic: str, broker: BrokerOptions,
                checkpoint: str) -> DataStreamWriter:
    """Publish a stream's ``value`` (and optional ``key``/``headers``) to a topic."""
    return (messages.writeStream.format("kafka").options(**broker.as_spark_options())
            .option("topic", topic).option("checkpointLocation", checkpoint))


def read_message_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A message folder as a stream of topic rows, new files only on each run."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder)


def write_message_folder(messages: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Publish a stream of messages into a message folder (exactly once per file)."""
    return (messages.writeStream.format("parquet").option("path", folder)
            .option("checkpointLocation", checkpoint).outputMode("append"))
