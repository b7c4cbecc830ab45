"""Message streams: subscribing to a topic and decoding binary messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp")


def subscribe(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Streaming messages of a Kafka topic (needs the Kafka connector on the
    classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def message_files(spark: SparkSession, path: str) -> DataFrame:
    """Streaming messages stored as Parquet files with the connector's columns."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text, with topic, partition, offset and
    timestamp as delivered."""
    return messages.select(F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"),
                           "topic", "partition", "offset", "timestamp")


def write_decoded(messages: DataFrame, target: str, checkpoint: str) -> None:
    """Decode and append to a Parquet sink until the messages available now
    are processed; the checkpoint makes a restart resume after the last
    committed offset."""
    (decode_messages(messages).writeStream.format("parquet").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(target).awaitTermination())
