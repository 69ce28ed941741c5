"""Kafka topic source and sink in the shape the decoding jobs expect.

Records read from a topic get the columns of captured records (`topic`,
`kafka_partition`, `kafka_offset`, `kafka_time`, `value` as text), so the
decode, reject and scoring jobs run on a live topic unchanged. Needs the
Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _as_records(kafka: DataFrame) -> DataFrame:
    return kafka.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_time"),
        F.col("value").cast("string").alias("value"))


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of captured-record rows."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _as_records(reader.load())


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """A topic's current contents as a batch of captured-record rows."""
    kafka = (spark.read.format("kafka")
             .option("kafka.bootstrap.servers", bootstrap_servers)
             .option("subscribe", topic)
             .option("startingOffsets", starting_offsets)
             .option("endingOffsets", ending_offsets)
             .load())
    return _as_records(kafka)


def write_topic(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write a `value` text column (for example encoded envelopes) to a topic."""
    (values.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def write_topic_stream(values: DataFrame, bootstrap_servers: str, topic: str,
                       checkpoint: str) -> StreamingQuery:
    """Stream a `value` text column to a topic, checkpointed."""
    return (values.select(F.col("value").cast("string").alias("value"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
