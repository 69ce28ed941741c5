"""Arriving rows split as they come, each parsed once: events to one table, rejects to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from memberpulse.sources import messages
from memberpulse.sources.events import canonical_events, event_rejects
from memberpulse.sources.schemas import CANONICAL_EVENTS

REJECTS = "value string, reason string"


def save_decoded(batch: DataFrame, batch_id: int, decoded_out: str, rejects_out: str) -> None:
    """Write the events and the rejects of one micro-batch under its number."""
    decoded = messages.classify_messages(batch).select(
        F.col("_reason").alias("reason"), F.when(F.col("_reason").isNotNull(), F.col("value")).alias("value"),
        *messages.decoded_columns(messages.record_seq())).persist()
    (decoded.where("reason is null").select(*CANONICAL_EVENTS.names)
     .write.mode("overwrite").parquet(f"{decoded_out}/batch={batch_id}"))
    (decoded.where("reason is not null").select("value", "reason")
     .write.mode("overwrite").parquet(f"{rejects_out}/batch={batch_id}"))
    decoded.unpersist()


def save_events(batch: DataFrame, batch_id: int, events_out: str, rejects_out: str) -> None:
    """As `save_decoded`, for a micro-batch of landed event rows."""
    canonical_events(batch).write.mode("overwrite").parquet(f"{events_out}/batch={batch_id}")
    event_rejects(batch).write.mode("overwrite").parquet(f"{rejects_out}/batch={batch_id}")


def start_decode(records: DataFrame, decoded_out: str, rejects_out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Split a stream of topic records into decoded events and rejects.

    Each micro-batch writes both parts under its own number, so a batch that is
    repeated after a failure replaces what it wrote before.
    """
    spark = records.sparkSession
    for schema, out in ((CANONICAL_EVENTS, decoded_out), (REJECTS, rejects_out)):
        # Readers find an empty table before the first record arrives.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out}/batch=none")

    def split(batch: DataFrame, batch_id: int) -> None:
        save_decoded(batch, batch_id, decoded_out, rejects_out)

    writer = records.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_decoded(spark: SparkSession, decoded_out: str) -> DataFrame:
    """All events that `start_decode` has written."""
    return spark.read.schema(CANONICAL_EVENTS).parquet(f"{decoded_out}/batch=*")


def _numbered(spark: SparkSession, decoded_out: str) -> DataFrame:
    return (spark.read.option("basePath", decoded_out).schema(StructType([*CANONICAL_EVENTS, StructField("batch", StringType())]))
            .parquet(f"{decoded_out}/batch=*").withColumn("batch", F.col("batch").try_cast("long")))


def read_decoded_since(spark: SparkSession, decoded_out: str, batch_id: int) -> DataFrame:
    """The events of micro-batch `batch_id` and later ones, with their `batch`."""
    return _numbered(spark, decoded_out).where(F.col("batch") >= batch_id)


def read_decoded_before(spark: SparkSession, decoded_out: str, batch_id: int) -> DataFrame:
    """The events of the micro-batches before `batch_id`."""
    return _numbered(spark, decoded_out).where(F.col("batch") < batch_id).drop("batch")


def read_rejects(spark: SparkSession, rejects_out: str) -> DataFrame:
    """All records that `start_decode` could not decode."""
    return spark.read.schema(REJECTS).parquet(f"{rejects_out}/batch=*")
