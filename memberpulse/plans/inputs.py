"""Shared inputs of the named queries: canonical events, rules, scenes, records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberpulse.sources import tables
from memberpulse.sources.events import canonical_events


def events(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    raw = tables.read_behavior_events(spark, tables.table_path(base, "behavior_events"))
    return canonical_events(raw, extra)


def raw_events(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_behavior_events(spark, tables.table_path(base, "behavior_events"))


def rules(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_score_rules(spark, tables.table_path(base, "score_rules"))


def scenes(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_scenes(spark, tables.table_path(base, "scenes"))


def long_scenes(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_scenes(spark, tables.table_path(base, "long_scenes"))


def records(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_raw_messages(spark, tables.table_path(base, "raw_messages"))


def snapshot(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_score_snapshot(spark, tables.table_path(base, "score_snapshot"))


def record_stream(spark: SparkSession, base: str) -> DataFrame:
    """The captured records as a stream. A pattern, unlike a path, may lead to a single file."""
    return tables.stream_table(spark, tables.table_path(base, "raw_message[s]"), "raw_messages")


def event_stream_path(base: str) -> str:
    """Event files to be read as a stream; a pattern, as for `record_stream`."""
    return tables.table_path(base, "behavior_event[s]")


def event_stream(spark: SparkSession, base: str) -> DataFrame:
    return tables.stream_table(spark, event_stream_path(base), "behavior_events")
