"""Readers for the landed tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from memberpulse.sources import schemas


def table_path(base: str, name: str) -> str:
    """Location of table `name` under folder `base` (`<base>/<name>.parquet`)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_behavior_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "behavior_events")


def read_raw_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "raw_messages")


def read_score_rules(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "score_rules")


def read_scenes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "scenes")


def read_score_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "score_snapshot")


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table folder as a stream of appended files."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
