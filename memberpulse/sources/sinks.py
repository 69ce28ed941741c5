"""Sinks: JSON text rows for topics or folders, tables, quarantine, current scores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ISO-8601 UTC text for timestamps in JSON output.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def peak_rows_as_json(peaks: DataFrame) -> DataFrame:
    """Peak score rows as one JSON object per row in `value`."""
    body = F.struct("model_id", "member_id", "window_start", "window_end", "score")
    return peaks.select(F.to_json(body, _JSON_OPTIONS).alias("value"))


def hit_rows_as_json(hits: DataFrame, *keep: str) -> DataFrame:
    """Scene hits (`scene_id`, `member_id`) as one JSON object per row in `value`, beside the columns to `keep`."""
    return hits.select(F.to_json(F.struct("member_id", "scene_id")).alias("value"), *keep)


def rows_as_json(rows: DataFrame) -> DataFrame:
    """Whole rows as one JSON object per row in `value`."""
    return rows.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("value"))


def read_json_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that `rows_as_json` turned into text lines."""
    return spark.read.text(path).select(F.from_json("value", schema, _JSON_OPTIONS).alias("_r")).select("_r.*")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`, replacing what a previous run wrote there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_lines(values: DataFrame, path: str) -> None:
    """Write a `value` column as text lines (one JSON object per line)."""
    values.select("value").write.mode("overwrite").text(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state and staging.

    `spark.checkpoint.dir` (or the context's checkpoint folder) when set,
    else the session's warehouse folder; both are locations every executor
    reaches on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the whole versions of the table at `path`, oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)]
    return sorted(int(n.removeprefix("version-")) for n in names if n.startswith("version-")
                  and fs.exists(hadoop.Path(f"{path}/{n}/_SUCCESS")))


def newest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest whole version of the table at `path`, if it has any."""
    return max(_versions(spark, path), default=None)


def current_path(spark: SparkSession, path: str) -> str:
    """Where the files of the table at `path` lie now: its newest whole version.

    A table that was never replaced has no versions; its files lie at `path`.
    """
    versions = _versions(spark, path)
    return f"{path}/version-{versions[-1]}" if versions else path


def replace_table(spark: SparkSession, df: DataFrame, path: str, version: int | None = None) -> str:
    """Write `df` as the next version of the table at `path`; `df` may read the table itself.

    Readers go on with the version before until the new one is whole, so an
    interrupted run changes nothing. Older versions stay for whoever still
    reads them. Give `version` to write the same one again on a retry.
    """
    if version is None:
        version = max(_versions(spark, path), default=0) + 1
    target = f"{path}/version-{version}"
    df.write.mode("overwrite").parquet(target)
    return target
