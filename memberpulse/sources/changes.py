"""Tables that grow by batches of changes: for each group of rows the newest batch holds.

A writer only adds what changed. A batch that is repeated after a failure
replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create(spark: SparkSession, path: str, schema: str) -> None:
    """An empty table, unless there is one already."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch=-1")


def write(changes: DataFrame, path: str, batch_id: int) -> None:
    changes.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches with their `batch`, replaced ones too."""
    return spark.read.option("basePath", path).schema(f"{schema}, batch long").parquet(f"{path}/batch=*")


def read_newest(spark: SparkSession, path: str, schema: str, group: list[str], since: int = -1) -> DataFrame:
    """As `read`, with the `batch` of each row."""
    rows = read_all(spark, path, schema).where(F.col("batch") >= since)
    newest = rows.groupBy(*group).agg(F.max("batch").alias("batch"))
    return rows.join(newest, [*group, "batch"], "left_semi")


def read(spark: SparkSession, path: str, schema: str, group: list[str], since: int = -1) -> DataFrame:
    """The rows of each group as its newest batch has them; batches before `since` are not looked at."""
    return read_newest(spark, path, schema, group, since).drop("batch")
