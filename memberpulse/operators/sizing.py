"""Configuration tables on Spark's driver."""

from __future__ import annotations

from pyspark.sql import DataFrame


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a configuration table to the driver, refusing one above `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows
