"""Skew-safe running totals over a key's ordered rows.

A window `partitionBy(key).orderBy(ts)` sorts all of a key's rows in one task,
and one member can hold a large share of all events. Here a key's order is cut
into buckets (for example one hour of event time). Rows are shuffled once by
(key, bucket), so a hot key spreads over many tasks; each task sums within its
buckets, the bucket totals get a prefix sum per key (one small row per
bucket, a small shuffle), and that offset is joined back to the rows of the
bucket. The result equals the plain cumulative window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberpulse.functions import time_bucket

# Default width of an ordering bucket on event time.
DEFAULT_BUCKET_SECONDS = 3_600

BUCKET = "_bucket"


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  value: Column | str, out: str, bucket: Column,
                  keep_bucket: bool = False) -> DataFrame:
    """Add `out`: the sum of `value` over the key's rows up to and including this row.

    `order` sorts a key's rows; `bucket` must never decrease along that order.
    Rows that tie on `order` get consecutive totals (a ROWS frame). Keys must
    be non-null.
    """
    value = F.col(value) if isinstance(value, str) else value
    return running_totals(df, keys, order, {out: value}, bucket, keep_bucket)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: dict[str, Column], bucket: Column,
                   keep_bucket: bool = False) -> DataFrame:
    """Several running totals over the same order in one pass (see `running_total`)."""
    keys = list(keys)
    names = list(values)
    vals = {f"_v{i}": c for i, c in enumerate(values.values())}
    d = df.withColumn(BUCKET, bucket).withColumns(vals)
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = d.withColumns({f"_in{i}": F.sum(f"_v{i}").over(within) for i in range(len(names))})
    # Summed before their shuffle, so whole rows are shuffled for the running sums alone.
    totals = d.groupBy(*keys, BUCKET).agg(
        *[F.sum(f"_v{i}").alias(f"_b{i}") for i in range(len(names))])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET, *[
        F.coalesce(F.sum(f"_b{i}").over(before), F.lit(0)).alias(f"_o{i}")
        for i in range(len(names))])
    joined = summed.join(offsets, [*keys, BUCKET])
    out_df = joined.withColumns({
        name: F.col(f"_o{i}") + F.col(f"_in{i}") for i, name in enumerate(names)})
    out_df = out_df.drop(*[f"_{p}{i}" for p in ("v", "in", "o") for i in range(len(names))])
    return out_df if keep_bucket else out_df.drop(BUCKET)


def totals_before(df: DataFrame, keys: Sequence[str], values: Sequence[Column]) -> DataFrame:
    """Per key and bucket (`BUCKET`): an array `before` with the sum of each value over the key's earlier buckets."""
    totals = df.groupBy(*keys, BUCKET).agg(*[F.sum(v).alias(f"_b{i}") for i, v in enumerate(values)])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*keys, BUCKET, F.array(*[
        F.coalesce(F.sum(f"_b{i}").over(earlier), F.lit(0)) for i in range(len(values))]).alias("before"))


def with_positions(events: DataFrame, key: str | Sequence[str] = "member_id",
                   out: str = "pos", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   order: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """Add the 1-based position of each event in its key's `(ts, seq)` order."""
    keys = [key] if isinstance(key, str) else list(key)
    return running_total(events, keys, list(order), F.lit(1).cast("long"), out,
                         time_bucket(order[0], bucket_seconds))
