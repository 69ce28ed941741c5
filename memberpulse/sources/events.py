"""Landed event files to the canonical event frame, and their rejects.

A usable event has a member, a type and an event time. `ts` is the event time
(`created_time`, epoch milliseconds) as a TIMESTAMP; each member's events are
ordered by `(ts, seq)`. Exact repeats (same `seq`, identical row) stay separate
events. Event types are compared exactly: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberpulse.functions import epoch_millis_to_ts

def _usable():
    return (F.col("member_id").isNotNull() & F.col("event_type").isNotNull()
            & F.col("created_time").isNotNull())


def canonical_events(raw: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Usable rows of a behavior_events frame as canonical events.

    `extra` keeps further source columns (for example `device`) after the
    canonical ones; a projection that names few columns prunes the scan.
    """
    return raw.where(_usable()).select(
        "member_id", "event_type", epoch_millis_to_ts("created_time").alias("ts"),
        "seq", "tenant_id", "model_id", "channel", "money", *extra)


def event_rejects(raw: DataFrame) -> DataFrame:
    """Rows that cannot be events, with the first missing field as the reason."""
    reason = (F.when(F.col("member_id").isNull(), F.lit("no_member"))
              .when(F.col("event_type").isNull(), F.lit("no_type"))
              .when(F.col("created_time").isNull(), F.lit("no_time")))
    return (raw.where(~_usable())
            .select("seq", "member_id", reason.alias("reason")))


def default_points(raw: DataFrame) -> DataFrame:
    """Built-in points by type for every row: login 1, pay 2, anything else 0."""
    points = (F.when(F.col("event_type") == "login", F.lit(1))
              .when(F.col("event_type") == "pay", F.lit(2))
              .otherwise(F.lit(0)).cast("long"))
    return raw.select("seq", "event_type", points.alias("points"))
