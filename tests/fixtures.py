"""Small hand-built tables for golden tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from memberpulse.sources.schemas import CANONICAL_EVENTS, SCENES, SCORE_RULES

T0 = dt.datetime(2025, 3, 3, 0, 0, 0, tzinfo=dt.timezone.utc)

# Rules of the original models 1 and 2 plus a login-free model 3.
RULES = [
    (1, 1, "login", 5), (2, 1, "pay", 10), (3, 2, "login", 1),
    (4, 3, "error", -7), (5, 3, "click", 2), (6, 3, "click", 1), (7, 3, "pay", 4),
]


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Canonical events from (member, type, seconds after T0, seq[, money, channel])."""
    full = []
    for r in rows:
        member, kind, sec, seq = r[:4]
        money = r[4] if len(r) > 4 else None
        channel = r[5] if len(r) > 5 else None
        full.append((member, kind, at(sec), seq, "t1", None, channel, money))
    return spark.createDataFrame(full, CANONICAL_EVENTS)


def rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RULES, SCORE_RULES)


def step(event_type, occurs=True, connector="and", times=1, unit=None, value=None,
         adjacent=False, condition=None):
    return (event_type, occurs, connector, times, unit, value, adjacent, condition)


def scenes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCENES)
