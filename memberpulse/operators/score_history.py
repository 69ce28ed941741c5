"""History of current scores: one row for each date on which a member's score in a model changed.

A date is the UTC date on which events arrived. Only changes are stored, so a
load adds rows for the keys that it touches and rewrites nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberpulse.functions import time_bucket
from memberpulse.operators.scoring import BASE_SCORE
from memberpulse.sources.rules import rule_totals

KEYS = ["model_id", "member_id"]
CHANGES = "model_id long, member_id string, score long, valid_from date"


def arrival_date() -> Column:
    return F.date_from_unix_date(time_bucket("ingest_time", 86_400).cast("int"))


def score_changes(arrived: DataFrame, rules: DataFrame, before: DataFrame, base: int = BASE_SCORE) -> DataFrame:
    """Changes that newly arrived events (with `ingest_time`) make to the scores in `before`.

    A key's first row is its first date with a routed event, also if it then
    still has the base score. `before` are changes of earlier dates.
    """
    # Counted before the join with the rules, so a busy member is few rows from there on.
    daily = (arrived.groupBy("member_id", "event_type", arrival_date().alias("valid_from"))
             .agg(F.count(F.lit(1)).alias("_n")).join(rule_totals(rules), "event_type")
             .groupBy(*KEYS, "valid_from").agg(F.sum(F.col("_n") * F.col("points")).alias("_points")))
    saved = before.groupBy(*KEYS).agg(F.max_by("score", "valid_from").alias("_saved"))
    by_date = Window.partitionBy(*KEYS).orderBy("valid_from")
    score = F.coalesce("_saved", F.lit(base).cast("long")) + F.sum("_points").over(by_date)
    earlier = F.coalesce(F.lag("score").over(by_date), "_saved")
    return (daily.join(saved, KEYS, "left").withColumn("score", score).withColumn("_earlier", earlier)
            .where("_earlier IS NULL OR _earlier != score").select(*KEYS, "score", "valid_from"))


def score_periods(changes: DataFrame) -> DataFrame:
    """Changes as periods: each score with its first date and the first date of the next one."""
    later = F.lead("valid_from").over(Window.partitionBy(*KEYS).orderBy("valid_from"))
    return changes.select(*KEYS, "valid_from", later.alias("valid_to"), "score")


def scores_on(changes: DataFrame, date: str) -> DataFrame:
    """The current-score table as it was at the end of `date` (ISO text)."""
    return (changes.where(F.col("valid_from") <= F.to_date(F.lit(date)))
            .groupBy(*KEYS).agg(F.max_by("score", "valid_from").alias("score")))
