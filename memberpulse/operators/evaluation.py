"""What a team asks about members and rules: a member's standing, and what each rule gives or misses."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberpulse.operators.ordered import running_total
from memberpulse.operators.scoring import latest_scores

#: Neighbouring scores that are summed up together when members are ranked.
SCORES_A_BUCKET = 1_000


def score_places(latest: DataFrame) -> DataFrame:
    """Latest scores with `place`: 1 plus the number of members with a higher score in the model.

    Members are counted per score first, so only distinct scores are put in order.
    """
    down = -F.col("score")
    counts = latest.groupBy("model_id", "score").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total(counts, ["model_id"], [down], "_n", "_upto", F.floor(down / SCORES_A_BUCKET))
    return latest.join(ranked.select("model_id", "score", (F.col("_upto") - F.col("_n") + 1).alias("place")),
                       ["model_id", "score"])


def evaluate_members(events: DataFrame, rules: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per member: events, last event time, scores with places, and scenes with hits."""
    def listed(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))

    members = events.groupBy("member_id").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts"))
    scores = listed(score_places(latest_scores(events, rules)), "scores", "model_id", "score", "place")
    scenes = listed(hits, "scenes", "scene_id", "hits")
    return members.join(scores, "member_id", "left").join(scenes, "member_id", "left").select(
        "member_id", "events", "last_ts", F.coalesce("scores", F.array()).alias("scores"),
        F.coalesce("scenes", F.array()).alias("scenes"))


def _spelling(col: str) -> Column:
    """Text without the case of A to Z and without spaces at its ends."""
    return F.trim(F.translate(col, string.ascii_uppercase, string.ascii_lowercase))


def audit_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: events and members it applies to, points it gives, and events it misses by spelling alone."""
    types = (events.groupBy("event_type", "member_id").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("event_type").agg(F.sum("_n").alias("events"), F.count(F.lit(1)).alias("members")))
    alike = types.groupBy(_spelling("event_type").alias("_spelling")).agg(F.sum("events").alias("_alike"))
    n = F.coalesce("events", F.lit(0))
    return (rules.join(types, "event_type", "left").withColumn("_spelling", _spelling("event_type"))
            .join(alike, "_spelling", "left")
            .select("rule_id", "model_id", "event_type", n.alias("events"), F.coalesce("members", F.lit(0)).alias("members"),
                    (n * F.col("points")).cast("long").alias("total_points"),
                    (F.coalesce("_alike", F.lit(0)) - n).alias("missed_events")))
