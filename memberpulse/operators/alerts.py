"""Scene alerts: strict scene matches with the scores that the member had at that moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberpulse.functions import time_bucket
from memberpulse.operators.materialize import materialize
from memberpulse.operators.ordered import DEFAULT_BUCKET_SECONDS, running_total, with_positions
from memberpulse.operators.scenes import resolvable_scenes, strict_matches
from memberpulse.operators.scoring import BASE_SCORE
from memberpulse.sources.rules import rule_totals
from memberpulse.sources.scenes import Scene


def scores_at(moments: DataFrame, events: DataFrame, rules: DataFrame, base: int = BASE_SCORE,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """`member_id, pos, scores` for each distinct moment `(member_id, ts, pos)` with a score.

    `scores` lists, by model, the member's score right after the event at
    position `pos`, in every model that the member's events have reached by then.

    A moment joins the running total of each such model as a row worth no points,
    so a member with very many events is spread over tasks like any running score.
    """
    routed = (with_positions(events.select("member_id", "event_type", "ts", "seq"), bucket_seconds=bucket_seconds)
              .join(rule_totals(rules), "event_type")
              .select("model_id", "member_id", "ts", "pos", "points", F.lit(False).alias("_moment")))
    reached = routed.groupBy("model_id", "member_id").agg(F.min("pos").alias("_first"))
    asked = (moments.join(reached, "member_id").where("_first <= pos")
             .select("model_id", "member_id", "ts", "pos", F.lit(0).cast("long").alias("points"),
                     F.lit(True).alias("_moment")))
    totals = running_total(routed.union(asked), ["model_id", "member_id"], ["pos", "_moment"], "points",
                           "_total", time_bucket("ts", bucket_seconds))
    score = (F.lit(base).cast("long") + F.col("_total")).alias("score")
    return (totals.where("_moment").groupBy("member_id", "pos")
            .agg(F.array_sort(F.collect_list(F.struct("model_id", score))).alias("scores")))


def scene_alerts(events: DataFrame, scenes: Sequence[Scene], rules: DataFrame) -> DataFrame:
    """One row per match of a strict scene: `scene_id, member_id, start_ts, end_ts, scores`.

    Overlapping and identical matches are kept. `scores` is empty where none of
    the member's events had reached a model.
    """
    strict = resolvable_scenes(events, [sc for sc in scenes if sc.structure == "strict"])
    matches = materialize(strict_matches(events, strict, end_pos=True)
                          .select("scene_id", "member_id", "start_ts", "end_ts", F.col("end_pos").alias("pos")))
    moments = matches.select("member_id", F.col("end_ts").alias("ts"), "pos").distinct()
    scores = scores_at(moments, events, rules)
    none = F.array().cast(scores.schema["scores"].dataType)
    return (matches.join(scores, ["member_id", "pos"], "left")
            .select("scene_id", "member_id", "start_ts", "end_ts", F.coalesce("scores", none).alias("scores")))
