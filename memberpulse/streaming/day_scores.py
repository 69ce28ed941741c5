"""Running scores and peaks of a stream whose events arrive in any order, however busy a member is.

A score is the base, the points of all earlier days and those of its own day so
far. Each micro-batch adds its events to an event table and scores anew the days
of those members that it has events for, from zero. Readers add what the days
before gave. So an event that comes late corrects all later scores without
touching them, no event is ever too late, and nothing waits for later input.

Within a day the scores are running totals that spread a busy member over
tasks. The results are tables of changes: for each member and day the newest
batch holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberpulse.functions import time_bucket, ts_micros
from memberpulse.operators import scoring
from memberpulse.operators.ordered import DEFAULT_BUCKET_SECONDS, running_total
from memberpulse.operators.scoring import BASE_SCORE, unknown_model_events
from memberpulse.sources import changes
from memberpulse.streaming.records import read_decoded_before, save_decoded

DAY_SECONDS = 86_400
GROUP = ["member_id", "day"]
# Rows hold the points in several models side by side; null where an event does not go to a model.
_KEY = "member_id string, day long, models array<long>"
TOTALS = f"{_KEY}, points array<long>"
SCORES = f"{_KEY}, ts timestamp, seq long, points array<long>"
PEAKS = f"{_KEY}, window_start timestamp, window_end timestamp, points array<long>"


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", F.floor(ts_micros("ts") / (DAY_SECONDS * 1_000_000)).cast("long"))


def _scores_within_days(events: DataFrame, rules: DataFrame, routing: str, window_seconds: int | None) -> DataFrame:
    """Points since the day began after each event, or their largest value in each window."""
    if routing != "addressed":
        vectors = scoring.score_vectors(events, rules, routing, tuple(GROUP))
        if window_seconds is not None:
            return scoring.vector_peaks(vectors, rules, window_seconds, tuple(GROUP))
        points = [F.when(F.get("points", F.lit(i)).isNotNull(), scoring.reached(F.lit(i))) for i in range(scoring.MODELS_A_GROUP)]
        return vectors.select(*GROUP, "models", "ts", "seq", F.array(*points).alias("points"))
    key, place = ["model_id", *GROUP], ["ts", "seq"]
    summed = running_total(_with_day(scoring.addressed_rule_lookup(events, rules)), key, place, "points", "upto",
                           time_bucket("ts", DEFAULT_BUCKET_SECONDS))
    if window_seconds is not None:
        place = ["w.start AS window_start", "w.end AS window_end"]
        summed = summed.groupBy(*key, F.window("ts", f"{window_seconds} seconds").alias("w")).agg(F.max("upto").alias("upto"))
    return summed.selectExpr(*GROUP, "array(model_id) AS models", *place, "array(upto) AS points")


def _day_totals(events: DataFrame, rules: DataFrame, routing: str) -> DataFrame:
    """Points of each whole day."""
    if routing != "addressed":
        return scoring.vector_sums(events, rules, routing, tuple(GROUP))
    return (_with_day(scoring.addressed_rule_lookup(events, rules)).groupBy("model_id", *GROUP).agg(F.sum("points").alias("points"))
            .selectExpr(*GROUP, "array(model_id) AS models", "array(points) AS points"))


def start_day_scores(arrivals: DataFrame, rules: DataFrame, out: str, landed: str, quarantine: str, checkpoint: str,
                     routing: str = "by_type", window_seconds: int | None = None, save: Callable = save_decoded,
                     available_now: bool = True) -> StreamingQuery:
    """Score a stream; `read_day_scores(out)` has the scores so far.

    With `window_seconds`, a divisor of a day, only the peak of each window is
    kept. `save` splits arriving rows: `save_decoded` takes topic records,
    `save_events` landed event rows. Events are kept at `landed`, unusable rows at
    `quarantine`, events that name no known model at `quarantine/unknown_model`.
    """
    if window_seconds is not None and DAY_SECONDS % window_seconds:
        raise ValueError(f"{window_seconds} seconds do not divide a day")
    spark = arrivals.sparkSession

    def score(batch: DataFrame, batch_id: int) -> None:
        save(batch, batch_id, landed, f"{quarantine}/unusable")
        new = _with_day(spark.read.parquet(f"{landed}/batch={batch_id}"))
        if routing == "addressed":
            changes.write(unknown_model_events(new, rules), f"{quarantine}/unknown_model", batch_id)
        earliest = new.agg(F.min("day")).first()[0]
        if earliest is None:
            return
        events = new
        if batch_id:
            # Only events that came before are looked up; the new ones are on changed days anyway.
            first = F.timestamp_seconds(F.lit(earliest * DAY_SECONDS))
            before = _with_day(read_decoded_before(spark, landed, batch_id).where(F.col("ts") >= first))
            events = new.unionByName(before.join(new.select(*GROUP).distinct(), GROUP, "left_semi"))
        changes.write(_scores_within_days(events, rules, routing, window_seconds), f"{out}/scores", batch_id)
        changes.write(_day_totals(events, rules, routing), f"{out}/totals", batch_id)

    changes.create(spark, f"{out}/scores", PEAKS if window_seconds else SCORES)
    changes.create(spark, f"{out}/totals", TOTALS)
    writer = arrivals.writeStream.foreachBatch(score).option("checkpointLocation", f"{checkpoint}/arrivals")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_day_scores(spark: SparkSession, out: str, peaks: bool = False, base: int = BASE_SCORE) -> DataFrame:
    """Scores after each event, or the peak of each window, as of the last finished micro-batch.

    A day's totals are written after its scores, in the same batch. So the few
    totals tell which scores hold, and these are moved once.
    """
    first = F.col("models")[0].alias("_first")  # The first of a row's models stands for all of them.
    days = Window.partitionBy("member_id", "_first").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(F.get("points", F.lit(i))).over(days), F.lit(0)) for i in range(scoring.MODELS_A_GROUP)]
    before = (changes.read_newest(spark, f"{out}/totals", TOTALS, GROUP).select(*GROUP, "batch", first, "points")
              .select(*GROUP, "batch", "_first", F.array(*sums).alias("before")))
    scores = changes.read_all(spark, f"{out}/scores", PEAKS if peaks else SCORES).select("*", first)
    place = ["window_start", "window_end"] if peaks else ["ts", "seq"]
    score = F.get("before", F.col("_i")) + F.col("_value") + base
    return scoring.one_row_a_model(scores.join(before, [*GROUP, "batch", "_first"]), ["member_id", *place], score).drop("points")
