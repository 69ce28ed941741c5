"""Laws between queries, exactness of the skew-safe running total, and plan shape."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from memberpulse.operators.ordered import running_total
from memberpulse.operators import scoring
from memberpulse.plans import inputs, scene_queries, scoring_queries
from memberpulse.functions import time_bucket
from tests.conftest import data_dir
from tests.oracle import spark_rows

BASE = "sf0.001"


def test_score_lists_flatten_to_running_scores(spark):
    base = data_dir(BASE)
    lists = scoring_queries.score_lists_per_event(spark, base)
    flat = lists.select("member_id", "ts", "seq", F.inline("scores")).select(
        "model_id", "member_id", "ts", "seq", "score")
    assert spark_rows(flat) == spark_rows(scoring_queries.running_scores(spark, base))
    sorted_ok = lists.select(F.expr("scores = array_sort(scores)").alias("ok"))
    assert sorted_ok.where("not ok").count() == 0


def test_rejects_and_events_cover_every_row(spark):
    base = data_dir("odd")
    raw = spark.read.parquet(f"{base}/behavior_events.parquet").count()
    assert (scoring_queries.canonical_events(spark, base).count()
            + scoring_queries.validate_event_files(spark, base).count()) == raw
    recs = spark.read.parquet(f"{base}/raw_messages.parquet").count()
    assert (scoring_queries.decode_messages(spark, base).count()
            + scoring_queries.reject_messages(spark, base).count()) == recs


def test_hit_rows_match_hit_counts(spark):
    base = data_dir(BASE)
    rows = scene_queries.hit_rows_as_json(spark, base)
    parsed = rows.select(F.from_json("value", "member_id string, scene_id bigint").alias("h"))
    counts = parsed.groupBy("h.scene_id", "h.member_id").agg(F.count("*").alias("hits"))
    assert spark_rows(counts) == spark_rows(scene_queries.multi_scene_hits(spark, base))


def test_scene_funnel_ends_in_the_hits(spark):
    base = data_dir("sf0.01")
    funnel = scene_queries.scene_funnel(spark, base).collect()
    reached = {(r.scene_id, r.step): (r.attempts, r.members) for r in funnel}
    assert all(n <= m for (scene, step), now in reached.items() if step > 1
               for n, m in zip(now, reached[scene, step - 1]))
    last = {scene: max(s for i, s in reached if i == scene) for scene, _ in reached}
    hits = {r.scene_id: r.hits for r in scene_queries.multi_scene_hits(spark, base)
            .groupBy("scene_id").agg(F.sum("hits").alias("hits")).collect()}
    assert {i: reached[i, s][0] for i, s in last.items()} == {i: hits.get(i, 0) for i in last}
    # The first step needs no earlier event, so it is a plain count of events of its type.
    logins = inputs.events(spark, base).where("event_type = 'login'")
    assert reached[2, 1] == (logins.count(), logins.select("member_id").distinct().count())


def test_lifetime_peak_at_least_latest(spark):
    life = scoring_queries.lifetime_peak_and_latest(spark, data_dir(BASE))
    assert life.where("peak_score < latest_score").count() == 0


_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 600),
                           st.integers(0, 5), st.integers(-20, 20)), max_size=60)


@settings(max_examples=15, deadline=None)
@given(_rows)
def test_running_total_equals_plain_window(spark, rows):
    t0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    data = [(k, t0 + dt.timedelta(seconds=s), q, v) for k, s, q, v in rows]
    df = spark.createDataFrame(data, "k string, ts timestamp, seq long, v long")
    got = running_total(df, ["k"], ["ts", "seq"], "v", "total", time_bucket("ts", 7))
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("total", F.sum("v").over(w))
    # Rows tied on (ts, seq) share a multiset of totals, not an order.
    key = ["k", "ts", "seq"]

    def agg(d):
        return d.groupBy(*key).agg(F.sort_array(F.collect_list("total")).alias("t"))

    assert spark_rows(agg(got)) == spark_rows(agg(want))


def test_batch_plans_stay_in_the_jvm_and_broadcast_rules(spark):
    df = scoring_queries.peak_scores_5s(spark, data_dir(BASE))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "ingest_time" not in plan and "commodity_id" not in plan


def test_no_rules_give_no_scores(spark):
    events = inputs.events(spark, data_dir(BASE))
    rules = inputs.rules(spark, data_dir(BASE)).limit(0)
    for score in (scoring.running_scores, scoring.all_model_running_scores,
                  scoring.addressed_running_scores, scoring.score_lists_per_event,
                  scoring.latest_scores):
        assert score(events, rules).count() == 0
