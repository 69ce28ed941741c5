"""Scores of many models are summed side by side, and become rows only after the events have been moved."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from memberpulse.operators import scoring, whole_members
from memberpulse.operators.ordered import BUCKET
from tests.oracle import spark_rows

MODELS = 70


@pytest.fixture()
def tables(spark):
    """Made-up events over five hours with exact repeats; every model scores one or two of seven types."""
    rows = [("m" if i % 3 else "n", f"t{i % 8}", i * 977 % 18_000, i) for i in range(60)]
    events = (spark.createDataFrame(rows + rows[:9], "member_id string, event_type string, s long, seq long")
              .withColumn("ts", F.timestamp_seconds("s")).drop("s"))
    rules = [(m, f"t{k % 7}", m % 5 - k) for m in range(MODELS) for k in (m, m + 3)]
    return events, spark.createDataFrame(rules, "model_id long, event_type string, points long")


@pytest.mark.parametrize("routing", ["by_type", "all"])
def test_more_models_than_one_group_holds(tables, routing):
    events, rules = tables
    points = {(r.model_id, r.event_type): r.points for r in rules.collect()}
    want, scores = Counter(), {}
    for e in sorted(events.collect(), key=lambda e: (e.ts, e.seq)):
        for m in range(MODELS):
            if routing == "all" or (m, e.event_type) in points:
                scores[m, e.member_id] = scores.get((m, e.member_id), 10) + points.get((m, e.event_type), 0)
                want[m, e.member_id, e.seq, scores[m, e.member_id]] += 1
    got = scoring.scored(events, rules, routing).select("model_id", "member_id", "seq", "score")
    assert spark_rows(got) == want
    for seconds in (10, 86_400):
        peaks = scoring.peak_scores(scoring.scored(events, rules, routing).drop(BUCKET), seconds)
        assert spark_rows(scoring.peaks_of(events, rules, seconds, routing)) == spark_rows(peaks)


@pytest.mark.parametrize("most", [0, 30, 20_000])
def test_busy_members_score_as_others_do(tables, monkeypatch, most):
    """All, one or none of the two members are spread over buckets of an hour."""
    events, rules = tables
    monkeypatch.setattr(whole_members, "MOST_EVENTS", most)
    vectors = scoring.score_vectors(events, rules)
    buckets = {r.member_id: r.n for r in vectors.groupBy("member_id").agg(F.count_distinct(BUCKET).alias("n")).collect()}
    assert [m for m in "mn" if buckets[m] > 1] == {0: ["m", "n"], 30: ["m"], 20_000: []}[most]
    want = scoring.running_from_routed(scoring.route_to_models(events, rules)).select("model_id", "member_id", "seq", "score")
    assert spark_rows(scoring.scored(events, rules).select(*want.columns)) == spark_rows(want)


@pytest.mark.parametrize("routing", ["by_type", "all"])
def test_no_row_a_model_is_moved(tables, routing):
    peaks = scoring.peaks_of(*tables, 10, routing)
    plan = peaks._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(member_id" in plan and not re.search(r"hashpartitioning\([^)]*model_id[^)]*member_id", plan)


@pytest.mark.parametrize("models", [5, MODELS])
def test_scores_of_an_event_are_listed_without_a_row_a_model(tables, models):
    events, rules = tables[0], tables[1].where(F.col("model_id") < models)
    lists = scoring.score_lists_per_event(events, rules)
    assert lists.count() == events.join(rules.select("event_type").distinct(), "event_type").count()
    assert lists.where("scores != array_sort(scores)").isEmpty()
    flat = lists.select("member_id", "seq", F.inline("scores")).select("model_id", "member_id", "seq", "score")
    assert spark_rows(flat) == spark_rows(scoring.scored(events, rules).select("model_id", "member_id", "seq", "score"))
    assert not re.search(r"hashpartitioning\([^)]*model_id[^)]*member_id", lists._jdf.queryExecution().executedPlan().toString())
