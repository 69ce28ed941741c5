"""Golden cases worked out by hand, including ties, repeats and bad input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from memberpulse.operators import scenes as ops
from memberpulse.operators import scoring
from memberpulse.sources.messages import decode_messages, reject_messages
from memberpulse.sources.scenes import compile_scenes
from tests.fixtures import at, events, rules, scenes, step


def naive(seconds: float):
    """The UTC wall time collected rows carry (the tests run with TZ=UTC)."""
    return at(seconds).replace(tzinfo=None)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_seed_case(spark):
    # Three events sharing one timestamp; seq breaks the tie.
    ev = events(spark, [("a", "login", 0, 1), ("a", "pay", 0, 2), ("b", "login", 0, 3)])
    seed = rules(spark).where(F.col("model_id").isin(1, 2))
    running = scoring.running_scores(ev, seed)
    assert _rows(running, "seq", "model_id", "score") == [
        (1, 1, 15), (1, 2, 11), (2, 1, 25), (3, 1, 15), (3, 2, 11)]
    latest = scoring.latest_scores(ev, seed)
    assert _rows(latest, "model_id", "member_id", "score") == [
        (1, "a", 25), (1, "b", 15), (2, "a", 11), (2, "b", 11)]
    sc = compile_scenes(scenes(spark, [(2, "strict", "scene", [
        step("login", times=0, unit="second", value=5),
        step("pay", times=0, unit="second", value=5)])]))
    hits = ops.strict_matches(ev, sc)
    assert _rows(hits, "scene_id", "member_id") == [(2, "a")]


def test_scoring_edge_case(spark):
    ev = events(spark, [("m", t, s, s) for t, s in
                        [("login", 1), ("error", 2), ("click", 3), ("view", 4), ("pay", 5),
                         ("error", 6)]])
    r = rules(spark)
    running = scoring.running_scores(ev, r)
    assert _rows(running.where("model_id = 3"), "seq", "score") == [
        (2, 3), (3, 6), (5, 10), (6, 3)]
    peaks = scoring.peak_scores(scoring.running_from_routed(scoring.route_to_models(ev, r)), 5)
    assert _rows(peaks, "model_id", "window_start", "score") == [
        (1, naive(0), 15), (1, naive(5), 25), (2, naive(0), 11), (3, naive(0), 6),
        (3, naive(5), 10)]
    latest = scoring.latest_scores(ev, r)
    assert _rows(latest, "model_id", "score") == [(1, 25), (2, 11), (3, 3)]
    all_models = scoring.all_model_running_scores(ev, r)
    assert [s for _, s in _rows(all_models.where("model_id = 3"), "seq", "score")] == [
        10, 3, 6, 6, 10, 3]
    life = scoring.lifetime_peak_and_latest(ev, r)
    assert _rows(life, "model_id", "peak_score", "latest_score", "events") == [
        (1, 25, 25, 2), (2, 11, 11, 1), (3, 10, 3, 4)]


def test_repeats_get_consecutive_scores(spark):
    ev = events(spark, [("m", "login", 1, 7), ("m", "login", 1, 7)])
    running = scoring.running_scores(ev, rules(spark).where("model_id = 1"))
    assert _rows(running, "score") == [(15,), (20,)]
    lists = scoring.score_lists_per_event(ev, rules(spark))
    assert sorted(len(r.scores) for r in lists.collect()) == [2, 2]


def _strict_hits(spark, rows):
    sc = compile_scenes(scenes(spark, [(2, "strict", "scene", [
        step("login", times=0, unit="second", value=5),
        step("pay", times=0, unit="second", value=5)])]))
    return ops.strict_matches(events(spark, rows), sc).count()


def test_strict_scene_edges(spark):
    assert _strict_hits(spark, [("a", "login", 0, 1), ("a", "pay", 4.999, 2)]) == 1
    assert _strict_hits(spark, [("a", "login", 0, 1), ("a", "pay", 5, 2)]) == 0
    assert _strict_hits(spark, [("a", "login", 0, 1), ("a", "view", 1, 2),
                                ("a", "pay", 2, 3)]) == 0
    assert _strict_hits(spark, [("a", "login", 0, 1), ("b", "view", 1, 2),
                                ("a", "pay", 2, 3)]) == 1
    assert _strict_hits(spark, [("a", "login", 0, 1), ("a", "login", 1, 2),
                                ("a", "pay", 2, 3)]) == 1
    assert _strict_hits(spark, [("a", "login", 0, 1), ("a", "pay", 1, 2),
                                ("a", "login", 2, 3), ("a", "pay", 3, 4)]) == 2
    assert _strict_hits(spark, [("a", "pay", 0, 1), ("a", "login", 0, 2)]) == 0


def test_counted_scene_positions(spark):
    types = ["login", "view", "login", "login", "pay", "view", "pay", "pay"]
    ev = events(spark, [("m", t, i, i) for i, t in enumerate(types, start=1)])
    table = scenes(spark, [
        (6, "counted", "scene", [step("login", times=2)]),
        (7, "counted", "scene", [step("login", times=2), step("pay", times=2)]),
        (8, "counted", "scene", [step("login", times=2), step("pay", times=2, adjacent=True)]),
    ])
    sc = compile_scenes(table)
    runs = ops.run_matches(ev, [s for s in sc if s.scene_id == 6])
    assert sorted(tuple(e.seq for e in r.events) for r in runs.collect()) == [(1, 3), (3, 4)]
    counts = ops.counted_match_starts(ev, [s for s in sc if s.scene_id == 7])
    assert counts.agg(F.sum("matches")).first()[0] == 4
    adj = ops.run_matches(ev, [s for s in sc if s.scene_id == 8])
    assert [tuple(e.seq for e in r.events) for r in adj.collect()] == [(3, 4, 5, 7)]


def test_absence_and_condition(spark):
    day = 86_400
    ev = events(spark, [("a", "login", 0, 1), ("a", "pay", day - 1, 2),
                        ("b", "login", 0, 3), ("b", "pay", day, 4),
                        ("c", "login", 10, 5, Decimal("600.00")), ("c", "view", 12, 6),
                        ("c", "pay", 20, 7, Decimal("600.00")),
                        ("d", "login", 10, 8), ("d", "view", 12, 9), ("d", "pay", 20, 10)])
    table = scenes(spark, [
        (10, "counted", "scene", [step("login", unit="day", value=1), step("pay", occurs=False)]),
        (12, "strict", "scene", [step("login", unit="second", value=30), step("view"),
                                 step("pay", condition="money >= 500")]),
    ])
    sc = compile_scenes(table)
    absent = ops.run_matches(ev, [s for s in sc if s.scene_id == 10])
    # as_of is the latest event (b's pay): a paid in time, c and d are not due yet.
    assert _rows(absent, "member_id") == [("b",)]
    cond = ops.strict_matches(ev, [s for s in sc if s.scene_id == 12])
    assert _rows(cond, "member_id") == [("c",)]


def test_bad_messages(spark):
    # Made-up topic records, some deliberately broken.
    values = [
        '{"table":"t","payload":{"member_id":"a","type":"login","created_time":1000}}',
        '{"table":"t","payload":{"member_id":7,"type":"pay","created_time":2000}}',
        '{"table":"t","payload":{"member_id":"a","type":"login"',
        "",
        None,
        '{"table":"t"}',
        '{"table":"t","payload":null}',
        '{"table":"t","payload":{"type":"login","created_time":1}}',
        '{"table":"t","payload":{"member_id":"a","created_time":1}}',
        '{"table":"t","payload":{"member_id":"a","type":"login","created_time":"x"}}',
        "[1, 2]",
    ]
    recs = spark.createDataFrame(
        [("topic", 0, i, at(0), v) for i, v in enumerate(values)],
        "topic string, kafka_partition int, kafka_offset long, kafka_time timestamp, "
        "value string")
    decoded = decode_messages(recs)
    assert _rows(decoded, "member_id", "event_type") == [("7", "pay"), ("a", "login")]
    rejects = reject_messages(recs)
    assert sorted(r.reason for r in rejects.collect()) == sorted([
        "bad_json", "bad_json", "bad_json", "no_payload", "no_payload", "no_member",
        "no_type", "no_time", "bad_json"])
