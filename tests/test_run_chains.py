"""Counted scenes of several runs against an enumeration of every combination of runs."""

from __future__ import annotations

import random
from collections import Counter

from memberpulse.operators import scenes as ops
from memberpulse.operators import whole_members
from memberpulse.sources.scenes import compile_scenes
from tests.fixtures import events, scenes, step

S = {"unit": "second"}
SCENES = [
    (1, "counted", "scene", [step("a", value=40, **S), step("b", times=2), step("c")]),
    (2, "counted", "scene", [step("a", times=2, value=60, **S), step("a"), step("b", occurs=False), step("c")]),
    (3, "counted", "step", [step("a", value=9, **S), step("b", times=2, value=20, **S), step("c")]),
    (4, "counted", "step", [step("a", value=30, **S), step("c", occurs=False), step("b"), step("a", adjacent=True)]),
    (5, "counted", "scene", [step("a"), step("b"), step("b"), step("c", times=2)]),
    (6, "counted", "scene", [step("a", value=50, **S), step("b", times=2), step("c", occurs=False)]),
    (7, "counted", "step", [step("a", value=20, **S), step("b", value=15, **S), step("c", occurs=False)]),
    (8, "counted", "step", [step("a", times=2, value=25, **S), step("b", occurs=False)]),
    (9, "counted", "scene", [step("a", value=45, **S), step("b", adjacent=True), step("c"), step("a", adjacent=True)]),
    (10, "counted", "step", [step("a", value=25, **S), step("b")]),
    (11, "counted", "scene", [step("a", value=50, **S), step("b"), step("b", occurs=False), step("b")]),
    # What must not be done is also done.
    (12, "counted", "scene", [step("a"), step("b", occurs=False), step("b")]),
    (13, "counted", "scene", [step("a"), step("a", occurs=False), step("b")]),
    (14, "counted", "scene", [step("a", value=30, **S), step("a", occurs=False)]),
]


def chains(steps, scope, evs, as_of):
    """Number of matches among one member's ordered (type, second) events, by trying them all."""
    runs = [i for i, s in enumerate(steps) if s[1]]
    bound = steps[0][5] if scope == "scene" else None

    def clean(after, end, types):
        return not any(evs[p][0] in types for p in range(after + 1, end))

    def go(g, last, first_time):
        if g == len(runs):
            closing = {s[0] for s in steps[runs[-1] + 1:]}
            if not closing:
                return 1
            own = steps[runs[-1]][5]
            if scope == "step" and own is None:
                return 0
            deadline = first_time + bound if scope == "scene" else evs[last][1] + own
            return int(deadline <= as_of and not any(
                k in closing and t < deadline for k, t in evs[last + 1:]))
        kind, times, adjacent = steps[runs[g]][0], steps[runs[g]][3], steps[runs[g]][6]
        of_kind = [p for p, e in enumerate(evs) if e[0] == kind]
        total = 0
        for i in range(len(of_kind) - times + 1):
            start, end = of_kind[i], of_kind[i + times - 1]
            if g:
                gap = steps[runs[g - 1]][5] if scope == "step" else None
                between = {s[0] for s in steps[runs[g - 1] + 1:runs[g]]}
                if (start <= last or not clean(last, start, between) or (adjacent and start != last + 1)
                        or (gap is not None and evs[start][1] - evs[last][1] >= gap)):
                    continue
            begun = evs[start][1] if g == 0 else first_time
            if bound is None or evs[end][1] - begun < bound:
                total += go(g + 1, end, begun)
        return total

    return go(0, -1, None)


def test_every_combination_of_runs_is_counted(spark):
    pick = random.Random(5)
    members = {m: sorted((pick.randint(0, 150), seq, pick.choice("aabbccd")) for seq in range(n))
               for m, n in (("busy", 45), ("calm", 14), ("one", 1), ("other", 30))}
    rows = [(m, kind, sec, seq) for m, evs in members.items() for sec, seq, kind in evs]
    as_of = max(r[2] for r in rows)
    table = scenes(spark, SCENES)
    found = ops.hits_per_member(ops.hit_starts(events(spark, rows), compile_scenes(table), bucket_seconds=7))
    got = Counter({(r.scene_id, r.member_id): r.hits for r in found.collect()})
    want = Counter()
    for scene_id, _, scope, steps in SCENES:
        for member, evs in members.items():
            n = chains(steps, scope, [(kind, sec) for sec, _, kind in evs], as_of)
            if n:
                want[scene_id, member] = n
    assert {k[0] for k in want} == {s[0] for s in SCENES}
    assert got == want


def test_busy_members_have_the_same_matches(spark, monkeypatch):
    pick = random.Random(8)
    rows = [(m, pick.choice("aabbccd"), pick.randint(0, 150), seq)
            for m, n in (("busy", 60), ("calm", 14), ("one", 1), ("other", 30)) for seq in range(n)]
    table = compile_scenes(scenes(spark, [
        *SCENES, (20, "strict", "scene", [step("a", value=9, **S), step("b")]),
        (21, "strict", "step", [step("a", value=9, **S), step("a", value=4, **S), step("b")]),
        (22, "counted", "scene", [step("a", times=2, value=20, **S), step("b", times=2)]),
        (23, "counted", "scene", [step("a", times=2), step("b", occurs=False), step("c")]),
        (24, "counted", "scene", [step("a", times=2), step("b", times=3, adjacent=True)]),
        (25, "counted", "scene", [step("b", times=3, value=30, **S)]),
        (26, "counted", "scene", [step("a", times=2, value=30, **S), step("c", occurs=False)])]))
    found = []
    for most in (1_000, 20, 0):
        monkeypatch.setattr(whole_members, "MOST_EVENTS", most)
        starts = ops.hit_starts(events(spark, rows), table, bucket_seconds=7)
        found.append(Counter(tuple(r) for r in starts.collect()))
    assert {r[0] for r in found[0]} >= set(range(20, 27))
    assert found[0] == found[1] == found[2]


def test_events_of_ordinary_members_are_moved_once(spark):
    table = compile_scenes(scenes(spark, [(1, "counted", "scene", [step("a", times=2, value=40, **S), step("b", times=2)])]))
    starts = ops.counted_match_starts(events(spark, [("m", "a", 1, 1), ("m", "b", 2, 2)]), table)
    plan = starts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_scenes_without_events_or_definitions(spark):
    table = compile_scenes(scenes(spark, SCENES))
    assert ops.hit_starts(events(spark, []), table).count() == 0
    assert ops.hit_starts(events(spark, [("m", "a", 1, 1)]), []).count() == 0


def test_a_condition_that_does_not_fit_stops_only_its_own_scene(spark):
    table = scenes(spark, [
        (1, "strict", "scene", [step("a"), step("b")]),
        (2, "strict", "scene", [step("a", condition="no_such_column > 1"), step("b")]),
        (3, "strict", "scene", [step("a", condition="money >"), step("b")]),
        (4, "strict", "scene", [step("a", condition="money is null"), step("b")])])
    rows = events(spark, [("m", "a", 1, 1), ("m", "b", 2, 2)])
    assert sorted(r.scene_id for r in ops.hit_starts(rows, compile_scenes(table)).collect()) == [1, 4]
