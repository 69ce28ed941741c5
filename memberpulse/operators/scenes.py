"""Scene detection: strict sequences and counted runs, exact and skew-safe.

Members whose events fit in one task are matched there (`whole_members`). What
follows is for busy members, and for scenes of more runs.

Every event gets its 1-based position in its member's `(ts, seq)` order
(`with_positions`, computed without sorting a whole member in one task).
Positions and per-step ranks turn "next event", "n-th next event of this
type" and "first event of type X after p" into equi-joins and groups on
`(scene, member, position)`, which spread a hot member over all tasks.

* Strict scenes: each event is tagged with the (scene, step) pairs it can
  fill and sent to the group of the match that would start `step` positions
  earlier; a group holds at most k rows and is a match when all k are there.
* Counted scenes: runs of n successive step events are found by a join on
  rank + n - 1; matches are counted per first run by prefix counts (as-of
  lookups done as running totals), never by enumerating pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberpulse.functions import time_bucket, ts_micros
from memberpulse.operators import whole_members
from memberpulse.operators.materialize import materialize
from memberpulse.operators.ordered import DEFAULT_BUCKET_SECONDS, running_total, with_positions
from memberpulse.operators.run_chains import chain_starts
from memberpulse.sources.scenes import Scene

_log = logging.getLogger(__name__)

# Hits of one member and scene that one task writes in a row.
HITS_A_PART = 100_000

MATCH_COLUMNS = ["scene_id", "member_id", "start_ts", "end_ts", "events"]


def _tags(pairs: Sequence[tuple[int, int, Column]]) -> Column:
    """Array of (scene_id, step) structs whose step predicate the event meets."""
    if not pairs:
        return F.array().cast("array<struct<scene_id:bigint,step:int>>")
    items = [F.when(pred, F.struct(F.lit(sid).cast("long").alias("scene_id"),
                                   F.lit(i).cast("int").alias("step")))
             for sid, i, pred in pairs]
    return F.filter(F.array(*items), lambda t: t.isNotNull())


def _by_scene(scenes: Sequence[Scene], build) -> Column:
    """CASE over scene_id of a per-scene expression (false for other scenes)."""
    expr = None
    for sc in scenes:
        cond = F.col("scene_id") == F.lit(sc.scene_id)
        value = build(sc)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.coalesce(expr, F.lit(False)) if expr is not None else F.lit(False)


def _span(later: Column, earlier: Column) -> Column:
    return ts_micros(later) - ts_micros(earlier)


# ---------------------------------------------------------------- strict scenes


def strict_matches(events: DataFrame, scenes: Sequence[Scene], carry: Sequence[str] = (),
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS, end_pos: bool = False) -> DataFrame:
    """All matches of the strict scenes, overlaps and identical rows kept.

    A match of k steps is k consecutive events of one member whose i-th event
    meets step i. Scene scope: last ts minus first ts is below the first
    step's bound. Step scope: each gap is below the earlier step's bound.
    `carry` names event columns reported for the first matched event;
    `end_pos` adds the last one's position among the member's events.
    """
    strict = [s for s in scenes if s.structure == "strict"]
    grouped = _strict_attempts(events, strict, carry, bucket_seconds)

    def accept(sc: Scene) -> Column:
        return (F.col("_n") == len(sc.steps)) & (steps_reached(sc) == len(sc.steps))

    matched = grouped.where(_by_scene(strict, accept))
    out = [F.col("scene_id"), F.col("member_id"),
           F.col("events")[0]["ts"].alias("start_ts"),
           F.element_at("events", -1)["ts"].alias("end_ts"), F.col("events")]
    out += [F.col("_first")[c].alias(c) for c in carry]
    if end_pos:
        out.append((F.col("_start") + F.size("events") - 1).alias("end_pos"))
    return matched.select(*out)


def _strict_attempts(events: DataFrame, strict: Sequence[Scene], carry: Sequence[str],
                     bucket_seconds: int) -> DataFrame:
    """Per scene and position where a match could start: the events that fit its steps from there."""
    ordinary, busy = whole_members.split_by_size(events)
    placed = whole_members.PlacedEvents(ordinary, strict, carry)
    attempts = whole_members.strict_attempts(placed, strict, carry)
    return attempts if busy is None else attempts.unionByName(_spread_attempts(busy, strict, carry, bucket_seconds))


def _spread_attempts(events: DataFrame, strict: Sequence[Scene], carry: Sequence[str],
                     bucket_seconds: int) -> DataFrame:
    """The attempts of busy members, whose events go to the group of the match that they may belong to."""
    pairs = [(sc.scene_id, i, st.predicate()) for sc in strict for i, st in enumerate(sc.steps)]
    tagged = events.select("member_id", "ts", "seq", *carry, _tags(pairs).alias("_tags"))
    positioned = with_positions(tagged, bucket_seconds=bucket_seconds)
    rows = (positioned.where(F.size("_tags") > 0)
            .select("member_id", "pos", "ts", "seq", *carry, F.explode("_tags").alias("_t"))
            .select(F.col("_t.scene_id").alias("scene_id"), "member_id",
                    (F.col("pos") - F.col("_t.step")).alias("_start"),
                    (F.col("_t.step") + 1).alias("step"), "seq", "ts", *carry))
    aggs = [F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_list(F.struct("step", "seq", "ts"))).alias("events")]
    if carry:
        first = F.when(F.col("step") == 1, F.struct(*carry))
        aggs.append(F.first(first, ignorenulls=True).alias("_first"))
    return rows.groupBy("scene_id", "member_id", "_start").agg(*aggs)


def steps_reached(sc: Scene) -> Column:
    """How many first steps of a strict scene the ordered `events` of an attempt fill within its bounds."""
    ev = F.col("events")
    reached = F.lit(0)
    for i, st in reversed(list(enumerate(sc.steps))):
        fits = F.get(ev, F.lit(i))["step"] == i + 1
        earlier, limit = (0, sc.bound) if sc.time_scope == "scene" else (i - 1, sc.steps[i - 1].bound)
        if i and limit is not None:
            fits = fits & (_span(F.get(ev, F.lit(i))["ts"], F.get(ev, F.lit(earlier))["ts"]) < limit)
        reached = F.when(fits, F.greatest(F.lit(i + 1), reached)).otherwise(i)
    return reached


def scene_funnel(events: DataFrame, scenes: Sequence[Scene],
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Attempts at each strict scene that reach each step, and the members who made them.

    One row per scene and step, also where nothing gets there.
    """
    strict = [s for s in scenes if s.structure == "strict"]
    all_steps = events.sparkSession.createDataFrame(
        [(sc.scene_id, i + 1) for sc in strict for i in range(len(sc.steps))], "scene_id long, step int")
    reached = F.coalesce(*[F.when(F.col("scene_id") == sc.scene_id, steps_reached(sc)) for sc in strict],
                         F.lit(0))
    # Summed per member and depth first, so a member's attempts are few rows from there on.
    depths = (_strict_attempts(events, strict, (), bucket_seconds)
              .select("scene_id", "member_id", reached.alias("_depth")).where("_depth > 0")
              .groupBy("scene_id", "member_id", "_depth").agg(F.count(F.lit(1)).alias("_n")))
    per_member = (depths.select("scene_id", "member_id", "_n",
                                F.explode(F.sequence(F.lit(1), "_depth")).alias("step"))
                  .groupBy("scene_id", "step", "member_id").agg(F.sum("_n").alias("_n")))
    counts = per_member.groupBy("scene_id", "step").agg(
        F.sum("_n").alias("attempts"), F.count(F.lit(1)).alias("members"))
    return all_steps.join(counts, ["scene_id", "step"], "left").fillna(0, ["attempts", "members"])


def match_detail(matches: DataFrame) -> DataFrame:
    """Strict matches with their first event's own columns and the event count."""
    return matches.select("scene_id", "member_id", "start_ts", "end_ts",
                          F.col("events")[0]["seq"].alias("first_seq"),
                          "tenant_id", "channel", "device", "money",
                          F.size("events").alias("n_events"))


# ---------------------------------------------------------------- counted scenes


def _counted_rows(events: DataFrame, scenes: Sequence[Scene], bucket_seconds: int) -> DataFrame:
    """Step rows of counted scenes: one per (event, scene step it meets), with pos."""
    pairs = [(sc.scene_id, i, st.predicate()) for sc in scenes for i, st in enumerate(sc.steps)]
    tagged = events.select("member_id", "ts", "seq", _tags(pairs).alias("_tags"))
    positioned = with_positions(tagged, bucket_seconds=bucket_seconds)
    return (positioned.where(F.size("_tags") > 0)
            .select("member_id", "pos", "ts", "seq", F.explode("_tags").alias("_t"))
            .select(F.col("_t.scene_id").alias("scene_id"), F.col("_t.step").alias("step"),
                    "member_id", "pos", "ts", "seq"))


def _step_value(scenes: Sequence[Scene], value, default=None) -> Column:
    """CASE over (scene_id, step) of a per-step literal."""
    expr = None
    for sc in scenes:
        for i, st in enumerate(sc.steps):
            v = value(sc, i, st)
            if v is None:
                continue
            cond = (F.col("scene_id") == F.lit(sc.scene_id)) & (F.col("step") == F.lit(i))
            expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def counted_runs(events: DataFrame, scenes: Sequence[Scene],
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Runs of the occurring steps of counted scenes, and the ranked step rows.

    A step of times n has one run per step event with n - 1 further step
    events after it (other events may lie between). Each run row carries its
    start and end (pos, ts) and `seg`, the number of the scene's "did not"
    events at or before its start and its end. Also returns the ranked step
    rows and the "did not" event rows (`marks`, numbered by `seg`).
    """
    counted = [s for s in scenes if s.structure == "counted"]
    rows = _counted_rows(events, counted, bucket_seconds)
    absent = F.coalesce(_step_value(counted, lambda sc, i, st: (not st.occurs) or None),
                        F.lit(False))
    rows = rows.withColumn("_absent", absent)
    # seg: how many "did not" events of the scene lie at or before this position.
    with_seg = materialize(running_total(rows, ["scene_id", "member_id"], ["pos"],
                                         F.col("_absent").cast("long"), "seg",
                                         time_bucket("ts", bucket_seconds)))
    steps = with_seg.where(~F.col("_absent")).drop("_absent")
    ranked = materialize(running_total(steps, ["scene_id", "step", "member_id"], ["pos"],
                                       F.lit(1).cast("long"), "rank",
                                       time_bucket("ts", bucket_seconds)))
    times = _step_value(counted, lambda sc, i, st: st.times if st.occurs else None)
    starts = ranked.withColumn("_end_rank", F.col("rank") + times - 1)
    ends = ranked.select("scene_id", "step", "member_id", F.col("rank").alias("_end_rank"),
                         F.col("pos").alias("end_pos"), F.col("ts").alias("end_ts"),
                         F.col("seg").alias("end_seg"))
    runs = materialize(starts.join(ends, ["scene_id", "step", "member_id", "_end_rank"])
                       .select("scene_id", "step", "member_id", "rank",
                               F.col("pos").alias("start_pos"), F.col("ts").alias("start_ts"),
                               F.col("seg").alias("start_seg"), "end_pos", "end_ts", "end_seg"))
    marks = with_seg.where(F.col("_absent")).select(
        "scene_id", "step", "member_id", "pos", "ts", "seg")
    return runs, ranked.drop("_end_rank"), marks


def _shape(sc: Scene) -> str:
    """How a counted scene is matched; `chain` covers all that the others do not."""
    occ = [i for i, st in enumerate(sc.steps) if st.occurs]
    done = {t for st in sc.steps if st.occurs for t in st.types}
    if any(done & set(st.types) for st in sc.steps if not st.occurs):
        return "chain"  # one event may be both: what is done, and what must not be done between
    trailing = not sc.steps[-1].occurs
    if len(occ) > 2 or (trailing and len(occ) == 2) or (
            sc.time_scope == "step" and (trailing or len(occ) == 2)):
        return "chain"
    if len(occ) == 1:
        return "absence" if not sc.steps[-1].occurs else "single"
    return "adjacent" if sc.steps[occ[1]].adjacent else "pair"


def _second_step(sc: Scene) -> int:
    return [i for i, st in enumerate(sc.steps) if st.occurs][1]


def _scene_value(scenes: Sequence[Scene], value) -> Column:
    """CASE over scene_id of a per-scene literal (null when the value is None)."""
    expr = None
    for sc in scenes:
        v = value(sc)
        if v is None:
            continue
        cond = F.col("scene_id") == F.lit(sc.scene_id)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr if expr is not None else F.lit(None).cast("long")


def _within_bound(scenes: Sequence[Scene], end: Column, start: Column) -> Column:
    bound = _scene_value(scenes, lambda sc: sc.bound)
    return bound.isNull() | (_span(end, start) < bound)


def _ids(scenes: Sequence[Scene]) -> list[int]:
    return [sc.scene_id for sc in scenes]


def _first_runs(runs: DataFrame, scenes: Sequence[Scene]) -> DataFrame:
    return runs.where(F.col("scene_id").isin(_ids(scenes)) & (F.col("step") == 0))


def _second_runs(runs: DataFrame, scenes: Sequence[Scene]) -> DataFrame:
    second = _scene_value(scenes, _second_step)
    return runs.where(F.col("scene_id").isin(_ids(scenes)) & (F.col("step") == second))


def single_run_matches(runs: DataFrame, scenes: Sequence[Scene]) -> DataFrame:
    """One-step counted scenes: every run within the bound is a match."""
    q = _first_runs(runs, scenes)
    return q.where(_within_bound(scenes, F.col("end_ts"), F.col("start_ts")))


def absence_matches(runs: DataFrame, marks: DataFrame, scenes: Sequence[Scene],
                    as_of) -> DataFrame:
    """Runs not followed by a "did not" event before start + bound.

    The next "did not" event after a run's end is the one numbered
    `end_seg + 1`, an equi-join. A match is only final once its deadline is at
    or before `as_of`.
    """
    q = _first_runs(runs, scenes)
    bound = _scene_value(scenes, lambda sc: sc.bound)
    nxt = marks.select("scene_id", "member_id", F.col("seg").alias("_next_seg"),
                       F.col("ts").alias("_next_ts"))
    deadline = F.timestamp_micros(ts_micros("start_ts") + bound)
    j = (q.withColumn("_next_seg", F.col("end_seg") + 1)
         .join(nxt, ["scene_id", "member_id", "_next_seg"], "left")
         .withColumn("deadline", deadline))
    keep = ((F.col("_next_ts").isNull() | (F.col("_next_ts") >= F.col("deadline")))
            & (F.col("deadline") <= F.lit(as_of))
            & _within_bound(scenes, F.col("end_ts"), F.col("start_ts")))
    return j.where(keep).drop("_next_seg", "_next_ts")


def adjacent_pairs(runs: DataFrame, scenes: Sequence[Scene]) -> DataFrame:
    """Two-step scenes whose second run starts at the very next event."""
    q = _first_runs(runs, scenes)
    r = _second_runs(runs, scenes).select(
        "scene_id", "member_id", F.col("step").alias("r_step"), F.col("rank").alias("r_rank"),
        F.col("start_pos").alias("_r_start"), F.col("end_ts").alias("r_end_ts"))
    j = q.join(r, (q.scene_id == r.scene_id) & (q.member_id == r.member_id)
               & (r._r_start == q.end_pos + 1))
    j = j.select(q["*"], "r_step", "r_rank", "r_end_ts")
    return j.where(_within_bound(scenes, F.col("r_end_ts"), F.col("start_ts")))


def pair_counts(runs: DataFrame, scenes: Sequence[Scene],
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Two-step scenes: per first run q, how many second runs r complete it.

    r qualifies when it starts after q ends, with no "did not" event between
    (same `seg`), and, when bounded, r ends before q.start + bound. Within one
    seg the r runs in rank order have increasing starts and non-decreasing
    ends, so the qualifying r form a range: count = (#r ending before the
    bound) - (#r starting at or before q's end), both prefix counts computed
    as running totals over q and r rows merged in order.
    """
    keys = ["scene_id", "member_id", "_seg"]
    q = _first_runs(runs, scenes).select(
        "scene_id", "member_id", F.col("rank").alias("_q"), "start_ts", "end_pos", "end_ts",
        F.col("end_seg").alias("_seg"))
    r = _second_runs(runs, scenes).select(
        "scene_id", "member_id", F.col("start_seg").alias("_seg"), "start_pos", "start_ts",
        "end_ts")
    bound = _scene_value(scenes, lambda sc: sc.bound)
    # a: second runs starting at or before q's end (runs sort before q at a tie).
    a_rows = r.select(*keys, F.col("start_pos").alias("_o"), F.lit(0).alias("_k"),
                      F.col("start_ts").alias("_t"), F.lit(1).cast("long").alias("_v"),
                      F.lit(None).cast("long").alias("_q")).unionByName(
        q.select(*keys, F.col("end_pos").alias("_o"), F.lit(1).alias("_k"),
                 F.col("end_ts").alias("_t"), F.lit(0).cast("long").alias("_v"), "_q"))
    a = (running_total(a_rows, keys, ["_o", "_k"], "_v", "_a", time_bucket("_t", bucket_seconds))
         .where(F.col("_k") == 1).select("scene_id", "member_id", "_q", "_a"))
    # b: second runs ending strictly before q.start + bound (q sorts first at a tie).
    limit = F.timestamp_micros(ts_micros("start_ts") + bound)
    bounded_q = q.where(bound.isNotNull())
    b_rows = bounded_q.select(*keys, limit.alias("_t"), F.lit(0).alias("_k"),
                              F.lit(0).cast("long").alias("_v"), "_q").unionByName(
        r.join(bounded_q.select("scene_id").distinct(), "scene_id", "left_semi")
        .select(*keys, F.col("end_ts").alias("_t"), F.lit(1).alias("_k"),
                F.lit(1).cast("long").alias("_v"), F.lit(None).cast("long").alias("_q")))
    b_bounded = (running_total(b_rows, keys, ["_t", "_k"], "_v", "_b",
                               time_bucket("_t", bucket_seconds))
                 .where(F.col("_k") == 0).select("scene_id", "member_id", "_q", "_b"))
    seg_totals = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("_all"))
    b_open = (q.where(bound.isNull()).join(seg_totals, keys, "left")
              .select("scene_id", "member_id", "_q",
                      F.coalesce(F.col("_all"), F.lit(0)).cast("long").alias("_b")))
    b = b_bounded.unionByName(b_open)
    counted = (q.join(a, ["scene_id", "member_id", "_q"])
               .join(b, ["scene_id", "member_id", "_q"])
               .select("scene_id", "member_id", "start_ts",
                       F.greatest(F.col("_b") - F.col("_a"), F.lit(0)).alias("matches")))
    return counted.where(F.col("matches") > 0)


def _shapes(scenes: Sequence[Scene]) -> dict[str, list[Scene]]:
    out: dict[str, list[Scene]] = {}
    for sc in scenes:
        if sc.structure == "counted":
            out.setdefault(_shape(sc), []).append(sc)
    return out


def counted_match_starts(events: DataFrame, scenes: Sequence[Scene], as_of=None,
                         bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Counted-scene matches per first run: scene_id, member_id, start_ts, matches."""
    shapes = _shapes(scenes)
    if not shapes:
        return _empty_starts(events)
    chains = shapes.pop("chain", [])
    if as_of is None and any(not sc.steps[-1].occurs for sc in scenes):
        as_of = latest_event_time(events)
    parts = []
    if chains:
        parts.append(chain_starts(events, chains, as_of, bucket_seconds))
    if shapes:
        ordinary, busy = whole_members.split_by_size(events)
        one_run = [sc for shape in ("single", "absence") for sc in shapes.get(shape, [])]
        two_runs = [sc for shape in ("adjacent", "pair") for sc in shapes.get(shape, [])]
        placed = whole_members.PlacedEvents(ordinary, [*one_run, *two_runs])
        if one_run:
            parts.append(whole_members.one_run_starts(placed, one_run, as_of))
        if two_runs:
            parts.append(whole_members.two_run_starts(placed, two_runs))
        if busy is not None:
            parts += _spread_starts(busy, shapes, as_of, bucket_seconds)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _spread_starts(events: DataFrame, shapes: dict[str, list[Scene]], as_of, bucket_seconds: int) -> list[DataFrame]:
    """Matches per first run of busy members, for each shape of scene with up to two runs."""
    parts = []
    runs, _, marks = counted_runs(events, [sc for group in shapes.values() for sc in group], bucket_seconds)
    one = F.lit(1).cast("long").alias("matches")
    if "single" in shapes:
        parts.append(single_run_matches(runs, shapes["single"])
                     .select("scene_id", "member_id", "start_ts", one))
    if "absence" in shapes:
        parts.append(absence_matches(runs, marks, shapes["absence"], as_of)
                     .select("scene_id", "member_id", "start_ts", one))
    if "adjacent" in shapes:
        parts.append(adjacent_pairs(runs, shapes["adjacent"])
                     .select("scene_id", "member_id", "start_ts", one))
    if "pair" in shapes:
        parts.append(pair_counts(runs, shapes["pair"], bucket_seconds))
    return parts


def _empty_starts(events: DataFrame) -> DataFrame:
    return events.select(F.lit(None).cast("long").alias("scene_id"), "member_id",
                         F.col("ts").alias("start_ts"),
                         F.lit(None).cast("long").alias("matches")).where(F.lit(False))


def latest_event_time(events: DataFrame):
    """Largest event time of the frame (one scalar), the default `as_of`."""
    return events.agg(F.max("ts")).first()[0]


def _run_events(matches: DataFrame, ranked: DataFrame, key: Sequence[str],
                 parts: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Attach the matched events of each match's runs as an ordered `events` array.

    `parts` lists (step column, first-rank column, run length) per run. Each
    run is expanded to its ranks and joined back to the ranked step rows; the
    group per match is bounded by the scene's run lengths.
    """
    def tag(step: str):
        return lambda x: F.struct(F.col(step).alias("step"), x.alias("rank"))

    items = [F.transform(F.sequence(F.col(rank), F.col(rank) + n - 1), tag(step))
             for step, rank, n in parts]
    exploded = matches.select(*key, F.explode(F.flatten(F.array(*items))).alias("_e"))
    exploded = exploded.select(*key, F.col("_e.step").alias("step"),
                               F.col("_e.rank").alias("_erank"))
    joined = exploded.join(ranked.select("scene_id", "step", "member_id",
                                         F.col("rank").alias("_erank"), "pos", "seq", "ts"),
                           ["scene_id", "step", "member_id", "_erank"])
    ev = F.array_sort(F.collect_list(F.struct("pos", (F.col("step") + 1).alias("step"),
                                              "seq", "ts")))
    grouped = joined.groupBy(*key).agg(ev.alias("_ev"))
    return grouped.select(*key, F.transform("_ev", lambda e: F.struct(
        e["step"].cast("int").alias("step"), e["seq"].alias("seq"), e["ts"].alias("ts")))
        .alias("events"))


def run_matches(events: DataFrame, scenes: Sequence[Scene], as_of=None,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Matches with their events for counted scenes of one run, an adjacent
    pair of runs, or one run then a "did not" step.

    Output: scene_id, member_id, start_ts, end_ts (or deadline for "did not"
    scenes), events.
    """
    shapes = _shapes(scenes)
    counted = [sc for group in shapes.values() for sc in group]
    if not counted:
        return events.select(F.lit(None).cast("long").alias("scene_id"), "member_id",
                             F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"),
                             F.array().cast("array<struct<step:int,seq:bigint,ts:timestamp>>")
                             .alias("events")).where(F.lit(False))
    runs, ranked, marks = counted_runs(events, counted, bucket_seconds)

    def n_of(step_col: str) -> Column:
        expr = None
        for sc in counted:
            for i, st in enumerate(sc.steps):
                if st.occurs:
                    cond = (F.col("scene_id") == sc.scene_id) & (F.col(step_col) == i)
                    expr = (F.when(cond, F.lit(st.times)) if expr is None
                            else expr.when(cond, F.lit(st.times)))
        return expr

    key = ["scene_id", "member_id", "rank"]
    out = []
    for shape, group in shapes.items():
        if shape in ("pair", "chain"):
            raise NotImplementedError("matches of runs that need not be adjacent are counted, not listed")
        if shape == "single":
            m = single_run_matches(runs, group).withColumn("_n", n_of("step"))
            ev = _run_events(m, ranked, key, [("step", "rank", F.col("_n"))])
            out.append(m.join(ev, key).select(*MATCH_COLUMNS))
        elif shape == "absence":
            if as_of is None:
                as_of = latest_event_time(events)
            m = absence_matches(runs, marks, group, as_of).withColumn("_n", n_of("step"))
            ev = _run_events(m, ranked, key, [("step", "rank", F.col("_n"))])
            out.append(m.join(ev, key).select("scene_id", "member_id", "start_ts",
                                              "deadline", "events"))
        else:
            m = (adjacent_pairs(runs, group).withColumn("_n", n_of("step"))
                 .withColumn("_rn", n_of("r_step")))
            ev = _run_events(m, ranked, key, [("step", "rank", F.col("_n")),
                                              ("r_step", "r_rank", F.col("_rn"))])
            out.append(m.join(ev, key).select("scene_id", "member_id", "start_ts",
                                              F.col("r_end_ts").alias("end_ts"), "events"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def resolvable_scenes(events: DataFrame, scenes: Sequence[Scene]) -> list[Scene]:
    """The scenes whose conditions can be read on these events; the others are logged and left out."""
    good = []
    for sc in scenes:
        try:
            if any(condition for st in sc.steps for _, condition in st.alternatives):
                events.select(*[st.predicate() for st in sc.steps])
            good.append(sc)
        except (AnalysisException, ParseException) as error:
            _log.warning("scene %s is not evaluated: %s", sc.scene_id, error)
    return good


def hit_starts(events: DataFrame, scenes: Sequence[Scene], as_of=None,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Hits of all scenes as (scene_id, member_id, start_ts, hits) rows.

    Strict matches give one row each; counted scenes give one row per first
    run with its number of matches. Scenes are independent: one whose condition
    does not fit the events is left out.
    """
    scenes = resolvable_scenes(events, scenes)
    parts = []
    if any(sc.structure == "strict" for sc in scenes):
        parts.append(strict_matches(events, scenes, bucket_seconds=bucket_seconds)
                     .select("scene_id", "member_id", "start_ts",
                             F.lit(1).cast("long").alias("hits")))
    if any(sc.structure == "counted" for sc in scenes):
        parts.append(counted_match_starts(events, scenes, as_of, bucket_seconds)
                     .withColumnRenamed("matches", "hits"))
    if not parts:
        return _empty_starts(events).withColumnRenamed("matches", "hits")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hits_per_member(starts: DataFrame) -> DataFrame:
    """Hit counts per (scene_id, member_id)."""
    return starts.groupBy("scene_id", "member_id").agg(F.sum("hits").cast("long").alias("hits"))


def hits_per_day(starts: DataFrame) -> DataFrame:
    """Hits and distinct members per (scene_id, UTC day of the match start)."""
    day = F.date_from_unix_date(F.floor(ts_micros("start_ts") / F.lit(86_400_000_000)).cast("int"))
    return (starts.groupBy("scene_id", day.alias("hit_date"))
            .agg(F.sum("hits").cast("long").alias("hits"),
                 F.count_distinct("member_id").alias("members")))


def hit_rows(counts: DataFrame) -> DataFrame:
    """One row per hit for rows with a number of `hits`; those with very many are spread over tasks."""
    columns = [c for c in counts.columns if c != "hits"]
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("hits") - 1, F.lit(HITS_A_PART).cast("long")))
    # A fixed number of tasks: the parts are small rows, which Spark would else put together in one.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (counts.where("hits > 0").select(*columns, "hits", first.alias("_first"))
             .select(*columns, F.least(F.col("hits") - F.col("_first"), F.lit(HITS_A_PART)).alias("_n"), "_first")
             .repartition(tasks, *columns, "_first"))
    return parts.select(*columns, F.explode(F.sequence(F.lit(1).cast("int"), F.col("_n").cast("int"))).alias("_i")).drop("_i")
