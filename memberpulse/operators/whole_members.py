"""Scene matching for members whose events fit in one task.

Nearly all members have few events. These are moved once, to the task of their
member, and put in `(ts, seq)` order there; "next event", "n-th next event of
this type" and the number of runs up to a time are then plain windows, without
joins. `split_by_size` parts them from the busy members, whose events `scenes`
spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberpulse.functions import ts_micros
from memberpulse.operators.materialize import materialize
from memberpulse.sources.scenes import Scene

# A member with more events than this is spread over tasks.
MOST_EVENTS = 20_000

NO_LIMIT = 2**63 - 1


def members_to_spread(events: DataFrame) -> DataFrame:
    """The members with more than `MOST_EVENTS` events, as part of the plan that uses them."""
    return (events.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > MOST_EVENTS).select("member_id"))


def busy_members(events: DataFrame) -> DataFrame:
    """The members with more than `MOST_EVENTS` events: few rows, found once."""
    return materialize(members_to_spread(events))


def split_by_size(events: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The events of ordinary members, and those of busy ones (None: there are none)."""
    busy = busy_members(events)
    if busy.isEmpty():
        return events, None
    return (events.join(F.broadcast(busy), "member_id", "left_anti"),
            events.join(F.broadcast(busy), "member_id", "left_semi"))


class PlacedEvents:
    """Events in the task of their member, each with the tests of the scenes' steps that it meets.

    Steps with the same test share its number, so an event carries few of them.
    """

    def __init__(self, events: DataFrame, scenes: Sequence[Scene], carry: Sequence[str] = ()):
        steps = {st.alternatives: st for sc in scenes for st in sc.steps}
        self._number = {test: i for i, test in enumerate(steps)}
        met = F.array_compact(F.array(*[F.when(st.predicate(), F.lit(i)) for i, st in enumerate(steps.values())]))
        self.rows = events.select("member_id", "ts", "seq", *carry, met.alias("_met")).repartition("member_id")

    def steps_met(self, scenes: Sequence[Scene], only_first: bool = False) -> Column:
        """Array of (scene_id, step) of `scenes` that an event fills."""
        of_test: list[list[Column]] = [[] for _ in self._number]
        for sc in scenes:
            for i, st in enumerate(sc.steps[:1] if only_first else sc.steps):
                of_test[self._number[st.alternatives]].append(
                    F.struct(F.lit(sc.scene_id).cast("long").alias("scene_id"), F.lit(i).alias("step")))
        kind = "array<struct<scene_id:bigint,step:int>>"
        lists = F.array(*[F.array(*some).cast(kind) for some in of_test])
        return F.flatten(F.transform("_met", lambda test: F.get(lists, test)))

    def number(self, sc: Scene, step: int) -> int:
        return self._number[sc.steps[step].alternatives]


def _in_order(*keys: str) -> Window:
    return Window.partitionBy("member_id", *keys)


def strict_attempts(placed: PlacedEvents, strict: Sequence[Scene], carry: Sequence[str] = ()) -> DataFrame:
    """Per scene and event that fills its first step: the `events` that fit its steps from there."""
    order = _in_order().orderBy("ts", "seq")
    longest = max(len(sc.steps) for sc in strict)
    following = [F.lead(F.struct("seq", "ts", "_met"), i).over(order) for i in range(1, longest)]
    first = F.explode(placed.steps_met(strict, only_first=True)["scene_id"]).alias("scene_id")
    starts = (placed.rows.select("*", F.row_number().over(order).cast("long").alias("_start"),
                                 *[e.alias(f"_e{i}") for i, e in enumerate(following, 1)])
              .select("*", first))

    def fitting(i: int) -> Column:
        event = F.struct(F.lit(i + 1).alias("step"), F.col(f"_e{i}.seq").alias("seq"), F.col(f"_e{i}.ts").alias("ts"))
        fits = F.lit(False)
        tests: dict[int, list[int]] = {}
        for sc in strict:
            if i < len(sc.steps):
                tests.setdefault(placed.number(sc, i), []).append(sc.scene_id)
        for test, ids in tests.items():
            fits = fits | (F.col("scene_id").isin(ids) & F.array_contains(f"_e{i}._met", test))
        return F.when(fits, event)

    events = F.array_compact(F.array(F.struct(F.lit(1).alias("step"), "seq", "ts"), *[fitting(i) for i in range(1, longest)]))
    out = starts.select("scene_id", "member_id", "_start", events.alias("events"),
                        *([F.struct(*carry).alias("_first")] if carry else []))
    return out.withColumn("_n", F.size("events"))


def _of_step(scenes: Sequence[Scene], value: Callable) -> Column:
    """CASE over (scene_id, step) of a literal; null where `value` gives None."""
    expr = F.when(F.lit(False), F.lit(None))
    for sc in scenes:
        for i, st in enumerate(sc.steps):
            if (v := value(st)) is not None:
                expr = expr.when((F.col("scene_id") == sc.scene_id) & (F.col("step") == i), F.lit(v))
    return expr


def _runs(placed: PlacedEvents, scenes: Sequence[Scene]) -> DataFrame:
    """Runs of the occurring steps, with their `start` and `end`.

    Both have place, time, the number `gap` of "did not" events so far and the
    time `unwanted` of the next one.
    """
    rows = (placed.rows.withColumn("pos", F.row_number().over(_in_order().orderBy("ts", "seq")).cast("long"))
            .select("member_id", "pos", ts_micros("ts").alias("us"), F.inline(placed.steps_met(scenes))))
    so_far = _in_order("scene_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = _in_order("scene_id").orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap, unwanted = F.lit(0).cast("long"), F.lit(None).cast("long")
    if any(not st.occurs for sc in scenes for st in sc.steps):
        absent = F.coalesce(_of_step(scenes, lambda st: None if st.occurs else True), F.lit(False))
        rows = rows.withColumn("_absent", absent)
        gap, unwanted = F.count_if("_absent").over(so_far), F.last(F.when(F.col("_absent"), F.col("us")), True).over(from_here)
    rows = (rows.withColumn("_gap", gap).withColumn("_unwanted", unwanted)
            .withColumn("_times", _of_step(scenes, lambda st: st.times if st.occurs else None)).where("_times IS NOT NULL")
            .withColumn("start", F.struct("pos", "us", F.col("_gap").alias("gap"), F.col("_unwanted").alias("unwanted"))))
    same_step = _in_order("scene_id", "step").orderBy("pos")
    lengths = sorted({st.times for sc in scenes for st in sc.occurring})
    ends = [F.when(F.col("_times") == n, F.lead("start", n - 1).over(same_step) if n > 1 else F.col("start")) for n in lengths]
    return rows.select("scene_id", "step", "member_id", "start", F.coalesce(*ends).alias("end")).where("end IS NOT NULL")


def _limit(scenes: Sequence[Scene]) -> Column:
    """Time before which a match must end, by the scene's limit."""
    expr = F.when(F.lit(False), F.lit(None).cast("long"))
    for sc in scenes:
        if sc.bound is not None:
            expr = expr.when(F.col("scene_id") == sc.scene_id, F.col("start.us") + sc.bound)
    return F.coalesce(expr, F.lit(NO_LIMIT))


def one_run_starts(placed: PlacedEvents, scenes: Sequence[Scene], as_of) -> DataFrame:
    """Matches of scenes with one run, which a "did not" step may follow: scene_id, member_id, start_ts, matches."""
    closing = [sc.scene_id for sc in scenes if not sc.steps[-1].occurs]
    limit = _limit(scenes)
    free = (limit <= ts_micros(F.lit(as_of).cast("timestamp"))) & (F.col("end.unwanted").isNull() | (F.col("end.unwanted") >= limit))
    kept = (F.col("end.us") < limit) & (~F.col("scene_id").isin(closing) | free)
    return _runs(placed, scenes).where(kept).select(
        "scene_id", "member_id", F.timestamp_micros("start.us").alias("start_ts"), F.lit(1).cast("long").alias("matches"))


def two_run_starts(placed: PlacedEvents, scenes: Sequence[Scene]) -> DataFrame:
    """Matches of scenes with two runs per first run: scene_id, member_id, start_ts, matches.

    They are the second runs that end in time less those that start before the
    first run is over, among those in the same gap between "did not" events. Both
    numbers are running totals over first and second runs in one order.
    """
    second = [[i for i, st in enumerate(sc.steps) if st.occurs][1] for sc in scenes]
    adjacent = F.col("scene_id").isin([sc.scene_id for sc, i in zip(scenes, second) if sc.steps[i].adjacent])

    def mark(side: int, at: Column, tie: int) -> Column:
        return F.struct(F.lit(side).alias("side"), at.alias("at"), F.lit(tie).alias("tie"))

    is_first = F.col("step") == 0
    asks = F.array(mark(-1, F.col("end.pos"), 1), mark(1, _limit(scenes), 0))
    gives = F.array(mark(-1, F.col("start.pos"), 0), mark(1, F.col("end.us"), 1))
    marks = _runs(placed, scenes).select(
        "scene_id", "member_id", is_first.alias("_asks"), F.col("start.pos").alias("_pos"), F.col("start.us").alias("_us"),
        F.when(is_first, F.col("end.gap")).otherwise(F.col("start.gap")).alias("_gap"),
        F.when(~adjacent, 0).when(is_first, F.col("end.pos")).otherwise(F.col("start.pos") - 1).alias("_join"),
        F.inline(F.when(is_first, asks).otherwise(gives)))
    upto = (_in_order("scene_id", "_gap", "_join", "side").orderBy("at", "tie")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marks.withColumn("_sum", F.count_if(~F.col("_asks")).over(upto) * F.col("side")).where("_asks")
            .groupBy("member_id", "scene_id", "_pos", "_us").agg(F.sum("_sum").alias("matches")).where("matches > 0")
            .select("scene_id", "member_id", F.timestamp_micros("_us").alias("start_ts"), "matches"))
