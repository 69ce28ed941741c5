"""Counted scenes of any length: several runs in order, bounded as a whole or per step.

Matches are counted per first run, never listed. A limit on the whole match
goes through `run_windows`. Without one, the counts go backwards from the last
run: the ways to complete a match from a run are the sum of those of the next
step's runs that may follow it, a difference of two running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberpulse.functions import time_bucket, ts_micros
from memberpulse.operators import run_windows, whole_members
from memberpulse.operators.materialize import materialize
from memberpulse.operators.ordered import running_total, running_totals
from memberpulse.sources.scenes import Scene

# Later than any event; stands for "no limit" where a time is compared.
_NO_LIMIT = "9999-12-31 00:00:00"


def _per_scene(scenes: Sequence[Scene], value) -> Column:
    """CASE over scene_id of a per-scene column or literal; null where `value` gives None."""
    expr = F.when(F.lit(False), F.lit(None))
    for sc in scenes:
        v = value(sc)
        if v is not None:
            expr = expr.when(F.col("scene_id") == sc.scene_id, v)
    return expr


def _bucket(time: str, bucket_seconds: int) -> Column:
    """Only the order of busy members is cut into buckets."""
    return F.when(F.col("_busy"), time_bucket(time, bucket_seconds)).otherwise(0)


def _runs(sc: Scene) -> list[int]:
    return [i for i, st in enumerate(sc.steps) if st.occurs]


def _ends_absent(sc: Scene) -> bool:
    return not sc.steps[-1].occurs


def chain_starts(events: DataFrame, scenes: Sequence[Scene], as_of,
                 bucket_seconds: int) -> DataFrame:
    """Matches per first run: scene_id, member_id, start_ts, matches.

    `as_of` settles scenes that end in a "did not" step: a match counts once
    its deadline is at or before that time.
    """
    met = [F.struct(F.lit(sc.scene_id).cast("long").alias("scene_id"), F.filter(F.array(
        *[F.when(st.predicate(), F.lit(i)) for i, st in enumerate(sc.steps)]),
        lambda i: i.isNotNull()).alias("met")) for sc in scenes]
    busy = whole_members.busy_members(events).withColumn("_busy", F.lit(True))
    tagged = (events.select("member_id", "ts", "seq", F.filter(F.array(*met), lambda m: F.size(m["met"]) > 0).alias("_met"))
              .join(F.broadcast(busy), "member_id", "left").fillna(False, ["_busy"]))
    rows = materialize(running_total(tagged, ["member_id", "_busy"], ["ts", "seq"], F.lit(1).cast("long"), "pos",
                                     _bucket("ts", bucket_seconds))
                       .where(F.size("_met") > 0)
                       .select("member_id", "_busy", "pos", "ts", F.inline("_met")))
    whole = [sc for sc in scenes if sc.bound is not None]
    rest = [sc for sc in scenes if sc.bound is None]
    parts = []
    if whole:
        parts.append(_within_windows(_of(rows, whole), whole, as_of))
    if rest:
        parts.append(_step_by_step(_of(rows, rest), rest, as_of, bucket_seconds))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _of(rows: DataFrame, scenes: Sequence[Scene]) -> DataFrame:
    return rows.where(F.col("scene_id").isin([sc.scene_id for sc in scenes]))


def _within_windows(rows: DataFrame, scenes: Sequence[Scene], as_of) -> DataFrame:
    limit = _per_scene(scenes, lambda sc: F.lit(sc.bound))
    slice_start = F.col("us") - F.pmod("us", limit)
    # Each event lies after the cut that starts its slice and before the one that ends it.
    sides = F.array(F.struct((slice_start + limit).alias("cut"), F.lit(False).alias("after_cut")),
                    F.struct(slice_start.alias("cut"), F.lit(True).alias("after_cut")))
    key = ["scene_id", "member_id", "cut"]
    placed = (rows.withColumn("us", ts_micros("ts"))
              .select("scene_id", "member_id", "pos", "us",
                      F.concat_ws(",", F.col("met").cast("array<string>")).alias("met"),
                      F.inline(sides))
              .select(*run_windows.COLUMNS).repartition(*key)
              .sortWithinPartitions(*key, "after_cut",
                                    F.when(F.col("after_cut"), F.col("pos")).otherwise(-F.col("pos"))))
    automata = {sc.scene_id: run_windows.RunAutomaton(
        [(st.occurs, st.times, st.adjacent) for st in sc.steps], sc.bound) for sc in scenes}
    cloudpickle.register_pickle_by_value(run_windows)
    counted = placed.mapInPandas(run_windows.count_windows(automata), run_windows.OUTPUT)
    open_end = _per_scene(scenes, lambda sc: F.lit(sc.bound) if _ends_absent(sc) else None)
    settled = F.timestamp_micros(F.col("start_us") + open_end) <= F.lit(as_of)
    return counted.where(open_end.isNull() | settled).select(
        "scene_id", "member_id", F.timestamp_micros("start_us").alias("start_ts"), "matches")


def _step_by_step(rows: DataFrame, scenes: Sequence[Scene], as_of,
                  bucket_seconds: int) -> DataFrame:
    longest = max(len(_runs(sc)) for sc in scenes)

    def meets(g: int, forbidden: bool) -> Column:
        """True where the event fills run g, or is forbidden between it and the next."""
        def test(sc: Scene):
            runs = _runs(sc) + [len(sc.steps)]
            if g >= len(runs) - 1:
                return None
            steps = range(runs[g] + 1, runs[g + 1]) if forbidden else [runs[g]]
            return F.arrays_overlap("met", F.array(*[F.lit(i) for i in steps]).cast("array<int>"))
        return F.coalesce(_per_scene(scenes, test), F.lit(False))

    flags = {f"{name}{g}": meets(g, name == "no") for g in range(longest) for name in ("is", "no")}
    counted = materialize(running_totals(
        rows.withColumns(flags), ["scene_id", "member_id", "_busy"], ["pos"],
        {f"n_{f}": F.col(f).cast("long") for f in flags}, _bucket("ts", bucket_seconds)))
    key = ["scene_id", "member_id", "_busy"]
    following = None
    for g in reversed(range(longest)):
        length = _per_scene(scenes, lambda sc: F.lit(len(_runs(sc))))
        times = _per_scene(scenes, lambda sc: F.lit(sc.steps[_runs(sc)[g]].times)
                           if g < len(_runs(sc)) else None)
        limit = _per_scene(scenes, lambda sc: F.lit(sc.steps[_runs(sc)[g]].bound)
                           if g < len(_runs(sc)) and sc.time_scope == "step"
                           and sc.steps[_runs(sc)[g]].bound is not None else None).cast("long")
        adjacent = F.coalesce(_per_scene(scenes, lambda sc: F.lit(
            g > 0 and g < len(_runs(sc)) and sc.steps[_runs(sc)[g]].adjacent)), F.lit(False))
        next_adjacent = F.coalesce(_per_scene(scenes, lambda sc: F.lit(
            g + 1 < len(_runs(sc)) and sc.steps[_runs(sc)[g + 1]].adjacent)), F.lit(False))
        fills = counted.where(F.col(f"is{g}"))
        before = F.col(f"n_no{g - 1}") - F.col(f"no{g - 1}").cast("long") if g else F.lit(0)
        begin = [F.col(f"n_is{g}").alias("_rank"), F.col("pos").alias("start_pos"), F.col("ts").alias("start_ts"),
                 before.cast("long").alias("_before"), F.when(adjacent, F.col("pos") - 1).otherwise(0).alias("_link")]
        end = [F.col("pos").alias("end_pos"), F.col("ts").alias("end_ts"), F.col(f"n_no{g}").alias("_after")]
        # A run of one event ends where it starts; only longer ones need their last event looked up.
        long = fills.where(times > 1)
        runs = fills.where(times == 1).select(*key, *begin, *end).unionByName(
            long.select(*key, *begin).join(long.select(*key, (F.col(f"n_is{g}") - times + 1).alias("_rank"), *end), [*key, "_rank"]))
        kept = [*key, "start_pos", "start_ts", "_before", "_link"]
        last = _last_runs(runs.where(length == g + 1), counted, scenes, g, limit, as_of)
        ways = last.select(*kept, F.lit(1).cast("long").alias("ways"))
        if following is not None:
            deadline = F.coalesce(F.timestamp_micros(ts_micros("end_ts") + limit),
                                  F.lit(_NO_LIMIT).cast("timestamp"))
            # Runs that may follow: started before the deadline, less those started by this run's end.
            looks = F.array(
                F.struct(F.col("end_ts").alias("_t"), F.col("end_pos").alias("_p"), F.lit(-1).alias("_sign")),
                F.struct(deadline.alias("_t"), F.lit(-1).cast("long").alias("_p"), F.lit(1).alias("_sign")))
            asks = runs.where(length > g + 1).select(
                *kept, F.col("_after").alias("_gap"),
                F.when(next_adjacent, F.col("end_pos")).otherwise(0).alias("_join"), F.inline(looks),
                F.lit(0).cast("long").alias("_v"))
            gives = following.select(
                *key, F.col("_before").alias("_gap"), F.col("_link").alias("_join"),
                F.col("start_ts").alias("_t"), F.col("start_pos").alias("_p"), F.lit(0).alias("_sign"),
                F.col("ways").alias("_v"))
            summed = running_total(gives.unionByName(asks, allowMissingColumns=True),
                                   [*key, "_gap", "_join"], ["_t", "_p", F.abs("_sign")], "_v", "_sum",
                                   _bucket("_t", bucket_seconds))
            ways = ways.unionByName(summed.where(F.col("_sign") != 0).groupBy(*kept).agg(
                F.sum(F.col("_sum") * F.col("_sign")).alias("ways")).where(F.col("ways") > 0))
        following = materialize(ways)
    return following.select("scene_id", "member_id", "start_ts", F.col("ways").alias("matches"))


def _last_runs(runs: DataFrame, counted: DataFrame, scenes: Sequence[Scene], g: int,
               limit: Column, as_of) -> DataFrame:
    """Last runs that complete a match: those of a closing "did not" step stay free of it in time."""
    closing = [sc.scene_id for sc in scenes if _ends_absent(sc) and len(_runs(sc)) == g + 1]
    if not closing:
        return runs
    marks = counted.where(F.col(f"no{g}") & F.col("scene_id").isin(closing)).select(
        "scene_id", "member_id", (F.col(f"n_no{g}") - 1).alias("_after"), F.col("ts").alias("_next"))
    deadline = F.timestamp_micros(ts_micros("end_ts") + limit)
    free = (deadline <= F.lit(as_of)) & (F.col("_next").isNull() | (F.col("_next") >= deadline))
    return runs.join(marks, ["scene_id", "member_id", "_after"], "left").where(
        ~F.col("scene_id").isin(closing) | free)
