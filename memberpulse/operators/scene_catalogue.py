"""Strict scenes as data: a catalogue of any size is joined to the events, not built into the plan.

Scenes that begin alike share their first steps: the catalogue becomes a tree
whose edges lead from one step to the next for an event type. Every event
carries the few events that follow it and walks that tree by joins, one for
each step of the longest scene. A walk ends where no scene goes on or the time
is up, so its cost follows what members do and not how many scenes there are.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberpulse.functions import bound_micros, ts_micros
from memberpulse.operators.materialize import materialize
from memberpulse.operators.ordered import with_positions
from memberpulse.operators.scenes import hit_starts, hits_per_member
from memberpulse.operators.sizing import collect_small
from memberpulse.sources.scenes import compile_scenes, validate_scenes

_log = logging.getLogger(__name__)

#: Successive events of a member that one task orders together.
BLOCK_EVENTS = 4096
#: Up to this many edges (about 120 bytes each) every task gets the whole tree; larger trees are shuffled.
BROADCAST_EDGES = 1_000_000
#: Distinct SQL conditions that a catalogue may use. Each is an expression of the plan.
MAX_CONDITIONS = 1_000
#: Counted scenes that are evaluated in one plan.
COUNTED_SCENES = 100

_NO_LIMIT = 2**63 - 1


def scene_path(steps: str = "steps") -> Column:
    """A scene's event types as text, such as `login>view|click>pay`."""
    def part(step: Column, i: Column) -> Column:
        link = F.when(i == 0, "").when(F.coalesce(step["connector"] == "or", F.lit(False)), "|").otherwise(">")
        return F.concat(link, F.coalesce(step["event_type"], F.lit("")))
    return F.array_join(F.transform(steps, part), "")


def _readable_conditions(events: DataFrame, scenes: DataFrame) -> tuple[list[str], list[str]]:
    """The catalogue's conditions that can be read on these events, and those that cannot."""
    used = scenes.select(F.explode("steps.condition").alias("c")).where("c IS NOT NULL AND c != ''").distinct()
    good, bad = [], []
    for row in collect_small(used, MAX_CONDITIONS, "list of scene conditions"):
        try:
            events.select(F.coalesce(F.expr(row.c), F.lit(False)))
            good.append(row.c)
        except (AnalysisException, ParseException) as error:
            _log.warning("scenes with the condition %r are not evaluated: %s", row.c, error)
            bad.append(row.c)
    return good, bad


def _steps(scenes: DataFrame) -> DataFrame:
    """Per scene: what each step accepts (`or` entries merged) and its time limit."""
    entries = scenes.select("scene_id", "time_scope", F.posexplode("steps").alias("_at", "_s"))
    opens = F.when(F.coalesce(F.col("_s.connector") == "or", F.lit(False)), 0).otherwise(1)
    number = F.sum(opens).over(Window.partitionBy("scene_id").orderBy("_at"))
    condition = F.when(F.col("_s.condition") != "", F.col("_s.condition")).alias("condition")
    merged = entries.withColumn("_step", number).groupBy("scene_id", "time_scope", "_step").agg(
        F.array_sort(F.collect_set(F.struct(F.col("_s.event_type").alias("event_type"), condition))).alias("accepts"),
        F.min_by(bound_micros("_s.time_unit", "_s.time_value"), "_at").alias("bound"))
    ordered = F.array_sort(F.collect_list(F.struct("_step", "accepts", "bound")))
    return (merged.groupBy("scene_id", "time_scope").agg(ordered.alias("_steps"))
            .select("scene_id", "time_scope", F.col("_steps.accepts").alias("accepts"),
                    F.col("_steps.bound").alias("bounds"), F.size("_steps").alias("n")))


def _node(length: Column) -> Column:
    """Names the place in the tree that a scene's first `length` steps lead to."""
    return F.unhex(F.sha2(F.to_json(F.slice("accepts", F.lit(1), length)), 256))


def _tree(steps: DataFrame) -> DataFrame:
    """Edges of the tree, and for each node where a scene ends an edge (`ends`) that stays there.

    `within` is the longest time since the first event that any scene beyond the edge allows.
    """
    at = F.col("_i")
    so_far = F.aggregate(F.slice("bounds", F.lit(1), at), F.lit(0).cast("long"), lambda total, b: total + b)
    limit = F.when(at > 0, F.when(F.col("time_scope") == "scene", F.get("bounds", F.lit(0))).otherwise(so_far))
    edges = (steps.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("_i"))
             .select(_node(at).alias("node"), _node(at + 1).alias("next_node"),
                     F.coalesce(limit, F.lit(_NO_LIMIT)).alias("within"), F.explode(F.get("accepts", at)).alias("_a"))
             .where("_a.event_type IS NOT NULL")
             .groupBy("node", "next_node", F.col("_a.event_type").alias("event_type"))
             .agg(F.max("within").alias("within"), F.bool_or(F.col("_a.condition").isNull()).alias("always"),
                  F.collect_set("_a.condition").alias("conditions"))
             .withColumn("ends", F.lit(False)))
    last = steps.select(_node(F.col("n")).alias("node")).distinct()
    return edges.unionByName(last.select(
        "node", F.col("node").alias("next_node"), F.lit("").alias("event_type"), F.lit(_NO_LIMIT).alias("within"),
        F.lit(True).alias("always"), F.array().cast("array<string>").alias("conditions"), F.lit(True).alias("ends")))


def _followed(events: DataFrame, conditions: list[str], longest: int) -> DataFrame:
    """Each event with itself and its member's next events, `longest` in all, in `ahead`.

    A member's events are cut into blocks by position; each block also gets the
    first events of the next one, so a busy member is spread over tasks.
    """
    met = [F.when(F.coalesce(F.expr(c), F.lit(False)), F.lit(c)) for c in conditions]
    met = F.array_compact(F.array(*met)) if met else F.array().cast("array<string>")
    placed = with_positions(events.select("member_id", "ts", "seq", "event_type", met.alias("met")))
    size = max(BLOCK_EVENTS, longest)
    block = F.floor((F.col("pos") - 1) / size)
    copied = (block > 0) & ((F.col("pos") - 1) % size < longest - 1)
    rows = placed.select("*", F.explode(F.when(copied, F.array(block, block - 1)).otherwise(F.array(block))).alias("_block"))
    ahead = Window.partitionBy("member_id", "_block").orderBy("pos").rowsBetween(0, longest - 1)
    return (rows.withColumn("ahead", F.collect_list(F.struct("ts", "event_type", "met")).over(ahead))
            .where(F.col("_block") == block).select("member_id", "ahead"))


def _in_time() -> Column:
    """Whether the first `n` events ahead keep the scene's limits."""
    def micros(i: Column) -> Column:
        return ts_micros(F.get("ahead", i)["ts"])

    whole = F.get("bounds", F.lit(0))
    each = F.forall(F.sequence(F.lit(1), F.col("n") - 1), lambda i: (
        F.get("bounds", i - 1).isNull() | (micros(i) - micros(i - 1) < F.get("bounds", i - 1))))
    return (F.when(F.col("n") == 1, True)
            .when(F.col("time_scope") == "scene", whole.isNull() | (micros(F.col("n") - 1) - micros(F.lit(0)) < whole))
            .otherwise(each))


def strict_hits(events: DataFrame, scenes: DataFrame) -> DataFrame:
    """Hits per (scene_id, member_id) of all strict scenes in a table of valid scenes.

    The same matches as `scenes.strict_matches`, for any number of scenes. Scenes
    with a condition that does not fit the events are left out.
    """
    strict = scenes.where("structure = 'strict'")
    conditions, unreadable = _readable_conditions(events, strict)
    if unreadable:
        strict = strict.where(~F.exists("steps", lambda s: F.coalesce(s["condition"].isin(unreadable), F.lit(False))))
    steps = materialize(_steps(strict))
    tree = materialize(_tree(steps))
    longest = steps.agg(F.max("n")).first()[0]
    if longest is None:
        return events.select(F.lit(0).cast("long").alias("scene_id"), "member_id", F.lit(0).cast("long").alias("hits")).where("false")
    finals = steps.select(_node(F.col("n")).alias("node"), "scene_id", "time_scope", "bounds", "n")
    if tree.count() <= BROADCAST_EDGES and steps.count() <= BROADCAST_EDGES:
        tree, finals = F.broadcast(tree), F.broadcast(finals)
    root = F.unhex(F.sha2(F.lit("[]"), 256))
    walks = _followed(events, conditions, longest).select("*", root.alias("node"), F.lit(False).alias("ends"))
    for i in range(longest + 1):
        here = F.get("ahead", F.lit(i))
        stay = F.struct(F.lit("").alias("event_type"), F.lit(True).alias("ends"))
        go_on = F.struct(here["event_type"].alias("event_type"), F.lit(False).alias("ends"))
        ways = F.when(F.col("ends") | here.isNull(), F.array(stay)).otherwise(F.array(stay, go_on))
        taken = (walks.select("member_id", "ahead", "node", F.explode(ways).alias("_w"))
                 .select("member_id", "ahead", "node", "_w.event_type", "_w.ends")
                 .join(tree, ["node", "event_type", "ends"]))
        fits = ((ts_micros(here["ts"]) - ts_micros(F.get("ahead", F.lit(0))["ts"]) < F.col("within"))
                & (F.col("always") | F.arrays_overlap(here["met"], "conditions")))
        walks = taken.where(F.col("ends") | fits).select("member_id", "ahead", F.col("next_node").alias("node"), "ends")
    return (walks.join(finals, "node").where(_in_time())
            .groupBy("scene_id", "member_id").agg(F.count(F.lit(1)).alias("hits")))


def catalogue_hits(events: DataFrame, scenes: DataFrame) -> DataFrame:
    """Hits and distinct members of every valid scene with a match, for a catalogue of any size.

    Strict scenes are evaluated together. Counted scenes are built into plans of
    about `COUNTED_SCENES` each. Output: scene_id, path, hits, members.
    """
    valid = materialize(scenes.join(validate_scenes(scenes).where("valid").select("scene_id"), "scene_id", "left_semi"))
    hits = strict_hits(events, valid)
    counted = valid.where("structure = 'counted'")
    groups = -(-counted.count() // COUNTED_SCENES)
    for g in range(groups):
        group = compile_scenes(counted.where(F.pmod(F.xxhash64("scene_id"), F.lit(groups)) == g))
        if group:
            hits = hits.unionByName(materialize(hits_per_member(hit_starts(events, group))))
    totals = hits.groupBy("scene_id").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("members"))
    return totals.join(valid.select("scene_id", scene_path().alias("path")), "scene_id").select(
        "scene_id", "path", "hits", "members")
