"""Scene definitions: validation and compilation into step specifications.

A scene is an ordered list of steps. `strict` scenes match consecutive events
of one member; `counted` scenes match runs of repeated step events, each run
starting after the previous one. Validation happens on the scene table with
DataFrame expressions; only valid scenes are compiled (a small configuration
table, collected with a size check) into the plans that match them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberpulse.functions import UNIT_MICROS
from memberpulse.operators.sizing import collect_small

# A scene catalog above this many rows is not a configuration table.
MAX_SCENES = 10_000

_UNITS = list(UNIT_MICROS)


def _occurs(step: Column) -> Column:
    return F.coalesce(step["occurs"], F.lit(True))


def _has_bound(step: Column) -> Column:
    return step["time_unit"].isNotNull() & step["time_value"].isNotNull()


def validate_scenes(scenes: DataFrame) -> DataFrame:
    """One row per scene row: `scene_id`, `valid` and the first failing `reason`.

    Reasons, in order: repeated_id, no_steps, bad_structure, bad_scope,
    bad_times, bad_bound, bad_connector, bad_absence.
    """
    ids = Window.partitionBy("scene_id")
    steps = F.col("steps")
    n = F.size(steps)
    bad_times = F.exists(steps, lambda s: _occurs(s) & (s["times"].isNull() | (s["times"] < 1)))
    bad_bound = F.exists(steps, lambda s: (
        (s["time_unit"].isNull() != s["time_value"].isNull())
        | (s["time_unit"].isNotNull() & ~s["time_unit"].isin(_UNITS))
        | (s["time_value"].isNotNull() & (s["time_value"] <= 0))))
    first_bound = _has_bound(steps[0])
    absent_bad = F.exists(
        F.sequence(F.lit(0), n - 1),
        lambda i: ~_occurs(steps[i]) & (
            (i == 0) | (F.col("structure") == "strict")
            | F.coalesce(F.when(i < n - 1, steps[i + 1]["adjacent"]), F.lit(False))
            | ((i == n - 1) & ~first_bound)))
    reason = (F.when(F.count(F.lit(1)).over(ids) > 1, F.lit("repeated_id"))
              .when(steps.isNull() | (n == 0), F.lit("no_steps"))
              .when(~F.coalesce(F.col("structure").isin("strict", "counted"), F.lit(False)),
                    F.lit("bad_structure"))
              .when(~F.coalesce(F.col("time_scope").isin("scene", "step"), F.lit(False)),
                    F.lit("bad_scope"))
              .when((F.col("structure") == "counted") & bad_times, F.lit("bad_times"))
              .when(bad_bound, F.lit("bad_bound"))
              .when(F.coalesce(steps[0]["connector"] == "or", F.lit(False)),
                    F.lit("bad_connector"))
              .when(absent_bad, F.lit("bad_absence")))
    return scenes.select("scene_id", reason.isNull().alias("valid"), reason.alias("reason"))


@dataclass(frozen=True)
class Step:
    """One matching step after `or` steps have been merged into it."""

    alternatives: tuple[tuple[str, str | None], ...]  # (event type, SQL condition)
    occurs: bool
    times: int
    bound: int | None  # microseconds
    adjacent: bool

    @property
    def types(self) -> tuple[str, ...]:
        return tuple(t for t, _ in self.alternatives)

    def predicate(self) -> Column:
        """True for an event that can fill this step (type and condition)."""
        test = None
        for event_type, condition in self.alternatives:
            alt = F.col("event_type") == F.lit(event_type)
            if condition:
                alt = alt & F.coalesce(F.expr(condition), F.lit(False))
            test = alt if test is None else test | alt
        return F.coalesce(test, F.lit(False))


@dataclass(frozen=True)
class Scene:
    scene_id: int
    structure: str
    time_scope: str
    steps: tuple[Step, ...]

    @property
    def bound(self) -> int | None:
        """Bound on the whole match (scene scope): the first step's limit."""
        return self.steps[0].bound if self.time_scope == "scene" else None

    @property
    def occurring(self) -> tuple[Step, ...]:
        return tuple(s for s in self.steps if s.occurs)


def _bound(unit, value) -> int | None:
    if unit is None or value is None:
        return None
    return int(value) * UNIT_MICROS[unit]


def _compile(row) -> Scene:
    merged: list[dict] = []
    for s in row.steps:
        alt = (s.event_type, s.condition)
        if merged and s.connector == "or":
            merged[-1]["alternatives"].append(alt)
            continue
        merged.append({
            "alternatives": [alt],
            "occurs": True if s.occurs is None else bool(s.occurs),
            "times": int(s.times) if s.times is not None else 1,
            "bound": _bound(s.time_unit, s.time_value),
            "adjacent": bool(s.adjacent),
        })
    steps = tuple(Step(tuple(m.pop("alternatives")), **m) for m in merged)
    return Scene(int(row.scene_id), row.structure, row.time_scope, steps)


def compile_scenes(scenes: DataFrame, ids: list[int] | None = None) -> list[Scene]:
    """Valid scenes as step specifications, optionally only the given ids."""
    report = validate_scenes(scenes).where("valid").select("scene_id")
    valid = scenes.join(report, "scene_id", "left_semi")
    if ids is not None:
        valid = valid.where(F.col("scene_id").isin(list(ids)))
    rows = collect_small(valid, MAX_SCENES, "scene catalog")
    return sorted((_compile(r) for r in rows), key=lambda s: s.scene_id)
