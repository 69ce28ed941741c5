"""Named scene queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.operators import scenes as ops
from memberpulse.plans import inputs
from memberpulse.sources.scenes import compile_scenes
from memberpulse.sources.scenes import validate_scenes as _validate
from memberpulse.sources.sinks import hit_rows_as_json as _hit_json

# The plain strict scenes: adjacent steps, one bound on the whole match.
PLAIN_STRICT_SCENES = [2, 3, 4, 5, 15]
# Counted scenes with a bound, "did not" steps and conditions.
BOUNDED_COUNTED_SCENES = [13, 14, 16]


def _scenes(spark: SparkSession, base: str, ids=None):
    return compile_scenes(inputs.scenes(spark, base), ids)


def validate_scenes(spark: SparkSession, base: str) -> DataFrame:
    return _validate(inputs.scenes(spark, base))


def seed_scene_hits(spark: SparkSession, base: str) -> DataFrame:
    """Members who log in and pay as the very next event within 5 s (scene 2)."""
    m = ops.strict_matches(inputs.events(spark, base), _scenes(spark, base, [2]))
    return m.select("scene_id", "member_id")


def strict_scene_matches(spark: SparkSession, base: str) -> DataFrame:
    return ops.strict_matches(inputs.events(spark, base),
                              _scenes(spark, base, PLAIN_STRICT_SCENES))


def match_detail(spark: SparkSession, base: str) -> DataFrame:
    carry = ["tenant_id", "channel", "device", "money"]
    m = ops.strict_matches(inputs.events(spark, base, extra=("device",)),
                           _scenes(spark, base, PLAIN_STRICT_SCENES), carry=carry)
    return ops.match_detail(m)


def or_step_matches(spark: SparkSession, base: str) -> DataFrame:
    return ops.strict_matches(inputs.events(spark, base), _scenes(spark, base, [11]))


def per_step_limit_matches(spark: SparkSession, base: str) -> DataFrame:
    return ops.strict_matches(inputs.events(spark, base), _scenes(spark, base, [9]))


def condition_step_matches(spark: SparkSession, base: str) -> DataFrame:
    return ops.strict_matches(inputs.events(spark, base), _scenes(spark, base, [12]))


def repetition_runs(spark: SparkSession, base: str) -> DataFrame:
    return ops.run_matches(inputs.events(spark, base), _scenes(spark, base, [6]))


def adjacent_run_matches(spark: SparkSession, base: str) -> DataFrame:
    return ops.run_matches(inputs.events(spark, base), _scenes(spark, base, [8]))


def absence_scene_matches(spark: SparkSession, base: str) -> DataFrame:
    return ops.run_matches(inputs.events(spark, base), _scenes(spark, base, [10]))


def counted_sequence_matches(spark: SparkSession, base: str) -> DataFrame:
    starts = ops.counted_match_starts(inputs.events(spark, base), _scenes(spark, base, [7]))
    return starts.groupBy("scene_id", "member_id").agg(
        F.sum("matches").cast("long").alias("matches"))


def counted_scene_bounded(spark: SparkSession, base: str) -> DataFrame:
    starts = ops.counted_match_starts(inputs.events(spark, base),
                                      _scenes(spark, base, BOUNDED_COUNTED_SCENES))
    return starts.groupBy("scene_id", "member_id").agg(
        F.sum("matches").cast("long").alias("matches"))


def _all_hits(spark: SparkSession, base: str) -> DataFrame:
    return ops.hit_starts(inputs.events(spark, base), _scenes(spark, base))


def multi_scene_hits(spark: SparkSession, base: str) -> DataFrame:
    """Every valid scene evaluated on the same events: hits per scene and member."""
    return ops.hits_per_member(_all_hits(spark, base))


def scene_hit_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    return ops.hits_per_day(_all_hits(spark, base))


def hit_rows_as_json(spark: SparkSession, base: str) -> DataFrame:
    """Each hit as a JSON text; the text is made once for all hits of a member and scene."""
    return ops.hit_rows(_hit_json(ops.hits_per_member(_all_hits(spark, base)), "hits"))


def scene_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How far members get through each strict scene."""
    return ops.scene_funnel(inputs.events(spark, base), _scenes(spark, base))


def _long_scene_counts(spark: SparkSession, base: str, closed_by_absence: bool) -> DataFrame:
    scenes = [sc for sc in compile_scenes(inputs.long_scenes(spark, base))
              if sc.structure == "counted" and sc.steps[-1].occurs != closed_by_absence]
    starts = ops.counted_match_starts(inputs.events(spark, base), scenes)
    return starts.groupBy("scene_id", "member_id").agg(
        F.sum("matches").cast("long").alias("matches"))


def counted_scene_long(spark: SparkSession, base: str) -> DataFrame:
    """Match counts of the longer counted scenes that end in something done."""
    return _long_scene_counts(spark, base, closed_by_absence=False)


def absence_after_runs(spark: SparkSession, base: str) -> DataFrame:
    """Match counts of the longer counted scenes that end in something not done in time."""
    return _long_scene_counts(spark, base, closed_by_absence=True)
