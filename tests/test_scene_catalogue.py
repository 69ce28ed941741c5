"""Scenes evaluated as data give the same hits as scenes built into the plan."""

from pyspark.sql import functions as F

from memberpulse.operators import scene_catalogue as catalogue
from memberpulse.plans import inputs, jobs, scene_queries
from memberpulse.sources import tables
from tests import fixtures as fx
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _per_scene(hits):
    return {r.scene_id: (r.h, r.m) for r in hits.groupBy("scene_id").agg(
        F.sum("hits").alias("h"), F.count_distinct("member_id").alias("m")).collect()}


def test_catalogue_job_equals_scenes_in_the_plan(spark, scratch_dir):
    for folder in ("sf0.001", "odd"):
        base, out = data_dir(folder), f"{scratch_dir}/{folder}"
        got = jobs.scene_catalogue_job(spark, tables.table_path(base, "behavior_events"),
                                       tables.table_path(base, "scenes"), f"{out}/hits", f"{out}/report")
        want = _per_scene(scene_queries.multi_scene_hits(spark, base))
        assert want and {r.scene_id: (r.hits, r.members) for r in got.collect()} == want


def test_shuffled_tree_and_short_blocks_change_nothing(spark, monkeypatch):
    base = data_dir("sf0.001")
    events, scenes = inputs.events(spark, base), inputs.scenes(spark, base).where("scene_id IN (2, 3, 4, 5, 9, 11, 12, 15)")
    want = spark_rows(catalogue.strict_hits(events, scenes))
    monkeypatch.setattr(catalogue, "BROADCAST_EDGES", 0)
    monkeypatch.setattr(catalogue, "BLOCK_EVENTS", 3)
    assert want and spark_rows(catalogue.strict_hits(events, scenes)) == want


def test_overlaps_other_types_and_unreadable_conditions(spark):
    events = fx.events(spark, [("m", "a", 0, 1), ("m", "a", 1, 2), ("m", "b", 2, 3), ("m", "", 3, 4), ("m", "b", 4, 5),
                               ("n", "a", 0, 6), ("n", "b", 5, 7)])
    within = {"unit": "second", "value": 5}
    scenes = fx.scenes(spark, [
        (1, "strict", "scene", [fx.step("a", **within), fx.step("b")]),
        (2, "strict", "scene", [fx.step("a", **within), fx.step("a", connector="or", condition="seq = 1"), fx.step("a")]),
        (3, "strict", "scene", [fx.step("b")]),
        (4, "strict", "scene", [fx.step("b"), fx.step("b")]),
        (5, "strict", "scene", [fx.step("a", condition="no_such_column = 1")]),
        (6, "strict", "scene", []),
        (7, "strict", "step", [fx.step("a", unit="second", value=6), fx.step("b", unit="second", value=1)]),
    ])
    got = {r.path + str(r.scene_id): (r.hits, r.members) for r in catalogue.catalogue_hits(events, scenes).collect()}
    assert got == {"a>b1": (1, 1), "a|a>a2": (1, 1), "b3": (3, 2), "a>b7": (2, 2)}


def test_empty_catalogue(spark):
    events = fx.events(spark, [("m", "a", 0, 1)])
    assert catalogue.catalogue_hits(events, fx.scenes(spark, [])).collect() == []
