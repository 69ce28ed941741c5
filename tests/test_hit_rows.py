"""One row for each hit, also where a member has very many."""

from __future__ import annotations

from pyspark.sql import functions as F

from memberpulse.operators.scenes import HITS_A_PART, hit_rows


def test_many_hits_of_one_member_are_written_by_several_tasks(spark):
    hits = 9 * HITS_A_PART + 1
    rows = hit_rows(spark.createDataFrame([(1, "m", hits), (2, "m", 1), (2, "n", 0)], "scene_id long, member_id string, hits long"))
    tasks = rows.groupBy("scene_id", F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks if t.scene_id == 1) == hits
    assert sum(t["count"] for t in tasks if t.scene_id == 2) == 1
    assert len(tasks) > 3
