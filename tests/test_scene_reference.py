"""Scene queries agree with their reference SQL on generated and odd tables."""

import pytest

from memberpulse.plans import scene_queries as q
from memberpulse.plans import scene_sql as sql
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("validate_scenes", sql.VALIDATE_SCENES_SQL),
    ("seed_scene_hits", sql.SEED_SCENE_HITS_SQL),
    ("strict_scene_matches", sql.STRICT_SCENE_MATCHES_SQL),
    ("match_detail", sql.MATCH_DETAIL_SQL),
    ("or_step_matches", sql.OR_STEP_MATCHES_SQL),
    ("per_step_limit_matches", sql.PER_STEP_LIMIT_MATCHES_SQL),
    ("condition_step_matches", sql.CONDITION_STEP_MATCHES_SQL),
    ("repetition_runs", sql.REPETITION_RUNS_SQL),
    ("counted_sequence_matches", sql.COUNTED_SEQUENCE_MATCHES_SQL),
    ("adjacent_run_matches", sql.ADJACENT_RUN_MATCHES_SQL),
    ("absence_scene_matches", sql.ABSENCE_SCENE_MATCHES_SQL),
    ("counted_scene_bounded", sql.COUNTED_SCENE_BOUNDED_SQL),
    ("multi_scene_hits", sql.MULTI_SCENE_HITS_SQL),
    ("scene_hit_counts_daily", sql.SCENE_HIT_COUNTS_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, folder, name, reference):
    base = data_dir(folder)
    assert_same(getattr(q, name)(spark, base), duck(base), reference)
