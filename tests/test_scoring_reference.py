"""Scoring queries agree with their reference SQL on generated and odd tables."""

import pytest

from memberpulse.plans import scoring_queries as q
from memberpulse.plans import scoring_sql as sql
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("canonical_events", sql.CANONICAL_EVENTS_SQL),
    ("validate_event_files", sql.VALIDATE_EVENT_FILES_SQL),
    ("rule_totals", sql.RULE_TOTALS_SQL),
    ("models_by_event_type", sql.MODELS_BY_EVENT_TYPE_SQL),
    ("default_points", sql.DEFAULT_POINTS_SQL),
    ("route_to_models", sql.ROUTE_TO_MODELS_SQL),
    ("running_scores", sql.RUNNING_SCORES_SQL),
    ("latest_scores", sql.LATEST_SCORES_SQL),
    ("peak_scores_5s", sql.PEAK_SCORES_5S_SQL),
    ("peak_scores_1day", sql.PEAK_SCORES_1DAY_SQL),
    ("seed_peak_scores_5s", sql.SEED_PEAK_SCORES_5S_SQL),
    ("lifetime_peak_and_latest", sql.LIFETIME_PEAK_AND_LATEST_SQL),
    ("fan_out_all_models", sql.FAN_OUT_ALL_MODELS_SQL),
    ("all_model_running_scores", sql.ALL_MODEL_RUNNING_SCORES_SQL),
    ("peak_scores_10s_all_models", sql.PEAK_SCORES_10S_ALL_MODELS_SQL),
    ("addressed_rule_lookup", sql.ADDRESSED_RULE_LOOKUP_SQL),
    ("addressed_running_scores", sql.ADDRESSED_RUNNING_SCORES_SQL),
    ("addressed_peak_scores", sql.ADDRESSED_PEAK_SCORES_SQL),
    ("unknown_model_events", sql.UNKNOWN_MODEL_EVENTS_SQL),
    ("current_score_upsert", sql.CURRENT_SCORE_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, folder, name, reference):
    base = data_dir(folder)
    assert_same(getattr(q, name)(spark, base), duck(base), reference)
