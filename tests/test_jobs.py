"""File jobs write their outputs and rerun idempotently."""

import json

from pyspark.sql import functions as F

from memberpulse.plans import jobs
from memberpulse.plans import scene_queries, scoring_queries
from memberpulse.sources import messages, tables
from tests.conftest import data_dir
from tests.oracle import spark_rows


def test_scoring_file_job_matches_query_and_reruns(spark, scratch_dir):
    base = data_dir("sf0.001")
    p = {n: tables.table_path(base, n) for n in ("behavior_events", "score_rules")}
    out, quarantine = f"{scratch_dir}/peaks", f"{scratch_dir}/quarantine"
    first = spark_rows(jobs.scoring_file_job(spark, p["behavior_events"], p["score_rules"],
                                             out, quarantine))
    again = spark_rows(jobs.scoring_file_job(spark, p["behavior_events"], p["score_rules"],
                                             out, quarantine))
    assert first == again == spark_rows(scoring_queries.peak_scores_5s(spark, base))
    assert spark_rows(spark.read.parquet(quarantine)) == spark_rows(
        scoring_queries.validate_event_files(spark, base))


def test_scene_file_job_matches_query(spark, scratch_dir):
    base = data_dir("sf0.001")
    got = jobs.scene_file_job(spark, tables.table_path(base, "behavior_events"),
                              tables.table_path(base, "scenes"),
                              f"{scratch_dir}/hits", f"{scratch_dir}/report")
    assert spark_rows(got) == spark_rows(scene_queries.multi_scene_hits(spark, base))
    assert spark.read.parquet(f"{scratch_dir}/report").count() == \
        spark.read.parquet(tables.table_path(base, "scenes")).count()


def test_published_events_decode_back(spark, scratch_dir):
    base = data_dir("odd")
    text = jobs.event_publish_job(spark, tables.table_path(base, "behavior_events"),
                                  f"{scratch_dir}/events")
    decoded = messages.decode_messages(text, seq_from_payload=True)
    assert spark_rows(decoded) == spark_rows(scoring_queries.canonical_events(spark, base))
    assert spark_rows(text) == spark_rows(scoring_queries.event_publish(spark, base))
    sample = json.loads(text.first().value)
    assert set(sample) == {"table", "payload"}


def test_encode_decode_roundtrip_is_exact(spark):
    base = data_dir("odd")
    assert spark_rows(scoring_queries.encode_decode_roundtrip(spark, base)) == spark_rows(
        scoring_queries.canonical_events(spark, base))


def test_current_score_job_is_idempotent(spark, scratch_dir):
    base = data_dir("sf0.001")
    table = f"{scratch_dir}/current"
    spark.read.parquet(tables.table_path(base, "score_snapshot")).write.parquet(table)
    ev, rules = (tables.table_path(base, n) for n in ("behavior_events", "score_rules"))
    once = spark_rows(jobs.current_score_job(spark, ev, rules, table))
    twice = spark_rows(jobs.current_score_job(spark, ev, rules, table))
    assert once == twice == spark_rows(scoring_queries.current_score_upsert(spark, base))


def test_score_rows_as_json_parse_back(spark):
    base = data_dir("sf0.001")
    values = scoring_queries.score_rows_as_json(spark, base)
    parsed = values.select(F.from_json("value", "model_id bigint, member_id string, "
                                       "window_start timestamp, window_end timestamp, "
                                       "score bigint").alias("r")).select("r.*")
    assert spark_rows(parsed) == spark_rows(scoring_queries.peak_scores_5s(spark, base))
