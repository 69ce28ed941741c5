"""Streaming jobs equal the batch operators, however the input is cut and in whatever order it comes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from memberpulse.plans import inputs, scene_queries, scoring_queries, stream_runs
from memberpulse.sources import messages, tables
from memberpulse.streaming import day_scores, jobs, records
from tests.conftest import data_dir
from tests.oracle import spark_rows

BASE = data_dir("sf0.001")


@pytest.mark.parametrize("stream,batch", [
    (stream_runs.event_running_scores, scoring_queries.running_scores),
    (stream_runs.event_all_model_peaks, scoring_queries.peak_scores_10s_all_models),
    (stream_runs.event_addressed_scores, scoring_queries.addressed_running_scores),
    (stream_runs.strict_scene_matches, scene_queries.strict_scene_matches),
    (stream_runs.counted_scene_matches, scene_queries.counted_scene_bounded),
    (stream_runs.absence_matches, scene_queries.absence_scene_matches),
    (stream_runs.record_rejects, scoring_queries.reject_messages),
])
def test_stream_equals_batch(spark, stream, batch):
    assert spark_rows(stream(spark, BASE)) == spark_rows(batch(spark, BASE))


@pytest.fixture(scope="module")
def record_events(spark):
    return messages.decode_messages(inputs.records(spark, BASE)).cache()


def test_record_scores(spark, record_events):
    from memberpulse.operators import scoring

    rules = inputs.rules(spark, BASE)
    assert spark_rows(stream_runs.record_peak_scores(spark, BASE)) == spark_rows(
        scoring.peak_scores(scoring.scored(record_events, rules), 5))
    assert spark_rows(stream_runs.record_addressed_scores(spark, BASE)) == spark_rows(
        scoring.addressed_running_scores(record_events, rules))


def _arrive(frame, path, parts):
    """Land a table part by part, in an order that has nothing to do with time."""
    for i in range(parts):
        frame.where(F.pmod(F.xxhash64(*frame.columns), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(path)
        yield i


def test_peaks_after_each_restart(spark, scratch_dir):
    """The job stops after each part; a late part corrects the scores that are there."""
    raw, rules = inputs.raw_events(spark, BASE), inputs.rules(spark, BASE)
    source = f"{scratch_dir}/source"
    for _ in _arrive(raw, source, 3):
        jobs.run_to_end(day_scores.start_day_scores(
            tables.stream_table(spark, source, "behavior_events", 1), rules, f"{scratch_dir}/out", f"{scratch_dir}/events",
            f"{scratch_dir}/bad", f"{scratch_dir}/state", window_seconds=5, save=records.save_events))
    peaks = day_scores.read_day_scores(spark, f"{scratch_dir}/out", peaks=True)
    assert spark_rows(peaks) == spark_rows(scoring_queries.peak_scores_5s(spark, BASE))
    # The scores are read once; only the few totals are read twice, to find the newest.
    assert peaks._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 3
