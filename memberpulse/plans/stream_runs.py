"""Streaming jobs run over a folder of tables: each reads its table as a stream to the end and returns its result.

What has landed is processed; a stopped job goes on from its checkpoint. Outputs
lie in a new folder for each run under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberpulse.plans import inputs
from memberpulse.plans.jobs import run_folder
from memberpulse.sources import tables
from memberpulse.sources.scenes import compile_scenes
from memberpulse.streaming import day_scores, jobs, lateness, records, scenes
from memberpulse.streaming import scoring as streams


def _scores(spark: SparkSession, base: str, arrivals: DataFrame, save, routing: str, window_seconds: int | None) -> DataFrame:
    run = run_folder(spark, "scores")
    rules = jobs.snapshot_rules(spark, tables.table_path(base, "score_rules"), f"{run}/checkpoint")
    jobs.run_to_end(day_scores.start_day_scores(arrivals, rules, f"{run}/out", f"{run}/events", f"{run}/quarantine",
                                                f"{run}/checkpoint", routing, window_seconds, save))
    return day_scores.read_day_scores(spark, f"{run}/out", peaks=window_seconds is not None)


def _event_scores(spark: SparkSession, base: str, routing: str = "by_type", window_seconds: int | None = None) -> DataFrame:
    return _scores(spark, base, inputs.event_stream(spark, base), records.save_events, routing, window_seconds)


def _record_scores(spark: SparkSession, base: str, routing: str, window_seconds: int | None) -> DataFrame:
    return _scores(spark, base, inputs.record_stream(spark, base), records.save_decoded, routing, window_seconds)


def event_running_scores(spark: SparkSession, base: str) -> DataFrame:
    """Running score after each event, from landed event rows."""
    return _event_scores(spark, base)


def event_peak_scores(spark: SparkSession, base: str) -> DataFrame:
    """Peak score of each member and model in 5-second windows, from landed event rows."""
    return _event_scores(spark, base, window_seconds=5)


def event_all_model_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Peaks in 10-second windows with every event scored in every model."""
    return _event_scores(spark, base, "all", 10)


def event_addressed_scores(spark: SparkSession, base: str) -> DataFrame:
    """Running scores in the model that each event names."""
    return _event_scores(spark, base, "addressed")


def record_peak_scores(spark: SparkSession, base: str) -> DataFrame:
    """Peak scores in 5-second windows, from topic records."""
    return _record_scores(spark, base, "by_type", 5)


def record_all_model_peaks(spark: SparkSession, base: str) -> DataFrame:
    """All-model peaks in 10-second windows, from topic records."""
    return _record_scores(spark, base, "all", 10)


def record_addressed_scores(spark: SparkSession, base: str) -> DataFrame:
    """Running scores in the model that each topic record names."""
    return _record_scores(spark, base, "addressed", None)


def _scene_run(spark: SparkSession, base: str, ids: list[int], listed: bool) -> str:
    run = run_folder(spark, "scenes")
    jobs.run_to_end(scenes.start_scene_counts(
        inputs.event_stream(spark, base), compile_scenes(inputs.scenes(spark, base), ids), f"{run}/out", f"{run}/events",
        f"{run}/quarantine", f"{run}/checkpoint", listed=listed, save=records.save_events))
    return f"{run}/out"


def strict_scene_matches(spark: SparkSession, base: str) -> DataFrame:
    """Matches of the plain strict scenes with their events."""
    return scenes.read_matches(spark, _scene_run(spark, base, [2, 3, 4, 5, 15], True))


def counted_scene_matches(spark: SparkSession, base: str) -> DataFrame:
    """Number of matches of the bounded counted scenes for each member."""
    return scenes.read_hits(spark, _scene_run(spark, base, [13, 14, 16], False)).withColumnRenamed("hits", "matches")


def absence_matches(spark: SparkSession, base: str) -> DataFrame:
    """Logins without a pay within a day, once the day is over."""
    return scenes.read_matches(spark, _scene_run(spark, base, [10], True)).withColumnRenamed("end_ts", "deadline")


def _scene_hits(spark: SparkSession, base: str, scene_table: str) -> DataFrame:
    run = run_folder(spark, "scene-job")
    jobs.run_to_end(scenes.scene_stream_job(
        spark, inputs.record_stream(spark, base), tables.table_path(base, scene_table), f"{run}/out", f"{run}/events",
        f"{run}/quarantine", f"{run}/report", f"{run}/checkpoint"))
    return scenes.read_hits(spark, f"{run}/out")


def record_scene_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits of every valid scene for each member, from topic records."""
    return _scene_hits(spark, base, "scenes")


def record_long_scene_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits of the counted scenes with several runs, from topic records."""
    return _scene_hits(spark, base, "long_scenes")


def _current_scores(spark: SparkSession, base: str, snapshot: str | None) -> str:
    run = run_folder(spark, "current-scores")
    jobs.run_to_end(jobs.current_score_stream(spark, inputs.event_stream_path(base), tables.table_path(base, "score_rules"),
                                              f"{run}/out", f"{run}/checkpoint", snapshot))
    return f"{run}/out"


def latest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Latest score of each member and model, kept up to date by the stream."""
    return streams.read_current(spark, _current_scores(spark, base, None))


def current_scores(spark: SparkSession, base: str) -> DataFrame:
    """The saved score table, kept up to date by the stream."""
    return streams.read_current(spark, _current_scores(spark, base, tables.table_path(base, "score_snapshot")), "updated_at")


def record_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that cannot be decoded, with the reason."""
    run = run_folder(spark, "decode")
    jobs.run_to_end(records.start_decode(inputs.record_stream(spark, base), f"{run}/events", f"{run}/rejects", f"{run}/checkpoint"))
    return records.read_rejects(spark, f"{run}/rejects")


def published_events(spark: SparkSession, base: str) -> DataFrame:
    """Landed events as JSON envelopes, one for each line of text."""
    run = run_folder(spark, "publish")
    jobs.run_to_end(streams.start_publish(spark, inputs.event_stream_path(base), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.text(f"{run}/out")


def late_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each member and model that a scoring stream with a watermark would drop as late."""
    run = run_folder(spark, "late-counts")
    rules = jobs.snapshot_rules(spark, tables.table_path(base, "score_rules"), f"{run}/checkpoint")
    jobs.run_to_end(lateness.start_late_counts(spark, inputs.event_stream(spark, base), rules, f"{run}/out", f"{run}/checkpoint/late"))
    return lateness.read_late_counts(spark, f"{run}/out")
