"""End-to-end batch jobs over landed files: validate, compute, write.

Each job takes table locations and output locations as parameters, writes
with overwrite semantics (a rerun replaces its own output, no duplicates) and
returns the written result read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.operators import scenes as scene_ops
from memberpulse.operators import scoring
from memberpulse.operators.scene_catalogue import catalogue_hits
from memberpulse.sources import sinks, tables
from memberpulse.sources.events import canonical_events, event_rejects
from memberpulse.sources.messages import (classify_messages, encode_events, event_file_rows, reject_messages,
                                          rejects_classified)
from memberpulse.sources.scenes import compile_scenes, validate_scenes
from memberpulse.sources.schemas import BEHAVIOR_EVENTS
from memberpulse.streaming.jobs import scene_alert_job


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return f"{sinks.checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def scoring_file_job(spark: SparkSession, events_path: str, rules_path: str,
                     output_path: str, quarantine_path: str, window_seconds: int = 5) -> DataFrame:
    """Score landed events and write peak scores per model, member and window.

    Rows missing a member, a type or a time are written to the quarantine
    table; the peak scores replace the output table.
    """
    raw = tables.read_behavior_events(spark, events_path)
    rules = tables.read_score_rules(spark, rules_path)
    sinks.write_table(event_rejects(raw), quarantine_path)
    peaks = scoring.peaks_of(canonical_events(raw), rules, window_seconds)
    sinks.write_table(peaks, output_path)
    return spark.read.parquet(output_path)


def scene_file_job(spark: SparkSession, events_path: str, scenes_path: str,
                   output_path: str, report_path: str) -> DataFrame:
    """Validate scenes, match every valid one and write hit counts per member.

    The validation report (one row per scene definition) is written first;
    invalid scenes are reported, not evaluated.
    """
    raw = tables.read_behavior_events(spark, events_path)
    scene_table = tables.read_scenes(spark, scenes_path)
    sinks.write_table(validate_scenes(scene_table), report_path)
    events = canonical_events(raw)
    hits = scene_ops.hits_per_member(scene_ops.hit_starts(events, compile_scenes(scene_table)))
    sinks.write_table(hits, output_path)
    return spark.read.parquet(output_path)


def scene_catalogue_job(spark: SparkSession, events_path: str, scenes_path: str,
                        output_path: str, report_path: str) -> DataFrame:
    """Evaluate a catalogue of any size and write the hits and members of each scene that matches.

    Unlike `scene_file_job`, this never brings the catalogue to one place. Invalid
    scenes are reported, not evaluated.
    """
    scene_table = tables.read_scenes(spark, scenes_path)
    sinks.write_table(validate_scenes(scene_table), report_path)
    events = canonical_events(tables.read_behavior_events(spark, events_path))
    sinks.write_table(catalogue_hits(events, scene_table), output_path)
    return spark.read.parquet(output_path)


def event_publish_job(spark: SparkSession, events_path: str, output_path: str) -> DataFrame:
    """Publish usable landed events as JSON envelope text lines."""
    raw = tables.read_behavior_events(spark, events_path)
    sinks.write_text_lines(encode_events(canonical_events(raw)), output_path)
    return spark.read.text(output_path)


def current_score_job(spark: SparkSession, events_path: str, rules_path: str,
                      table_path: str) -> DataFrame:
    """Merge the latest scores into the current-score table at `table_path`, in place.

    Rerunning with the same events leaves the table unchanged.
    """
    raw = tables.read_behavior_events(spark, events_path)
    rules = tables.read_score_rules(spark, rules_path)
    saved = tables.read_score_snapshot(spark, sinks.current_path(spark, table_path))
    merged = scoring.upsert_current_scores(saved, scoring.latest_scores(canonical_events(raw), rules))
    return tables.read_score_snapshot(spark, sinks.replace_table(spark, merged, table_path))


def score_load_job(spark: SparkSession, events_path: str, rules_path: str, table_path: str,
                   quarantine_path: str) -> DataFrame:
    """Continue the saved scores at `table_path` with the events received since.

    Unusable rows go to the quarantine table. Rerunning adds nothing twice.
    """
    raw = tables.read_behavior_events(spark, events_path)
    sinks.write_table(event_rejects(raw), quarantine_path)
    saved = tables.read_score_snapshot(spark, sinks.current_path(spark, table_path))
    loaded = scoring.add_new_events(saved, canonical_events(raw, ("ingest_time",)),
                                    tables.read_score_rules(spark, rules_path))
    return tables.read_score_snapshot(spark, sinks.replace_table(spark, loaded, table_path))


def topic_landing_job(spark: SparkSession, records_path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Land captured topic records as event files by `event_date`, each record once.

    The files carry the record's topic besides the event columns; with `seq` it
    names the record. A run adds only records that are not there yet, so landing
    them again, or going on after a run that broke off, adds nothing twice. Of
    the landed files, only dates that the new records have are looked at.
    Records that cannot be decoded go to the quarantine table.
    """
    classified = classify_messages(tables.read_raw_messages(spark, records_path))
    new = event_file_rows(classified, ("topic",)).dropDuplicates(["topic", "seq"])
    spark.createDataFrame([], new.schema).write.mode("append").partitionBy("event_date").parquet(output_path)
    landed = spark.read.schema(new.schema).parquet(output_path)
    first, last = event_file_rows(classified).agg(F.min("event_date"), F.max("event_date")).first()
    there = landed.where(F.col("event_date").between(first, last) | F.col("event_date").isNull()).select("topic", "seq")
    (new.join(there, ["topic", "seq"], "left_anti").select(*new.columns).hint("rebalance", "event_date")
     .write.mode("append").partitionBy("event_date").parquet(output_path))
    sinks.write_table(rejects_classified(classified), quarantine_path)
    return spark.read.schema(new.schema).parquet(output_path).select(*BEHAVIOR_EVENTS.names)


def _paths(base: str) -> dict[str, str]:
    return {n: tables.table_path(base, n) for n in
            ("behavior_events", "raw_messages", "score_rules", "scenes", "score_snapshot")}


def scoring_file_run(spark: SparkSession, base: str) -> DataFrame:
    """The scoring file job on a table folder, writing to a fresh run folder."""
    p, out = _paths(base), run_folder(spark, "scoring")
    return scoring_file_job(spark, p["behavior_events"], p["score_rules"],
                            f"{out}/peak_scores", f"{out}/quarantine")


def scene_file_run(spark: SparkSession, base: str) -> DataFrame:
    """The scene file job on a table folder, writing to a fresh run folder."""
    p, out = _paths(base), run_folder(spark, "scenes")
    return scene_file_job(spark, p["behavior_events"], p["scenes"],
                          f"{out}/scene_hits", f"{out}/scene_report")


def topic_landing_run(spark: SparkSession, base: str) -> DataFrame:
    """The landing job on a table folder's records, writing event files to a fresh run folder."""
    out = run_folder(spark, "landing")
    return topic_landing_job(spark, _paths(base)["raw_messages"], f"{out}/events", f"{out}/quarantine")


def scene_alert_run(spark: SparkSession, base: str) -> DataFrame:
    """The alert job with a table folder's records as its stream, writing to a fresh run folder."""
    p, out = _paths(base), run_folder(spark, "alerts")
    # A pattern, because a stream of files takes a folder or a pattern but no single file.
    records = tables.stream_table(spark, tables.table_path(base, "raw_messages*"), "raw_messages")
    return scene_alert_job(spark, records, p["score_rules"], p["scenes"], f"{out}/alerts",
                           f"{out}/events", f"{out}/quarantine", f"{out}/checkpoint")


def event_publish_run(spark: SparkSession, base: str) -> DataFrame:
    """The publish job on a table folder, writing text lines to a fresh run folder."""
    p, out = _paths(base), run_folder(spark, "publish")
    return event_publish_job(spark, p["behavior_events"], f"{out}/events")


def _own_score_table(spark: SparkSession, snapshot_path: str, out: str) -> str:
    """A copy of the saved scores that a run may replace."""
    sinks.replace_table(spark, tables.read_score_snapshot(spark, snapshot_path), f"{out}/scores")
    return f"{out}/scores"


def current_score_run(spark: SparkSession, base: str) -> DataFrame:
    """The current-score job on a copy of the folder's saved scores."""
    p, out = _paths(base), run_folder(spark, "current-scores")
    return current_score_job(spark, p["behavior_events"], p["score_rules"],
                             _own_score_table(spark, p["score_snapshot"], out))


def score_load_run(spark: SparkSession, base: str) -> DataFrame:
    """The score load job on a copy of the folder's saved scores."""
    p, out = _paths(base), run_folder(spark, "score-load")
    return score_load_job(spark, p["behavior_events"], p["score_rules"],
                          _own_score_table(spark, p["score_snapshot"], out), f"{out}/quarantine")


def event_quarantine_run(spark: SparkSession, base: str) -> DataFrame:
    """Write landed rows that cannot be events to a quarantine table, and read it."""
    rejects = event_rejects(tables.read_behavior_events(spark, _paths(base)["behavior_events"]))
    out = f"{run_folder(spark, 'events')}/quarantine"
    sinks.write_table(rejects, out)
    return spark.read.schema(rejects.schema).parquet(out)


def message_quarantine_run(spark: SparkSession, base: str) -> DataFrame:
    """Write topic records that cannot be decoded to a quarantine table, and read it."""
    rejects = reject_messages(tables.read_raw_messages(spark, _paths(base)["raw_messages"]))
    out = f"{run_folder(spark, 'messages')}/quarantine"
    sinks.write_table(rejects, out)
    return spark.read.schema(rejects.schema).parquet(out)
