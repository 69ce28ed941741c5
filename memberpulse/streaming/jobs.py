"""End-to-end streaming jobs; each takes table and output locations.

All jobs start checkpointed queries and return them; with
`available_now=True` they process what has landed and stop, and a later
start resumes from the checkpoint. Undecodable or unusable input goes to a
quarantine sink instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberpulse.operators import scoring
from memberpulse.operators.alerts import scene_alerts
from memberpulse.operators.materialize import materialize
from memberpulse.sources import sinks, tables
from memberpulse.sources.scenes import compile_scenes
from memberpulse.sources.schemas import SCORE_RULES
from memberpulse.streaming import scoring as streams
from memberpulse.streaming.records import read_decoded, read_decoded_since, start_decode
from memberpulse.streaming.scenes import snapshot_scenes
from memberpulse.streaming.scoring import DEFAULT_LATENESS


def snapshot_rules(spark: SparkSession, rules_path: str, checkpoint: str) -> DataFrame:
    """The rule table as it was when the stream with this checkpoint first started.

    The copy beside the checkpoint is written once. A restart goes on with it,
    so scores continue under the rules they began with.
    """
    kept = f"{checkpoint}/rules"
    tables.read_score_rules(spark, rules_path).write.mode("ignore").parquet(kept)
    return spark.read.schema(SCORE_RULES).parquet(kept)


def _quarantine(rejects, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return streams._start(rejects, out, checkpoint, available_now=available_now)


def event_scoring_stream(spark: SparkSession, events_path: str, rules_path: str, out: str,
                         quarantine: str, checkpoint: str, routing: str = "by_type",
                         window_seconds: int | None = None, lateness: str = DEFAULT_LATENESS,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Landed event files to running scores or peaks, in event-time order, for sinks that only append.

    Finished scores are written once. Rows that come later than `lateness` change
    no score and are reported; `day_scores` has a table that they do change.
    """
    rules = snapshot_rules(spark, rules_path, checkpoint)
    events, rejects = streams.event_stream(spark, events_path, lateness, max_files_per_trigger)
    queries = [
        streams.start_scoring(spark, events, rules, out, f"{checkpoint}/scores", routing,
                              window_seconds, available_now),
        _quarantine(rejects, f"{quarantine}/unusable", f"{checkpoint}/rejects", available_now),
    ]
    if routing == "addressed":
        unknown = scoring.unknown_model_events(events, rules)
        queries.append(_quarantine(unknown, f"{quarantine}/unknown_model",
                                   f"{checkpoint}/unknown", available_now))
    return queries


def current_score_stream(spark: SparkSession, events_path: str, rules_path: str, out: str,
                         checkpoint: str, snapshot_path: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the latest (or, with a snapshot, the current) score table up to date."""
    rules = snapshot_rules(spark, rules_path, checkpoint)
    events, _ = streams.event_stream(spark, events_path, DEFAULT_LATENESS, max_files_per_trigger)
    snapshot = (tables.read_score_snapshot(spark, snapshot_path)
                if snapshot_path is not None else None)
    return streams.start_latest(spark, events, rules, out, checkpoint, snapshot, available_now)


def scene_alert_job(spark: SparkSession, records: DataFrame, rules_path: str, scenes_path: str, out: str,
                    landed: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Topic records to scene alerts: each strict match with the member's scores at that moment.

    A run decodes what has arrived on the stream `records` since the last run
    into the event table `landed`. It then finds anew all alerts of the members
    that have new events, and takes over those of all others. So each alert is
    there once, an event that comes late still counts in its place, and members
    without news cost a copy of their alerts. Records that cannot be decoded go to
    `quarantine`. All runs with one checkpoint use the rules and scenes of the
    first; a run that was stopped goes on where it left off.
    """
    rules = snapshot_rules(spark, rules_path, checkpoint)
    scenes = compile_scenes(snapshot_scenes(spark, scenes_path, checkpoint))
    run_to_end(start_decode(records, landed, quarantine, f"{checkpoint}/records"))
    # A version of the alert table covers the event batches with lower numbers than its own.
    covered = sinks.newest_version(spark, out)
    events = read_decoded(spark, landed)
    news = read_decoded_since(spark, landed, covered or 0)
    last = news.agg(F.max("batch")).first()[0]
    if covered is None:
        alerts = scene_alerts(events, scenes, rules)
    else:
        before = spark.read.parquet(sinks.current_path(spark, out))
        if last is None:
            return before
        changed = news.select("member_id").distinct()
        found = scene_alerts(materialize(events.join(changed, "member_id", "left_semi")), scenes, rules)
        alerts = before.join(changed, "member_id", "left_anti").select(*found.columns).unionByName(found)
    version = 0 if last is None else last + 1
    return spark.read.schema(alerts.schema).parquet(sinks.replace_table(spark, alerts, out, version))


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for `available_now` queries to finish; re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
