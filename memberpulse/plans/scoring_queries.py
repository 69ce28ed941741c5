"""Named scoring queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.operators import scoring
from memberpulse.plans import inputs
from memberpulse.sources import messages
from memberpulse.sources import rules as rule_tables
from memberpulse.sources.events import default_points as _default_points
from memberpulse.sources.events import event_rejects


def canonical_events(spark: SparkSession, base: str) -> DataFrame:
    """Usable landed events in the canonical frame."""
    return inputs.events(spark, base)


def validate_event_files(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows lacking a member, a type or a time, with the reason."""
    return event_rejects(inputs.raw_events(spark, base))


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decodable topic records as canonical events."""
    return messages.decode_messages(inputs.records(spark, base))


def reject_messages(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable topic records with the reason."""
    return messages.reject_messages(inputs.records(spark, base))


def encode_decode_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Canonical events encoded as envelopes and decoded back."""
    encoded = messages.encode_events(inputs.events(spark, base))
    return messages.decode_messages(encoded, seq_from_payload=True)


def event_publish(spark: SparkSession, base: str) -> DataFrame:
    """Usable landed events as JSON envelope text."""
    return messages.encode_events(inputs.events(spark, base))


def rule_totals(spark: SparkSession, base: str) -> DataFrame:
    return rule_tables.rule_totals(inputs.rules(spark, base))


def models_by_event_type(spark: SparkSession, base: str) -> DataFrame:
    return rule_tables.models_by_event_type(inputs.rules(spark, base))


def default_points(spark: SparkSession, base: str) -> DataFrame:
    return _default_points(inputs.raw_events(spark, base))


def route_to_models(spark: SparkSession, base: str) -> DataFrame:
    return scoring.route_to_models(inputs.events(spark, base), inputs.rules(spark, base))


def running_scores(spark: SparkSession, base: str) -> DataFrame:
    return scoring.running_scores(inputs.events(spark, base), inputs.rules(spark, base))


def latest_scores(spark: SparkSession, base: str) -> DataFrame:
    return scoring.latest_scores(inputs.events(spark, base), inputs.rules(spark, base))


def _peaks(spark: SparkSession, base: str, seconds: int, rules: DataFrame | None = None,
           routing: str = "by_type") -> DataFrame:
    rules = rules if rules is not None else inputs.rules(spark, base)
    return scoring.peaks_of(inputs.events(spark, base), rules, seconds, routing)


def peak_scores_5s(spark: SparkSession, base: str) -> DataFrame:
    """The main result: 5-second peak running scores per model and member."""
    return _peaks(spark, base, 5)


def peak_scores_1day(spark: SparkSession, base: str) -> DataFrame:
    return _peaks(spark, base, 86_400)


def seed_peak_scores_5s(spark: SparkSession, base: str) -> DataFrame:
    """5-second peaks under the two original models (1 and 2) only."""
    seed = inputs.rules(spark, base).where(F.col("model_id").isin(1, 2))
    return _peaks(spark, base, 5, seed)


def lifetime_peak_and_latest(spark: SparkSession, base: str) -> DataFrame:
    return scoring.lifetime_peak_and_latest(inputs.events(spark, base), inputs.rules(spark, base))


def score_lists_per_event(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_lists_per_event(inputs.events(spark, base), inputs.rules(spark, base))


def fan_out_all_models(spark: SparkSession, base: str) -> DataFrame:
    return scoring.fan_out_all_models(inputs.events(spark, base), inputs.rules(spark, base))


def all_model_running_scores(spark: SparkSession, base: str) -> DataFrame:
    return scoring.all_model_running_scores(inputs.events(spark, base), inputs.rules(spark, base))


def peak_scores_10s_all_models(spark: SparkSession, base: str) -> DataFrame:
    return _peaks(spark, base, 10, routing="all")


def addressed_rule_lookup(spark: SparkSession, base: str) -> DataFrame:
    return scoring.addressed_rule_lookup(inputs.events(spark, base), inputs.rules(spark, base))


def addressed_running_scores(spark: SparkSession, base: str) -> DataFrame:
    return scoring.addressed_running_scores(inputs.events(spark, base), inputs.rules(spark, base))


def addressed_peak_scores(spark: SparkSession, base: str) -> DataFrame:
    return _peaks(spark, base, 5, routing="addressed")


def unknown_model_events(spark: SparkSession, base: str) -> DataFrame:
    return scoring.unknown_model_events(inputs.events(spark, base), inputs.rules(spark, base))


def current_score_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot with the latest scores merged in by (model_id, member_id)."""
    latest = scoring.latest_scores(inputs.events(spark, base), inputs.rules(spark, base))
    return scoring.upsert_current_scores(inputs.snapshot(spark, base), latest)


def score_rows_as_json(spark: SparkSession, base: str) -> DataFrame:
    from memberpulse.sources.sinks import peak_rows_as_json
    return peak_rows_as_json(peak_scores_5s(spark, base))


def arrival_order_peak_scores(spark: SparkSession, base: str) -> DataFrame:
    """5-second peaks in arrival time: events timed and ordered by their record."""
    decoded = messages.decode_messages(inputs.records(spark, base), extra=("kafka_time",))
    arrived = decoded.withColumn("ts", F.col("kafka_time")).drop("kafka_time")
    routed = scoring.route_to_models(arrived, inputs.rules(spark, base))
    return scoring.peak_scores(scoring.running_from_routed(routed), 5)


def wall_clock_peak_scores(spark: SparkSession, base: str) -> DataFrame:
    """5-second peaks in windows of the wall clock when the query runs.

    Events are scored in arrival order; every event is stamped with the time
    of processing, as a processing-time window would see it.
    """
    decoded = messages.decode_messages(inputs.records(spark, base), extra=("kafka_time",))
    arrived = decoded.withColumn("ts", F.col("kafka_time")).drop("kafka_time")
    routed = scoring.route_to_models(arrived, inputs.rules(spark, base))
    running = scoring.running_from_routed(routed).drop("_bucket")
    return scoring.peak_scores(running.withColumn("ts", F.current_timestamp()), 5)
