"""Scoring rules: a model is a set of rules "event type -> points"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rule_totals(rules: DataFrame) -> DataFrame:
    """Points per (model_id, event_type), adding repeated rules; null types dropped.

    Types are kept exactly as stored, so `Pay` and `pay` are different rows.
    """
    return (rules.where(F.col("event_type").isNotNull())
            .groupBy("model_id", "event_type")
            .agg(F.sum("points").cast("long").alias("points")))


def models_by_event_type(rules: DataFrame) -> DataFrame:
    """For each rule event type, the ascending distinct models that score it."""
    return (rules.where(F.col("event_type").isNotNull())
            .groupBy("event_type")
            .agg(F.array_sort(F.collect_set("model_id")).alias("model_ids")))


def model_ids(rules: DataFrame) -> DataFrame:
    """Distinct model ids of the rule table."""
    return rules.select("model_id").where(F.col("model_id").isNotNull()).distinct()
