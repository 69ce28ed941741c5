"""Declared schemas of the tables the jobs read and write.

Files are always read with these schemas, never inferred, so a malformed file
fails fast and scans prune to the columns a job uses.
"""

from pyspark.sql import types as T

BEHAVIOR_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("created_time", T.LongType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("stay", T.LongType()),
    T.StructField("money", T.DecimalType(18, 2)),
    T.StructField("ip", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("system", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("commodity_id", T.StringType()),
    T.StructField("activity_id", T.StringType()),
    T.StructField("active_marking_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

RAW_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCORE_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("points", T.LongType()),
])

SCENE_STEP = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("occurs", T.BooleanType()),
    T.StructField("connector", T.StringType()),
    T.StructField("times", T.IntegerType()),
    T.StructField("time_unit", T.StringType()),
    T.StructField("time_value", T.LongType()),
    T.StructField("adjacent", T.BooleanType()),
    T.StructField("condition", T.StringType()),
])

SCENES = T.StructType([
    T.StructField("scene_id", T.LongType()),
    T.StructField("structure", T.StringType()),
    T.StructField("time_scope", T.StringType()),
    T.StructField("steps", T.ArrayType(SCENE_STEP)),
])

SCORE_SNAPSHOT = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

# The canonical event frame every operator consumes.
CANONICAL_EVENTS = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("money", T.DecimalType(18, 2)),
])

CANONICAL_COLUMNS = [f.name for f in CANONICAL_EVENTS.fields]

TABLES = {
    "behavior_events": BEHAVIOR_EVENTS,
    "raw_messages": RAW_MESSAGES,
    "score_rules": SCORE_RULES,
    "scenes": SCENES,
    "score_snapshot": SCORE_SNAPSHOT,
}
