"""Wire messages: decode topic records into events, quarantine the rest, encode.

A record is one JSON envelope `{"table": ..., "payload": {...}}`. Decoding
parses each value once into a VARIANT (JVM-side, no Python) and reads the
payload fields with their JSON types, so `"7"` and `7` can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberpulse.functions import epoch_millis_to_ts
from memberpulse.sources.schemas import BEHAVIOR_EVENTS

# Kafka offsets fit in 48 bits; the partition fills the bits above them.
OFFSET_BITS = 48

_END = "end of value"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _kind(v: Column) -> Column:
    """JSON type name of a variant value; null when the field is absent."""
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    """True for a JSON object: only objects cast to a struct (absent fields give null)."""
    return F.try_variant_get(v, "$", "struct<_probe: int>").isNotNull()


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == "STRING", F.lit(False))


def _is_integer(v: Column) -> Column:
    return F.coalesce(_kind(v).isin(_INTEGER_TYPES), F.lit(False))


def _is_whole_number(v: Column) -> Column:
    """True for integers of any length; those beyond 64 bits are held as decimals."""
    return _is_integer(v) | F.coalesce(_kind(v).rlike(r"^DECIMAL\(\d+,0\)"), F.lit(False))


def _is_number(v: Column) -> Column:
    pattern = "^(" + "|".join(_NUMBER_PREFIXES) + ")"
    return F.coalesce(_kind(v).rlike(pattern), F.lit(False))


def _parsed(records: DataFrame) -> DataFrame:
    """Attach the parsed envelope and its payload fields as variants.

    The value is parsed once per record: the parse sits below a generator
    (`inline` of a one-element array), which filters on the decode reason
    cannot be pushed through, so they reuse the parsed variant instead of
    parsing again in every branch.
    """
    # Before a mark in an array, so that a value which is more or less than one JSON text is an error.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(f',"{_END}"]')))
    whole = ((F.try_variant_get(framed, "$[1]", "string") == _END) & F.try_variant_get(framed, "$[2]", "variant").isNull())
    v = F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))
    # Of a repeated key the last value counts, as in most JSON readers.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    once = records.select("*", F.inline(F.array(F.struct(v.alias("_v")))))
    return (once
            .withColumn("_payload", _field(F.col("_v"), "$.payload"))
            .withColumn("_member", _field(F.col("_payload"), "$.member_id"))
            .withColumn("_type", _field(F.col("_payload"), "$.type"))
            .withColumn("_time", _field(F.col("_payload"), "$.created_time")))


def _reason() -> Column:
    """First reason a parsed record cannot be decoded, or null."""
    return (F.when(~_is_object(F.col("_v")), F.lit("bad_json"))
            .when(~_is_object(F.col("_payload")), F.lit("no_payload"))
            .when(~(_is_string(F.col("_member")) | _is_whole_number(F.col("_member"))),
                  F.lit("no_member"))
            .when(~_is_string(F.col("_type")), F.lit("no_type"))
            .when(~_is_integer(F.col("_time")), F.lit("no_time")))


def _text(payload: Column, name: str) -> Column:
    v = _field(payload, f"$.{name}")
    return F.when(_is_string(v), F.try_variant_get(v, "$", "string"))


def classify_messages(records: DataFrame) -> DataFrame:
    """Records with a `_reason` column (null when decodable) and parsed fields."""
    return _parsed(records).withColumn("_reason", _reason())


def decoded_columns(seq: Column) -> list[Column]:
    """Canonical event columns of `classify_messages` output; meaningful where `_reason` is null."""
    p = F.col("_payload")
    money = _field(p, "$.money")
    return [
        F.try_variant_get(F.col("_member"), "$", "string").alias("member_id"),
        F.try_variant_get(F.col("_type"), "$", "string").alias("event_type"),
        epoch_millis_to_ts(F.try_variant_get(F.col("_time"), "$", "bigint")).alias("ts"),
        seq.alias("seq"),
        _text(p, "tenant_id").alias("tenant_id"),
        _text(p, "model_id").alias("model_id"),
        _text(p, "channel").alias("channel"),
        F.when(_is_number(money), F.try_variant_get(money, "$", "decimal(18,2)"))
        .alias("money"),
    ]


def record_seq() -> Column:
    """Sequence number of a topic record: partition in the high bits, then offset."""
    return (F.col("kafka_partition").cast("long") * F.lit(1 << OFFSET_BITS)
            + F.col("kafka_offset"))


def decode_classified(classified: DataFrame, seq_from_payload: bool = False,
                      extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Decodable rows of `classify_messages` output as canonical events."""
    if seq_from_payload:
        seq = F.try_variant_get(F.col("_payload"), "$.seq", "bigint")
    else:
        seq = record_seq()
    return classified.where(F.col("_reason").isNull()).select(*decoded_columns(seq), *extra)


def rejects_classified(classified: DataFrame) -> DataFrame:
    """Undecodable rows of `classify_messages` output: the value and the reason."""
    return classified.where(F.col("_reason").isNotNull()).select(
        "value", F.col("_reason").alias("reason"))


def event_file_rows(classified: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Decodable rows of `classify_messages` output in the columns of landed event files.

    `event_date` is the UTC date of the event time, whatever date the payload names.
    """
    p = F.col("_payload")
    made = {c.name: _text(p, c.name) for c in BEHAVIOR_EVENTS if c.dataType.typeName() == "string"}
    made |= {name: F.when(_is_integer(_field(p, f"$.{field}")), F.try_variant_get(p, f"$.{field}", "bigint"))
             for name, field in (("source_id", "sourceId"), ("stay", "stay"))}
    money = _field(p, "$.money")
    time = F.try_variant_get(F.col("_time"), "$", "bigint")
    day = F.floor(time / F.lit(86_400_000)).try_cast("int")
    made |= {
        "seq": record_seq(),
        "member_id": F.try_variant_get(F.col("_member"), "$", "string"),
        "event_type": F.try_variant_get(F.col("_type"), "$", "string"),
        "created_time": time,
        "event_date": F.date_add(F.lit("1970-01-01").cast("date"), day).cast("string"),
        "money": F.when(_is_number(money), F.try_variant_get(money, "$", "decimal(18,2)")),
        "ingest_time": F.col("kafka_time"),
    }
    return classified.where(F.col("_reason").isNull()).select(
        *[made[name].alias(name) for name in BEHAVIOR_EVENTS.names], *extra)


def decode_messages(records: DataFrame, seq_from_payload: bool = False,
                    extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Topic records to canonical events; undecodable records are left out.

    `seq` is `kafka_partition * 2^48 + kafka_offset`, or the payload's `seq`
    field with `seq_from_payload=True` (for envelopes written by
    `encode_events`). `extra` keeps record columns such as `kafka_time`.
    """
    return decode_classified(classify_messages(records), seq_from_payload, extra)


def reject_messages(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, unchanged, with the first failing reason."""
    return rejects_classified(classify_messages(records))


def encode_events(events: DataFrame) -> DataFrame:
    """Canonical events as JSON envelopes `{table, payload}` in a `value` column.

    The payload carries `member_id`, `type`, `created_time` (epoch ms), `seq`,
    `tenant_id`, `model_id`, `channel` and `money`; null fields are omitted.
    """
    payload = F.struct(
        F.col("member_id"),
        F.col("event_type").alias("type"),
        F.unix_millis(F.col("ts")).alias("created_time"),
        F.col("seq"),
        F.col("tenant_id"),
        F.col("model_id"),
        F.col("channel"),
        F.col("money"),
    )
    envelope = F.struct(F.col("tenant_id").alias("table"), payload.alias("payload"))
    return events.select(F.to_json(envelope).alias("value"))
