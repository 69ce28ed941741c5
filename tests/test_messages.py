"""Unusual topic records and model ids (all made up for these tests)."""

from __future__ import annotations

import pytest

from memberpulse.operators import scoring
from memberpulse.sources import messages
from memberpulse.sources.schemas import SCORE_RULES
from memberpulse.streaming.jobs import snapshot_rules

GOOD = '{"table": "t", "payload": {"member_id": "m", "type": "login", "created_time": 1000}}'


def record(member='"m"', time="1000"):
    return f'{{"payload": {{"member_id": {member}, "type": "login", "created_time": {time}}}}}'


@pytest.mark.parametrize("value,reason", [
    (GOOD, None), (f" {GOOD}\n ", None), (f"{GOOD} xyz", "bad_json"), (GOOD + GOOD, "bad_json"),
    (f"{GOOD},{GOOD}", "bad_json"), (f"{GOOD}],[{GOOD}", "bad_json"), (f"{GOOD}] junk }}", "bad_json"),
    (GOOD.replace('"member_id"', '"x": 1, "x": 2, "member_id"'), None), (f'{GOOD},"end of value"', "bad_json"),
    ("[]", "bad_json"), ("", "bad_json"), (None, "bad_json"), ("{}", "no_payload"),
    (record("99999999999999999999"), None), (record("7"), None), (record("7.5"), "no_member"),
    (record(time="9000000000000000000"), None), (record(time='"9"'), "no_time"),
])
def test_records(spark, value, reason):
    records = spark.createDataFrame([(1, 2, value)], "kafka_partition int, kafka_offset long, value string")
    rejects = [r["reason"] for r in messages.reject_messages(records).collect()]
    assert rejects == ([reason] if reason else [])
    decoded = messages.decode_messages(records).collect()
    assert len(decoded) == (reason is None)
    if "9999" in (value or ""):
        assert decoded[0]["member_id"] == "99999999999999999999"


def test_model_ids(spark):
    texts = {"1": None, " 1 ": None, "1\n": "not_integer", "x": "not_integer", "8": "unknown",
             "99999999999999999999": "unknown", None: "missing"}
    events = spark.createDataFrame([(i, "m", t) for i, t in enumerate(texts)], "seq long, member_id string, model_id string")
    rules = spark.createDataFrame([(1, 1, "login", 5)], SCORE_RULES)
    found = {r["model_id"]: r["reason"] for r in scoring.unknown_model_events(events, rules).collect()}
    assert found == {t: why for t, why in texts.items() if why}


def test_a_restart_keeps_the_rules_it_began_with(spark, scratch_dir):
    def write(points):
        spark.createDataFrame([(1, 1, "login", points)], SCORE_RULES).write.mode("overwrite").parquet(f"{scratch_dir}/rules")

    for points in (5, 100):
        write(points)
        rules = snapshot_rules(spark, f"{scratch_dir}/rules", f"{scratch_dir}/checkpoint")
        assert [r["points"] for r in rules.collect()] == [5]
