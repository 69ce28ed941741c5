"""Jobs on topic records: event files landed once, alerts with the scores of their moment."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from memberpulse.plans import inputs, jobs
from memberpulse.sources import messages, sinks, tables
from memberpulse.sources.scenes import compile_scenes
from memberpulse.streaming.jobs import scene_alert_job
from tests.conftest import data_dir
from tests.oracle import spark_rows

EPOCH = datetime(1970, 1, 1)


def test_landing_records_again_adds_nothing(spark, scratch_dir):
    for folder in ("sf0.01", "odd"):
        path = tables.table_path(data_dir(folder), "raw_messages")
        records = inputs.records(spark, data_dir(folder))
        out, rejects = f"{scratch_dir}/{folder}", f"{scratch_dir}/{folder}-rejects"
        part = f"{scratch_dir}/{folder}-part"
        records.where("kafka_offset % 3 = 0").write.parquet(part)
        jobs.topic_landing_job(spark, part, out, rejects)
        once = spark_rows(jobs.topic_landing_job(spark, path, out, rejects))
        assert spark_rows(jobs.topic_landing_job(spark, path, out, rejects)) == once
        assert spark_rows(spark.read.parquet(rejects)) == spark_rows(messages.reject_messages(records))

        good = {r.seq for r in messages.decode_messages(records).select("seq").collect()}
        want = {}
        for r in records.collect():
            seq = (r.kafka_partition << 48) + r.kafka_offset
            if seq in good:
                want[r.topic, seq] = r
        landed = jobs.topic_landing_job(spark, path, out, rejects).collect()
        assert len(landed) == len(want)
        by_seq = {seq: r for (_, seq), r in want.items()}
        for row in landed:
            payload = json.loads(by_seq[row.seq].value)["payload"]
            assert row.created_time == payload["created_time"]
            assert row.event_date == (EPOCH + timedelta(milliseconds=row.created_time)).strftime("%Y-%m-%d")
            assert row.ingest_time == by_seq[row.seq].kafka_time
            for name, field in (("source_id", "sourceId"), ("stay", "stay")):
                value = payload.get(field)
                assert getattr(row, name) == (value if type(value) is int else None)
            for name in ("tenant_id", "account_id", "ip", "device", "order_id", "model_id", "commodity_id"):
                value = payload.get(name)
                assert getattr(row, name) == (value if isinstance(value, str) else None)


def _alerts(events, scenes, rules):
    """Plain walk over each member's events; plain strict scenes without conditions or step limits."""
    points = defaultdict(lambda: defaultdict(int))
    for r in rules:
        points[r.event_type][r.model_id] += r.points
    members = defaultdict(list)
    for e in events:
        members[e.member_id].append(e)
    found = Counter()
    for member, own in members.items():
        own.sort(key=lambda e: (e.ts, e.seq))
        scores, after = {}, []
        for e in own:
            for model, gain in points.get(e.event_type, {}).items():
                scores[model] = scores.get(model, 10) + gain
            after.append(tuple(sorted(scores.items())))
        for sc in scenes:
            size = len(sc.steps)
            for i in range(len(own) - size + 1):
                run = own[i:i + size]
                if (all(e.event_type in st.types for e, st in zip(run, sc.steps))
                        and (sc.bound is None or (run[-1].ts - run[0].ts) / timedelta(microseconds=1) < sc.bound)):
                    found[sc.scene_id, member, run[0].ts, run[-1].ts, after[i + size - 1]] += 1
    return found


def test_alerts_carry_the_scores_of_their_moment_and_outlive_a_restart(spark, scratch_dir):
    base = data_dir("sf0.01")
    records, p = inputs.records(spark, base), {n: tables.table_path(base, n) for n in ("score_rules", "scenes")}
    source = f"{scratch_dir}/records"
    places = [f"{scratch_dir}/{n}" for n in ("alerts", "events", "quarantine", "checkpoint")]

    def run(rules_path):
        return scene_alert_job(spark, tables.stream_table(spark, source, "raw_messages"), rules_path, p["scenes"], *places)

    records.where("kafka_offset % 2 = 1").write.parquet(source)
    run(p["score_rules"])
    records.where("kafka_offset % 2 = 0").write.mode("append").parquet(source)
    other_rules = f"{scratch_dir}/rules"
    inputs.rules(spark, base).selectExpr("rule_id", "model_id", "event_type", "points + 100 as points").write.parquet(other_rules)
    alerts = run(other_rules).collect()  # the rules of the first run hold

    plain = [sc for sc in compile_scenes(inputs.scenes(spark, base)) if sc.structure == "strict"
             and sc.time_scope == "scene" and not any(c for st in sc.steps for _, c in st.alternatives)]
    ids = {sc.scene_id for sc in plain}

    def check(alerts, records):
        got = Counter((r.scene_id, r.member_id, r.start_ts, r.end_ts, tuple((s.model_id, s.score) for s in r.scores))
                      for r in alerts if r.scene_id in ids)
        want = _alerts(messages.decode_messages(records).collect(), plain, inputs.rules(spark, base).collect())
        assert want and got == want

    check(alerts, records)
    assert spark_rows(jobs.scene_alert_run(spark, base)) == spark_rows(run(p["score_rules"]))

    # Only some members have news now; the alerts of all others are taken over.
    version = sinks.newest_version(spark, places[0])
    again = records.where("kafka_offset % 97 = 5")
    members = messages.decode_messages(again).select("member_id").distinct().count()
    assert 0 < members < messages.decode_messages(records).select("member_id").distinct().count()
    again.write.mode("append").parquet(source)
    check(run(other_rules).collect(), records.unionByName(again))
    assert sinks.newest_version(spark, places[0]) > version


def test_alerts_of_an_empty_topic(spark, scratch_dir):
    base = data_dir("sf0.001")
    records, source = inputs.records(spark, base), f"{scratch_dir}/none"
    records.limit(0).write.parquet(source)

    def run():
        return scene_alert_job(spark, tables.stream_table(spark, source, "raw_messages"), tables.table_path(base, "score_rules"),
                               tables.table_path(base, "scenes"), *(f"{scratch_dir}/none-{i}" for i in range(4)))

    assert run().count() == run().count() == 0
    records.write.mode("append").parquet(source)
    assert spark_rows(run()) == spark_rows(jobs.scene_alert_run(spark, base))
