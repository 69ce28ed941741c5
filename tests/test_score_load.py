"""Saved scores continued with new events; late rows counted in arrival order."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from memberpulse.operators import scoring
from memberpulse.plans import inputs
from memberpulse.plans.scoring_sql import SCORE_LOAD_SQL
from memberpulse.sources import sinks
from memberpulse.sources.events import canonical_events
from tests.conftest import data_dir
from tests.oracle import duck, spark_rows


def test_scores_go_on_from_where_they_were_saved(spark, scratch_dir):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        events = canonical_events(inputs.raw_events(spark, base), ("ingest_time",))
        rules, saved = inputs.rules(spark, base), inputs.snapshot(spark, base)
        loaded = scoring.add_new_events(saved, events, rules)
        want = Counter(tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime)
                             and v.tzinfo else v for v in r) for r in duck(base).execute(SCORE_LOAD_SQL).fetchall())
        assert spark_rows(loaded) == want
        table = f"{scratch_dir}/{folder}"
        sinks.replace_table(spark, saved, table)
        middle = events.agg(F.percentile_approx(F.unix_micros("ingest_time"), 0.5)).first()[0]
        for part in (events.where(F.unix_micros("ingest_time") <= middle), events, events):
            now = spark.read.parquet(sinks.current_path(spark, table))
            sinks.replace_table(spark, scoring.add_new_events(now, part, rules), table)
        assert spark_rows(spark.read.parquet(sinks.current_path(spark, table))) == want
