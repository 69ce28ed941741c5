"""Reference SQL (DuckDB dialect) stating what the scoring queries return.

Each constant is a self-contained query over the tables registered as views
under their own names. The tests run them in DuckDB and compare with the
Spark queries in `scoring_queries`.
"""

_EVENTS = """
ev AS (
  SELECT member_id, event_type, make_timestamp(created_time * 1000) AS ts, seq,
         tenant_id, model_id, channel, money
  FROM behavior_events
  WHERE member_id IS NOT NULL AND event_type IS NOT NULL AND created_time IS NOT NULL
),
rt AS (
  SELECT model_id, event_type, CAST(sum(points) AS BIGINT) AS points
  FROM score_rules WHERE event_type IS NOT NULL GROUP BY model_id, event_type
)"""

_RUNNING = _EVENTS + """,
routed AS (SELECT r.model_id, e.member_id, e.ts, e.seq, e.event_type, r.points
           FROM ev e JOIN rt r ON e.event_type = r.event_type),
running AS (
  SELECT model_id, member_id, ts, seq, points,
         CAST(10 + sum(points) OVER (PARTITION BY model_id, member_id ORDER BY ts, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS score
  FROM routed
)"""


def _peaks(cte: str, source: str, seconds: int) -> str:
    width = seconds * 1_000_000
    return f"""WITH {cte}
SELECT model_id, member_id,
       make_timestamp((epoch_us(ts) // {width}) * {width}) AS window_start,
       make_timestamp((epoch_us(ts) // {width}) * {width} + {width}) AS window_end,
       max(score) AS score
FROM {source} GROUP BY ALL"""


CANONICAL_EVENTS_SQL = f"WITH {_EVENTS} SELECT * FROM ev"

VALIDATE_EVENT_FILES_SQL = """
SELECT seq, member_id,
       CASE WHEN member_id IS NULL THEN 'no_member'
            WHEN event_type IS NULL THEN 'no_type' ELSE 'no_time' END AS reason
FROM behavior_events
WHERE member_id IS NULL OR event_type IS NULL OR created_time IS NULL"""

RULE_TOTALS_SQL = """
SELECT model_id, event_type, CAST(sum(points) AS BIGINT) AS points
FROM score_rules WHERE event_type IS NOT NULL GROUP BY model_id, event_type"""

MODELS_BY_EVENT_TYPE_SQL = """
SELECT event_type, list(DISTINCT model_id ORDER BY model_id) AS model_ids
FROM score_rules WHERE event_type IS NOT NULL GROUP BY event_type"""

DEFAULT_POINTS_SQL = """
SELECT seq, event_type,
       CAST(CASE WHEN event_type = 'login' THEN 1 WHEN event_type = 'pay' THEN 2 ELSE 0 END
            AS BIGINT) AS points
FROM behavior_events"""

ROUTE_TO_MODELS_SQL = f"""WITH {_EVENTS}
SELECT r.model_id, e.member_id, e.ts, e.seq, e.event_type, r.points
FROM ev e JOIN rt r ON e.event_type = r.event_type"""

RUNNING_SCORES_SQL = f"WITH {_RUNNING} SELECT model_id, member_id, ts, seq, score FROM running"

LATEST_SCORES_SQL = f"""WITH {_EVENTS}
SELECT r.model_id, e.member_id, CAST(10 + sum(r.points) AS BIGINT) AS score, max(e.ts) AS last_ts
FROM ev e JOIN rt r ON e.event_type = r.event_type GROUP BY ALL"""

PEAK_SCORES_5S_SQL = _peaks(_RUNNING, "running", 5)

PEAK_SCORES_1DAY_SQL = _peaks(_RUNNING, "running", 86_400)

SEED_PEAK_SCORES_5S_SQL = _peaks(
    _RUNNING.replace("WHERE event_type IS NOT NULL GROUP BY",
                     "WHERE event_type IS NOT NULL AND model_id IN (1, 2) GROUP BY"),
    "running", 5)

LIFETIME_PEAK_AND_LATEST_SQL = f"""WITH {_RUNNING}
SELECT model_id, member_id, max(score) AS peak_score,
       CAST(10 + sum(points) AS BIGINT) AS latest_score, count(*) AS events
FROM running GROUP BY ALL"""

_ALL_MODELS = _EVENTS + """,
models AS (SELECT DISTINCT model_id FROM score_rules),
fanned AS (
  SELECT m.model_id, e.member_id, e.ts, e.seq, e.event_type,
         CAST(coalesce(r.points, 0) AS BIGINT) AS points
  FROM ev e CROSS JOIN models m
  LEFT JOIN rt r ON r.model_id = m.model_id AND r.event_type = e.event_type
),
running AS (
  SELECT model_id, member_id, ts, seq, points,
         CAST(10 + sum(points) OVER (PARTITION BY model_id, member_id ORDER BY ts, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS score
  FROM fanned
)"""

FAN_OUT_ALL_MODELS_SQL = f"WITH {_ALL_MODELS} SELECT model_id, member_id, ts, seq, event_type, points FROM fanned"

ALL_MODEL_RUNNING_SCORES_SQL = f"WITH {_ALL_MODELS} SELECT model_id, member_id, ts, seq, score FROM running"

PEAK_SCORES_10S_ALL_MODELS_SQL = _peaks(_ALL_MODELS, "running", 10)

_ADDRESSED = _EVENTS + """,
models AS (SELECT DISTINCT model_id FROM score_rules),
addr AS (
  SELECT e.*, CASE WHEN regexp_full_match(trim(e.model_id), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(e.model_id) AS BIGINT) END AS addr
  FROM ev e
),
lookup AS (
  SELECT a.addr AS model_id, a.member_id, a.ts, a.seq, a.event_type,
         CAST(coalesce(r.points, 0) AS BIGINT) AS points
  FROM addr a JOIN models m ON a.addr = m.model_id
  LEFT JOIN rt r ON r.model_id = a.addr AND r.event_type = a.event_type
),
running AS (
  SELECT model_id, member_id, ts, seq, points,
         CAST(10 + sum(points) OVER (PARTITION BY model_id, member_id ORDER BY ts, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS score
  FROM lookup
)"""

ADDRESSED_RULE_LOOKUP_SQL = f"WITH {_ADDRESSED} SELECT * FROM lookup"

ADDRESSED_RUNNING_SCORES_SQL = f"WITH {_ADDRESSED} SELECT model_id, member_id, ts, seq, score FROM running"

ADDRESSED_PEAK_SCORES_SQL = _peaks(_ADDRESSED, "running", 5)

UNKNOWN_MODEL_EVENTS_SQL = f"""WITH {_ADDRESSED}
SELECT a.seq, a.member_id, a.model_id,
       CASE WHEN a.model_id IS NULL THEN 'missing'
            WHEN a.addr IS NULL THEN 'not_integer' ELSE 'unknown' END AS reason
FROM addr a LEFT JOIN models m ON a.addr = m.model_id
WHERE m.model_id IS NULL"""

CURRENT_SCORE_UPSERT_SQL = f"""WITH {_EVENTS},
latest AS (
  SELECT r.model_id, e.member_id, CAST(10 + sum(r.points) AS BIGINT) AS score, max(e.ts) AS last_ts
  FROM ev e JOIN rt r ON e.event_type = r.event_type GROUP BY ALL
)
SELECT coalesce(l.model_id, s.model_id) AS model_id, coalesce(l.member_id, s.member_id) AS member_id,
       CASE WHEN l.score IS NOT NULL THEN l.score ELSE s.score END AS score,
       CASE WHEN l.score IS NOT NULL THEN l.last_ts ELSE CAST(s.updated_at AS TIMESTAMP) END AS updated_at
FROM score_snapshot s FULL OUTER JOIN latest l
  ON s.model_id = l.model_id AND s.member_id = l.member_id"""

SCORE_LOAD_SQL = """
WITH points AS (
  SELECT r.model_id, e.member_id, e.ingest_time, r.points
  FROM behavior_events e JOIN score_rules r USING (event_type)
  WHERE e.member_id IS NOT NULL AND e.created_time IS NOT NULL),
saved AS (SELECT DISTINCT * FROM score_snapshot),
new AS (
  SELECT p.model_id, p.member_id, sum(p.points) AS points, max(p.ingest_time) AS at
  FROM points p LEFT JOIN saved s USING (model_id, member_id)
  WHERE s.updated_at IS NULL OR p.ingest_time > s.updated_at GROUP BY ALL)
SELECT model_id, member_id, (coalesce(s.score, 10) + coalesce(n.points, 0))::BIGINT AS score,
       coalesce(n.at, s.updated_at) AS updated_at
FROM saved s FULL JOIN new n USING (model_id, member_id)
"""
