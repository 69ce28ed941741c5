"""Reference SQL (DuckDB dialect) stating what the jobs in `score_jobs` return."""

from memberpulse.plans.scene_sql import MULTI_SCENE_HITS_SQL
from memberpulse.plans.scoring_sql import LATEST_SCORES_SQL, PEAK_SCORES_5S_SQL

SCORE_HISTORY_SQL = """
WITH daily AS (
  SELECT r.model_id, e.member_id, CAST(e.ingest_time AS DATE) AS d, sum(r.points) AS points
  FROM behavior_events e JOIN score_rules r ON e.event_type = r.event_type
  WHERE e.member_id IS NOT NULL AND e.created_time IS NOT NULL GROUP BY ALL
), scores AS (
  SELECT model_id, member_id, d,
         CAST(10 + sum(points) OVER (PARTITION BY model_id, member_id ORDER BY d) AS BIGINT) AS score FROM daily
), changes AS (
  SELECT * FROM scores
  QUALIFY lag(score) OVER (PARTITION BY model_id, member_id ORDER BY d) IS DISTINCT FROM score
)
SELECT model_id, member_id, d AS valid_from,
       lead(d) OVER (PARTITION BY model_id, member_id ORDER BY d) AS valid_to, score
FROM changes"""

# Peaks of all events against peaks of those that are not over two hours behind an earlier arrival.
LATE_SCORE_REPAIR_SQL = f"""
WITH arrivals AS (
  SELECT *, max(created_time) OVER (ORDER BY ingest_time, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS largest
  FROM behavior_events WHERE member_id IS NOT NULL AND event_type IS NOT NULL AND created_time IS NOT NULL
), timely AS (
  SELECT * FROM arrivals WHERE largest IS NULL OR created_time >= largest - 7200000
), stored AS ({PEAK_SCORES_5S_SQL.replace("FROM behavior_events", "FROM timely")}
), repaired AS ({PEAK_SCORES_5S_SQL})
SELECT r.model_id, r.member_id, r.window_start, r.window_end, s.score AS old_score, r.score AS new_score
FROM repaired r LEFT JOIN stored s USING (model_id, member_id, window_start)
WHERE s.score IS DISTINCT FROM r.score"""

MEMBER_EVALUATION_SQL = f"""
WITH latest AS ({LATEST_SCORES_SQL}), hit AS ({MULTI_SCENE_HITS_SQL}), members AS (
  SELECT member_id, count(*) AS events, make_timestamp(max(created_time) * 1000) AS last_ts
  FROM behavior_events WHERE member_id IS NOT NULL AND event_type IS NOT NULL AND created_time IS NOT NULL
  GROUP BY member_id
), placed AS (
  SELECT *, rank() OVER (PARTITION BY model_id ORDER BY score DESC) AS place FROM latest
), scores AS (
  SELECT member_id, list({{'model_id': model_id, 'score': score, 'place': place}} ORDER BY model_id) AS scores
  FROM placed GROUP BY member_id
), scenes_of AS (
  SELECT member_id, list({{'scene_id': scene_id, 'hits': hits}} ORDER BY scene_id) AS scenes FROM hit GROUP BY member_id
)
SELECT member_id, events, last_ts, coalesce(scores, []) AS scores, coalesce(scenes, []) AS scenes
FROM members LEFT JOIN scores USING (member_id) LEFT JOIN scenes_of USING (member_id)"""

RULE_AUDIT_SQL = """
WITH ev AS (
  SELECT member_id, event_type FROM behavior_events
  WHERE member_id IS NOT NULL AND event_type IS NOT NULL AND created_time IS NOT NULL
)
SELECT r.rule_id, r.model_id, r.event_type,
       count(*) FILTER (e.event_type = r.event_type) AS events,
       count(DISTINCT e.member_id) FILTER (e.event_type = r.event_type) AS members,
       CAST(r.points * count(*) FILTER (e.event_type = r.event_type) AS BIGINT) AS total_points,
       count(*) FILTER (e.event_type != r.event_type) AS missed_events
FROM score_rules r LEFT JOIN ev e
  ON trim(translate(e.event_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
   = trim(translate(r.event_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
GROUP BY r.rule_id, r.model_id, r.event_type, r.points"""
