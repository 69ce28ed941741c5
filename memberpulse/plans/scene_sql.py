"""Reference SQL (DuckDB dialect) stating what the scene queries return.

The scenes are spelled out as they are defined in the scene table: each
query is a direct self-join on member positions or an enumeration of run
pairs, the plain way to state the result. The tests run them in DuckDB and
compare with the Spark queries in `scene_queries`.
"""

_BASE = """
ev AS (
  SELECT member_id, event_type, make_timestamp(created_time * 1000) AS ts, seq,
         tenant_id, model_id, channel, money, device
  FROM behavior_events
  WHERE member_id IS NOT NULL AND event_type IS NOT NULL AND created_time IS NOT NULL
),
p AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY ts, seq) AS pos FROM ev),
once AS (SELECT scene_id FROM scenes GROUP BY scene_id HAVING count(*) = 1)"""


def _defined(ctes: str, body: str) -> str:
    """The query `body` over `ctes`, keeping scenes the table defines exactly once."""
    return (f"WITH {ctes}\nSELECT * FROM ({body}) AS q "
            "WHERE scene_id IN (SELECT scene_id FROM once)")


def _ev(alias: str, step: int) -> str:
    return f"{{'step': {step}, 'seq': {alias}.seq, 'ts': {alias}.ts}}"


def _strict(scene: int, types: list[str], bound_us: int | None, extra: str = "",
            gaps: list[int | None] | None = None) -> str:
    aliases = [f"e{i}" for i in range(len(types))]
    joins = " ".join(f"JOIN p {a} ON {a}.member_id = e0.member_id AND {a}.pos = e0.pos + {i}"
                     for i, a in enumerate(aliases) if i)
    conds = []
    for a, t in zip(aliases, types):
        opts = t.split("|")
        conds.append("(" + " OR ".join(f"{a}.event_type = '{o}'" for o in opts) + ")")
    last = aliases[-1]
    if bound_us is not None:
        conds.append(f"epoch_us({last}.ts) - epoch_us(e0.ts) < {bound_us}")
    for i, g in enumerate(gaps or []):
        if g is not None:
            conds.append(f"epoch_us({aliases[i + 1]}.ts) - epoch_us({aliases[i]}.ts) < {g}")
    if extra:
        conds.append(extra)
    events = ", ".join(_ev(a, i + 1) for i, a in enumerate(aliases))
    return (f"SELECT {scene} AS scene_id, e0.member_id, e0.ts AS start_ts, {last}.ts AS end_ts, "
            f"[{events}] AS events, e0.seq AS first_seq, e0.tenant_id, e0.channel, e0.device, "
            f"e0.money, {len(types)} AS n_events "
            f"FROM p e0 {joins} WHERE " + " AND ".join(conds))


H = 3_600_000_000
S = 1_000_000
D = 86_400_000_000

_PLAIN = " UNION ALL ".join([
    _strict(2, ["login", "pay"], 5 * S),
    _strict(3, ["login", "pay"], 6 * H),
    _strict(4, ["view", "click", "pay"], 1 * D),
    _strict(5, ["login", "pay"], None),
    _strict(15, ["search", "view", "click", "pay"], 20 * S),
])

_MATCH_COLS = "scene_id, member_id, start_ts, end_ts, events"

SEED_SCENE_HITS_SQL = _defined(
    _BASE, f"SELECT scene_id, member_id FROM ({_strict(2, ['login', 'pay'], 5 * S)})")

STRICT_SCENE_MATCHES_SQL = _defined(_BASE, f"SELECT {_MATCH_COLS} FROM ({_PLAIN})")

MATCH_DETAIL_SQL = _defined(_BASE, f"""
SELECT scene_id, member_id, start_ts, end_ts, first_seq, tenant_id, channel, device, money,
       n_events FROM ({_PLAIN})""")

OR_STEP_MATCHES_SQL = _defined(
    _BASE, f"SELECT {_MATCH_COLS} FROM ({_strict(11, ['view|click', 'pay'], 6 * H)})")

PER_STEP_LIMIT_MATCHES_SQL = _defined(_BASE, f"""SELECT {_MATCH_COLS} FROM
({_strict(9, ['view', 'click', 'pay'], None, gaps=[12 * H, 6 * H])})""")

CONDITION_STEP_MATCHES_SQL = _defined(_BASE, f"""SELECT {_MATCH_COLS} FROM
({_strict(12, ['login', 'view', 'pay'], 30 * S, extra='coalesce(e2.money >= 500, false)')})""")

# Step events ranked per member and type (with an optional condition).
_RANKED = _BASE + """,
r AS (
  SELECT member_id, event_type, pos, ts, seq, channel,
         row_number() OVER (PARTITION BY member_id, event_type ORDER BY pos) AS rk
  FROM p
),
webclick AS (
  SELECT member_id, pos, ts, seq,
         row_number() OVER (PARTITION BY member_id ORDER BY pos) AS rk
  FROM p WHERE event_type = 'click' AND channel = 'web'
)"""


def _runs(name: str, source: str, where: str, n: int) -> str:
    """Runs of n successive rows of `source` (filtered by `where`) per member."""
    return f"""{name} AS (
  SELECT a.member_id, a.rk, a.pos AS start_pos, a.ts AS start_ts, b.pos AS end_pos, b.ts AS end_ts
  FROM {source} a JOIN {source} b ON b.member_id = a.member_id AND b.rk = a.rk + {n - 1}
   AND {where.replace('X.', 'b.')}
  WHERE {where.replace('X.', 'a.')}
)"""


REPETITION_RUNS_SQL = _defined(f"""{_RANKED},
{_runs('runs', 'r', "X.event_type = 'login'", 3)}""", f"""
SELECT 6 AS scene_id, x.member_id, x.start_ts, x.end_ts,
       list({{'step': 1, 'seq': e.seq, 'ts': e.ts}} ORDER BY e.pos) AS events
FROM runs x JOIN r e ON e.member_id = x.member_id AND e.event_type = 'login'
 AND e.rk BETWEEN x.rk AND x.rk + 2
GROUP BY x.member_id, x.rk, x.start_ts, x.end_ts""")

_SCENE7 = f"""{_runs('l2', 'r', "X.event_type = 'login'", 2)},
{_runs('p2', 'r', "X.event_type = 'pay'", 2)},
s7 AS (SELECT 7 AS scene_id, l.member_id, l.start_ts, count(*) AS hits
       FROM l2 l JOIN p2 y ON y.member_id = l.member_id AND y.start_pos > l.end_pos
       GROUP BY l.member_id, l.rk, l.start_ts)"""

COUNTED_SEQUENCE_MATCHES_SQL = _defined(f"{_RANKED}, {_SCENE7}", """
SELECT scene_id, member_id, CAST(sum(hits) AS BIGINT) AS matches FROM s7 GROUP BY ALL""")

_SCENE8 = f"""{_runs('l10', 'r', "X.event_type = 'login'", 10)},
{_runs('p5', 'r', "X.event_type = 'pay'", 5)},
m8 AS (SELECT l.member_id, l.rk AS lrk, y.rk AS prk, l.start_ts, y.end_ts
       FROM l10 l JOIN p5 y ON y.member_id = l.member_id AND y.start_pos = l.end_pos + 1)"""

ADJACENT_RUN_MATCHES_SQL = _defined(f"{_RANKED}, {_SCENE8}", f"""
SELECT 8 AS scene_id, m.member_id, m.start_ts, m.end_ts,
       list({{'step': CASE WHEN e.event_type = 'login' THEN 1 ELSE 2 END, 'seq': e.seq, 'ts': e.ts}}
            ORDER BY e.pos) AS events
FROM m8 m JOIN r e ON e.member_id = m.member_id
 AND ((e.event_type = 'login' AND e.rk BETWEEN m.lrk AND m.lrk + 9)
   OR (e.event_type = 'pay' AND e.rk BETWEEN m.prk AND m.prk + 4))
GROUP BY m.member_id, m.lrk, m.prk, m.start_ts, m.end_ts""")

_SCENE10 = f"""asof_t AS (SELECT max(ts) AS t FROM ev),
m10 AS (
  SELECT l.member_id, l.ts AS start_ts, make_timestamp(epoch_us(l.ts) + {D}) AS deadline, l.seq
  FROM p l, asof_t
  WHERE l.event_type = 'login' AND epoch_us(l.ts) + {D} <= epoch_us(asof_t.t)
    AND NOT EXISTS (SELECT 1 FROM p y WHERE y.member_id = l.member_id AND y.event_type = 'pay'
                    AND y.pos > l.pos AND epoch_us(y.ts) < epoch_us(l.ts) + {D})
)"""

ABSENCE_SCENE_MATCHES_SQL = _defined(f"{_BASE}, {_SCENE10}", """
SELECT 10 AS scene_id, member_id, start_ts, deadline,
       [{'step': 1, 'seq': seq, 'ts': start_ts}] AS events FROM m10""")

_BOUNDED = f"""{_runs('e3', 'r', "X.event_type = 'error'", 3)},
s13 AS (SELECT 13 AS scene_id, x.member_id, x.start_ts, count(*) AS hits
        FROM e3 x JOIN p y ON y.member_id = x.member_id AND y.event_type = 'logout'
         AND y.pos > x.end_pos AND epoch_us(y.ts) - epoch_us(x.start_ts) < {H}
        GROUP BY x.member_id, x.rk, x.start_ts),
{_runs('v2', 'r', "X.event_type = 'view'", 2)},
s14 AS (SELECT 14 AS scene_id, x.member_id, x.start_ts, count(*) AS hits
        FROM v2 x JOIN p y ON y.member_id = x.member_id AND y.event_type = 'logout'
         AND y.pos > x.end_pos AND epoch_us(y.ts) - epoch_us(x.start_ts) < {2 * D}
         AND NOT EXISTS (SELECT 1 FROM p z WHERE z.member_id = x.member_id
                         AND z.event_type = 'pay' AND z.pos > x.end_pos AND z.pos < y.pos)
        GROUP BY x.member_id, x.rk, x.start_ts),
{_runs('c4', 'webclick', "true", 4)},
s16 AS (SELECT 16 AS scene_id, member_id, start_ts, 1 AS hits FROM c4
        WHERE epoch_us(end_ts) - epoch_us(start_ts) < {2 * H})"""

COUNTED_SCENE_BOUNDED_SQL = _defined(f"{_RANKED}, {_BOUNDED}", """
SELECT scene_id, member_id, CAST(sum(hits) AS BIGINT) AS matches
FROM (SELECT * FROM s13 UNION ALL SELECT * FROM s14 UNION ALL SELECT * FROM s16) GROUP BY ALL""")

_ALL_STARTS = f"""{_RANKED}, {_SCENE7}, {_SCENE8}, {_SCENE10}, {_BOUNDED},
{_runs('l3', 'r', "X.event_type = 'login'", 3)},
strict AS ({_PLAIN} UNION ALL {_strict(9, ['view', 'click', 'pay'], None, gaps=[12 * H, 6 * H])}
  UNION ALL {_strict(11, ['view|click', 'pay'], 6 * H)}
  UNION ALL {_strict(12, ['login', 'view', 'pay'], 30 * S, extra='coalesce(e2.money >= 500, false)')}),
starts AS (
  SELECT scene_id, member_id, start_ts, 1 AS hits FROM strict
  UNION ALL SELECT 6, member_id, start_ts, 1 FROM l3
  UNION ALL SELECT scene_id, member_id, start_ts, hits FROM s7
  UNION ALL SELECT 8, member_id, start_ts, 1 FROM m8
  UNION ALL SELECT 10, member_id, start_ts, 1 FROM m10
  UNION ALL SELECT scene_id, member_id, start_ts, hits FROM s13
  UNION ALL SELECT scene_id, member_id, start_ts, hits FROM s14
  UNION ALL SELECT scene_id, member_id, start_ts, hits FROM s16
)"""

MULTI_SCENE_HITS_SQL = _defined(_ALL_STARTS, """
SELECT scene_id, member_id, CAST(sum(hits) AS BIGINT) AS hits FROM starts GROUP BY ALL""")

SCENE_HIT_COUNTS_DAILY_SQL = _defined(_ALL_STARTS, """
SELECT scene_id, CAST(start_ts AS DATE) AS hit_date, CAST(sum(hits) AS BIGINT) AS hits,
       count(DISTINCT member_id) AS members
FROM starts GROUP BY ALL""")

VALIDATE_SCENES_SQL = """
SELECT scene_id, reason IS NULL AS valid, reason FROM (
  SELECT scene_id, CASE
    WHEN count(*) OVER (PARTITION BY scene_id) > 1 THEN 'repeated_id'
    WHEN steps IS NULL OR len(steps) = 0 THEN 'no_steps'
    WHEN structure IS NULL OR structure NOT IN ('strict', 'counted') THEN 'bad_structure'
    WHEN time_scope IS NULL OR time_scope NOT IN ('scene', 'step') THEN 'bad_scope'
    WHEN structure = 'counted' AND len(list_filter(steps, lambda s: coalesce(s.occurs, true)
         AND (s.times IS NULL OR s.times < 1))) > 0 THEN 'bad_times'
    WHEN len(list_filter(steps, lambda s: ((s.time_unit IS NULL) <> (s.time_value IS NULL))
         OR (s.time_unit IS NOT NULL AND s.time_unit NOT IN ('second', 'hour', 'day'))
         OR (s.time_value IS NOT NULL AND s.time_value <= 0))) > 0 THEN 'bad_bound'
    WHEN coalesce(steps[1].connector = 'or', false) THEN 'bad_connector'
    WHEN len(list_filter(range(1, len(steps) + 1), lambda i: NOT coalesce(steps[i].occurs, true) AND (
         i = 1 OR structure = 'strict'
         OR (i < len(steps) AND coalesce(steps[i + 1].adjacent, false))
         OR (i = len(steps) AND (steps[1].time_unit IS NULL OR steps[1].time_value IS NULL)))))
         > 0 THEN 'bad_absence'
  END AS reason
  FROM scenes
)"""
