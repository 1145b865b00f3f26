"""Reference SQL (DuckDB dialect) for the traffic jobs, used to test them.

Each constant is a complete query over the input tables registered as
views under their own names (``app_log``, ``dim_base_province``).  They are
written in the plainest form - whole-device windows, direct running maxima -
to cross-check the bucketed Spark plans.
"""

# Parsed behaviour-log lines, the reason a line is unusable, and the repaired new flag.
LOG_CTE = r"""
WITH raw AS (
  SELECT topic_offset, received_at, payload,
         CASE WHEN json_valid(payload) THEN payload::JSON END AS j
  FROM app_log
), cls AS (
  SELECT *,
    CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.ts' AS BIGINT)
         WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j->>'$.ts', '[0-9]+')
           THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(j, '$.common') IS DISTINCT FROM 'OBJECT' THEN 'no_common'
         WHEN json_type(j, '$.common.mid') IS DISTINCT FROM 'VARCHAR' OR j->>'$.common.mid' = '' THEN 'no_mid'
         WHEN ts IS NULL THEN 'no_ts' END AS reason
  FROM raw
), acc AS (
  SELECT topic_offset, ts,
    DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day,
    j->>'$.common.mid' AS mid, j->>'$.common.is_new' AS is_new_raw,
    j->>'$.common.ch' AS ch, j->>'$.common.vc' AS vc, j->>'$.common.ar' AS ar,
    j->>'$.common.uid' AS uid,
    coalesce(json_type(j, '$.start') = 'OBJECT' AND len(json_keys(j, '$.start')) > 0, false) AS is_start,
    coalesce(json_type(j, '$.page') = 'OBJECT', false) AS has_page,
    j->>'$.page.page_id' AS page_id, j->>'$.page.last_page_id' AS last_page_id,
    CASE WHEN json_type(j, '$.page.during_time') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(j->>'$.page.during_time' AS BIGINT) END AS during_time,
    j->>'$.page.item' AS page_item, j->>'$.page.item_type' AS page_item_type,
    CASE WHEN json_type(j, '$.displays') = 'ARRAY' THEN json_array_length(j, '$.displays') ELSE 0 END AS n_disp,
    coalesce(json_type(j, '$.err') = 'OBJECT', false) AS has_err,
    CASE WHEN json_type(j, '$.err.error_code') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(j->>'$.err.error_code' AS BIGINT) END AS error_code,
    j
  FROM cls WHERE reason IS NULL
), firsts AS (
  SELECT mid, min(day) AS first_day FROM acc WHERE is_new_raw = '1' GROUP BY mid
), lines AS (
  SELECT acc.*, firsts.first_day,
    CASE WHEN is_new_raw = '1' AND day <> first_day THEN '0' ELSE is_new_raw END AS is_new
  FROM acc LEFT JOIN firsts USING (mid)
), pages AS (
  SELECT * FROM lines WHERE NOT is_start
), events AS (
  SELECT *, coalesce(last_page_id, '') = '' AS entry FROM pages WHERE has_page
), entries AS (
  SELECT * FROM events WHERE entry
), shows AS (
  SELECT topic_offset, pos + 1 AS item_pos, page_id, day,
    json_extract(j, '$.displays[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(n_disp AS BIGINT))) AS pos FROM pages WHERE n_disp > 0)
), displays AS (
  SELECT topic_offset, CAST(item_pos AS INTEGER) AS item_pos, page_id, day,
    e->>'$.display_type' AS display_type, e->>'$.item' AS item, e->>'$.item_type' AS item_type,
    CASE WHEN json_type(e, '$.order') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.order' AS BIGINT) END AS display_order,
    CASE WHEN json_type(e, '$.pos_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.pos_id' AS BIGINT) END AS pos_id
  FROM shows
), nexts AS (
  SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, topic_offset) AS next_ts FROM events
), bounce AS (
  SELECT * FROM nexts WHERE entry AND (next_ts IS NULL OR next_ts >= ts + 10000)
), bounce30 AS (
  SELECT * FROM nexts WHERE entry AND (next_ts IS NULL OR next_ts >= ts + 1800000)
), uv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts, topic_offset) AS rn FROM entries
  ) WHERE rn = 1
)
"""

LOG_REJECTS = LOG_CTE + """
SELECT topic_offset, received_at, reason FROM cls WHERE reason IS NOT NULL
"""

NEW_VISITOR_REPAIR = LOG_CTE + """
SELECT topic_offset, mid, day, is_new_raw, is_new FROM lines
"""

LOG_SPLIT = LOG_CTE + """
SELECT 'start' AS kind, topic_offset, 0 AS item_pos, mid, is_new, page_id, ts, NULL::VARCHAR AS item
FROM lines WHERE is_start
UNION ALL
SELECT 'page', topic_offset, 0, mid, is_new, page_id, ts, NULL FROM pages
UNION ALL
SELECT 'display', topic_offset, item_pos, NULL, NULL, page_id, NULL, item FROM displays
"""

START_LOG = LOG_CTE + """
SELECT topic_offset, mid, is_new, ch, vc, ar, ts, j->>'$.start.entry' AS entry,
  CASE WHEN json_type(j, '$.start.loading_time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.start.loading_time' AS BIGINT) END AS loading_time,
  CASE WHEN json_type(j, '$.start.open_ad_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.start.open_ad_id' AS BIGINT) END AS open_ad_id,
  CASE WHEN json_type(j, '$.start.open_ad_ms') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.start.open_ad_ms' AS BIGINT) END AS open_ad_ms,
  CASE WHEN json_type(j, '$.start.open_ad_skip_ms') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.start.open_ad_skip_ms' AS BIGINT) END AS open_ad_skip_ms
FROM lines WHERE is_start
"""

PAGE_LOG = LOG_CTE + """
SELECT topic_offset, mid, is_new, ch, vc, ar, ts, has_page, page_id, last_page_id, during_time,
  CAST(n_disp AS INTEGER) AS display_count
FROM pages
"""

DISPLAY_LOG = LOG_CTE + """
SELECT topic_offset, item_pos, page_id, display_type, item, item_type, display_order, pos_id FROM displays
"""

SESSION_ENTRIES = LOG_CTE + """
SELECT topic_offset, mid, is_new, ch, vc, ar, ts, day, page_id FROM entries
"""

UNIQUE_VISIT = LOG_CTE + """
SELECT mid, day, topic_offset, ts, page_id, is_new, ch, vc, ar FROM uv
"""

BOUNCE_DETECT = LOG_CTE + """
SELECT topic_offset, mid, ts, day, page_id, is_new, ch, vc, ar FROM bounce
"""

BOUNCE_DETECT_30MIN = LOG_CTE + """
SELECT topic_offset, mid, ts, day, page_id FROM bounce30
"""

_MEASURES = """
, measures AS (
  SELECT vc, ch, ar, is_new, 0 AS uv_ct, 1 AS pv_ct, CASE WHEN entry THEN 1 ELSE 0 END AS sv_ct, 0 AS uj_ct,
         coalesce(during_time, 0) AS dur_sum, ts FROM events
  UNION ALL SELECT vc, ch, ar, is_new, 1, 0, 0, 0, 0, ts FROM uv
  UNION ALL SELECT vc, ch, ar, is_new, 0, 0, 0, 1, 0, ts FROM bounce
)
"""


def _window_stats(window_ms: int) -> str:
    return LOG_CTE + _MEASURES + f"""
SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + {window_ms}) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       vc, ch, ar, is_new,
       sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct, sum(sv_ct)::BIGINT AS sv_ct,
       sum(uj_ct)::BIGINT AS uj_ct, sum(dur_sum)::BIGINT AS dur_sum, min(ts) AS ts
FROM (SELECT *, ts - (ts % {window_ms}) AS w FROM measures)
GROUP BY w, vc, ch, ar, is_new
"""


VISITOR_STATS = _window_stats(10_000)
VISITOR_STATS_DAILY = _window_stats(86_400_000)

RAW_LOG_ARCHIVE = """
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, topic_offset, payload AS line
FROM app_log WHERE payload IS NOT NULL
"""

HOURLY_ACTIVE_DEVICES = LOG_CTE + """
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS hour_start, ch,
       count(DISTINCT mid) AS devices, count(*) AS pv
FROM events GROUP BY ALL
"""

PAGE_VIEW_DAILY = LOG_CTE + """
SELECT day, page_id, count(*) AS pv, count(DISTINCT mid) AS devices,
       sum(coalesce(during_time, 0))::BIGINT AS dur_sum, count(*) FILTER (WHERE entry) AS entries
FROM events GROUP BY ALL
"""

PAGE_TRANSITION_DAILY = LOG_CTE + """
SELECT day, last_page_id AS from_page, page_id AS to_page, count(*) AS moves, count(DISTINCT mid) AS devices
FROM events WHERE NOT entry GROUP BY ALL
"""

DEVICE_SESSIONS_DAILY = LOG_CTE + """
, numbered AS (
  SELECT *, sum(CASE WHEN entry THEN 1 ELSE 0 END) OVER (
      PARTITION BY mid ORDER BY ts, topic_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM events
), sess AS (
  SELECT mid, sess, min(ts) FILTER (WHERE entry) AS entry_ts, count(*) AS pages,
         sum(coalesce(during_time, 0)) AS dur
  FROM numbered WHERE sess > 0 GROUP BY mid, sess
)
SELECT mid, DATE '1970-01-01' + CAST(floor(entry_ts / 86400000) AS INTEGER) AS day,
       count(*) AS sessions, sum(pages)::BIGINT AS pages, sum(dur)::BIGINT AS dur_sum, max(pages) AS max_pages
FROM sess GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM_DAILY = LOG_CTE + """
, marked AS (
  SELECT *, sum(CASE WHEN entry THEN 1 ELSE 0 END) OVER (PARTITION BY mid ORDER BY ts, topic_offset) AS session FROM events
), sessions AS (
  SELECT min(day) FILTER (entry) AS day, count(*) AS pages, sum(coalesce(during_time, 0)) / 1000 AS seconds
  FROM marked WHERE session > 0 GROUP BY mid, session
)
SELECT day, list_max(list_filter([1, 2, 3, 5, 10, 20, 50], lambda x: x <= pages)) AS pages_from,
  coalesce(list_max(list_filter([0, 10, 30, 60, 180, 600, 1800], lambda x: x <= seconds)), 0) AS seconds_from, count(*) AS sessions
FROM sessions GROUP BY ALL
"""

CHANNEL_DAILY_ACTIVE = LOG_CTE + """
SELECT day, ch, count(DISTINCT mid) AS active, count(DISTINCT mid) FILTER (WHERE is_new = '1') AS new_devices,
       count(*) FILTER (WHERE is_start) AS launches
FROM lines GROUP BY ALL
"""

NEW_DEVICE_RETENTION = LOG_CTE + """
, active AS (SELECT DISTINCT mid, day FROM lines)
SELECT f.first_day AS cohort_day, count(*) AS new_devices,
       count(a.mid) AS retained, count(a.mid) / count(*) AS rate
FROM firsts f LEFT JOIN active a ON a.mid = f.mid AND a.day = f.first_day + 1
GROUP BY f.first_day
"""

BOUNCE_RATE_DAILY = LOG_CTE + """
, s AS (SELECT day, ch, count(*) AS sessions FROM entries GROUP BY ALL),
b AS (SELECT day, ch, count(*) AS bounces FROM bounce GROUP BY ALL)
SELECT s.day, s.ch, s.sessions, coalesce(b.bounces, 0) AS bounces,
       coalesce(b.bounces, 0) / s.sessions AS bounce_rate
FROM s LEFT JOIN b ON s.day = b.day AND s.ch IS NOT DISTINCT FROM b.ch
"""

DISPLAY_ITEM_DAILY = LOG_CTE + """
SELECT day, item, display_type, count(*) AS impressions, count(DISTINCT topic_offset) AS pages
FROM displays WHERE item_type = 'sku_id' GROUP BY ALL
"""

DISPLAY_TO_DETAIL_DAILY = LOG_CTE + """
SELECT day, item, sum(imp)::BIGINT AS impressions, sum(det)::BIGINT AS detail_views FROM (
  SELECT day, item, 1 AS imp, 0 AS det FROM displays WHERE item_type = 'sku_id'
  UNION ALL
  SELECT day, page_item, 0, 1 FROM events WHERE page_id = 'good_detail' AND page_item_type = 'sku_id'
) GROUP BY ALL
"""

LAUNCH_STATS_DAILY = LOG_CTE + """
SELECT day, j->>'$.start.entry' AS entry, count(*) AS launches, count(DISTINCT mid) AS devices,
  avg(CASE WHEN json_type(j, '$.start.loading_time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.start.loading_time' AS BIGINT) END)::DOUBLE AS avg_loading_ms,
  count(*) FILTER (WHERE json_type(j, '$.start.open_ad_skip_ms') IN ('UBIGINT', 'BIGINT')
                   AND TRY_CAST(j->>'$.start.open_ad_skip_ms' AS BIGINT) > 0) AS ad_skips
FROM lines WHERE is_start GROUP BY ALL
"""

TOP_DEVICES_DAILY = LOG_CTE + """
SELECT day, CAST(rank AS INTEGER) AS rank, mid, pv FROM (
  SELECT day, mid, pv, row_number() OVER (PARTITION BY day ORDER BY pv DESC, mid COLLATE "binary" ASC) AS rank
  FROM (SELECT day, mid, count(*) AS pv FROM events GROUP BY ALL)
) WHERE rank <= 10
"""

SEARCH_KEYWORDS_DAILY = LOG_CTE + """
SELECT day, keyword, count(*) AS searches, count(DISTINCT mid) AS devices FROM (
  SELECT day, mid, lower(regexp_replace(page_item, '^\\s+|\\s+$', '', 'g')) AS keyword
  FROM events WHERE page_item_type = 'keyword'
) WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY ALL
"""

AREA_TRAFFIC_DAILY = LOG_CTE + """
SELECT e.day, e.ar, p.name AS province_name, e.pv, e.devices FROM (
  SELECT day, ar, count(*) AS pv, count(DISTINCT mid) AS devices FROM events GROUP BY ALL
) e LEFT JOIN dim_base_province p ON p.id = e.ar
"""

VERSION_ADOPTION_DAILY = LOG_CTE + """
SELECT v.day, v.vc, v.devices, v.devices / d.n AS share FROM
  (SELECT day, vc, count(DISTINCT mid) AS devices FROM lines GROUP BY ALL) v
  JOIN (SELECT day, count(DISTINCT mid) AS n FROM lines GROUP BY ALL) d USING (day)
"""

ERROR_LINES_DAILY = LOG_CTE + """
SELECT day, error_code, count(*) AS lines, count(DISTINCT mid) AS devices,
       count(*) FILTER (WHERE NOT is_start AND has_page) AS page_lines
FROM lines WHERE has_err GROUP BY ALL
"""

LATE_LOG_AUDIT = LOG_CTE + """
SELECT topic_offset, mid, ts, high - ts AS behind_ms FROM (
  SELECT topic_offset, mid, ts,
         max(ts) OVER (ORDER BY topic_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM acc
) WHERE high IS NOT NULL AND ts < high - 10000
"""

# Stream forms: the new flag is repaired by arrival (first claim by offset), and a day's
# unique visit is its first-arriving entry.
LOG_CTE_BY_ARRIVAL = LOG_CTE.replace(
    "SELECT mid, min(day) AS first_day FROM acc WHERE is_new_raw = '1' GROUP BY mid",
    "SELECT mid, arg_min(day, topic_offset) AS first_day FROM acc WHERE is_new_raw = '1' GROUP BY mid",
).replace(
    "row_number() OVER (PARTITION BY mid, day ORDER BY ts, topic_offset) AS rn FROM entries",
    "row_number() OVER (PARTITION BY mid, day ORDER BY topic_offset) AS rn FROM entries",
)

LOG_SPLIT_STREAM = LOG_CTE_BY_ARRIVAL + LOG_SPLIT[len(LOG_CTE):]
UNIQUE_VISIT_STREAM = LOG_CTE_BY_ARRIVAL + UNIQUE_VISIT[len(LOG_CTE):]
