"""Reference SQL (DuckDB dialect) for the jobs that follow buyers and products across topics, used to test them.

Both behaviour logs are read as one, the second with higher offsets, which keeps their order.
"""

from quayside.plans.changes_sql import CHANGES_CTE
from quayside.plans.sales_sql import FACTS_CTE, PAYMENT_WIDE, WIDE_CTE
from quayside.plans.traffic_sql import LOG_CTE, VISITOR_STATS

BOTH_LOGS_CTE = LOG_CTE.replace("FROM app_log", """FROM (
    SELECT topic_offset, received_at, payload FROM app_log
    UNION ALL SELECT topic_offset + 1000000000000000, received_at, payload FROM visit_log)""")

ORDER_LAST_TOUCH = f"""
WITH log AS MATERIALIZED ({BOTH_LOGS_CTE} SELECT uid, mid, ch, vc, ts, topic_offset FROM acc),
orders AS ({FACTS_CTE} SELECT * FROM otd)
SELECT o.id AS order_id, o.user_id, o.total_amount, o.create_ts, t.mid, t.ch, t.vc, t.ts AS touch_ts
FROM orders o LEFT JOIN log t ON t.uid = CAST(o.user_id AS VARCHAR) AND t.ts <= o.create_ts
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY t.ts DESC NULLS LAST, t.topic_offset DESC) = 1
"""

DISPLAY_POSITION_CTR_DAILY = BOTH_LOGS_CTE + """
, ahead AS (
  SELECT topic_offset, first_value(CASE WHEN has_page THEN {'item': CASE WHEN page_id = 'good_detail' AND j->>'$.page.item_type' = 'sku_id'
      THEN page_item END} END IGNORE NULLS) OVER (PARTITION BY mid ORDER BY ts, topic_offset
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS view
  FROM pages
)
SELECT d.day, d.pos_id, count(*) AS impressions, count(CASE WHEN d.item = a.view.item THEN 1 END) AS detail_views,
  count(CASE WHEN d.item = a.view.item THEN 1 END) / count(*) AS ctr
FROM displays d JOIN ahead a USING (topic_offset) WHERE d.item_type = 'sku_id' GROUP BY ALL
"""

PRODUCT_STATS = f"""
WITH log AS ({BOTH_LOGS_CTE} SELECT * FROM pages),
wide AS MATERIALIZED ({WIDE_CTE} SELECT order_id, order_ts, sku_id, split_total_amount FROM wide),
paid AS MATERIALIZED ({PAYMENT_WIDE}),
seen AS (
  SELECT ts, 'display' AS kind, e->>'$.item' AS item, e->>'$.item_type' AS item_type
  FROM (SELECT ts, unnest(CAST(json_extract(j, '$.displays') AS JSON[])) AS e FROM log WHERE n_disp > 0)
  UNION ALL SELECT ts, 'click', page_item, j->>'$.page.item_type' FROM log WHERE page_id = 'good_detail'
  UNION ALL SELECT ts, e->>'$.action_id', e->>'$.item', e->>'$.item_type'
  FROM (SELECT ts, unnest(CAST(json_extract(j, '$.actions') AS JSON[])) AS e FROM log WHERE json_type(j, '$.actions') = 'ARRAY')
), events AS (
  SELECT ts, kind, TRY_CAST(item AS BIGINT) AS sku_id, NULL AS order_id, NULL AS amount FROM seen
  WHERE item_type = 'sku_id' AND regexp_full_match(item, '[0-9]+') AND kind IN ('display', 'click', 'cart_add', 'favor_add')
  UNION ALL SELECT order_ts, 'order', sku_id, order_id, split_total_amount FROM wide
  UNION ALL SELECT epoch_ms(strptime(payment_create_time, '%Y-%m-%d %H:%M:%S')) - 28800000, 'paid', sku_id, order_id,
    split_total_amount FROM paid
)
SELECT strftime(make_timestamp(ts // 10000 * 10000000), '%Y-%m-%d %H:%M:%S') AS stt,
  strftime(make_timestamp((ts // 10000 + 1) * 10000000), '%Y-%m-%d %H:%M:%S') AS edt, sku_id,
  count(*) FILTER (kind = 'display') AS display_ct, count(*) FILTER (kind = 'click') AS click_ct,
  count(*) FILTER (kind = 'cart_add') AS cart_ct, count(*) FILTER (kind = 'favor_add') AS favor_ct,
  count(DISTINCT order_id) FILTER (kind = 'order') AS order_ct,
  coalesce(sum(amount) FILTER (kind = 'order'), 0) AS order_amount,
  count(DISTINCT order_id) FILTER (kind = 'paid') AS paid_order_ct,
  coalesce(sum(amount) FILTER (kind = 'paid'), 0) AS paid_amount
FROM events WHERE sku_id IS NOT NULL GROUP BY ALL
"""

_KEPT = CHANGES_CTE.replace("SELECT topic_offset, j->>'$.table' AS source_table,", """SELECT topic_offset, j->>'$.table' AS source_table,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.ts' AS BIGINT) END AS commit_s,
    CASE WHEN json_type(j, '$.xid') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.xid' AS BIGINT) END AS xid,""") + """
SELECT * FROM kept WHERE change_type IN ('insert', 'bootstrap-insert', 'update') AND json_type(data, '$.id') IN ('BIGINT', 'UBIGINT')
"""

ORDER_STATUS_TIMELINE = f"""
WITH changed AS (
  SELECT 0 AS topic, * FROM ({_KEPT.replace("FROM db_changes", "FROM fact_changes")}) UNION ALL SELECT 1, * FROM ({_KEPT})
), statuses AS (
  SELECT CAST(data->>'$.id' AS BIGINT) AS order_id, data->>'$.order_status' AS order_status, commit_s, xid, topic, topic_offset
  FROM changed WHERE source_table = 'order_info' AND json_type(data, '$.order_status') = 'VARCHAR'
    AND commit_s IS NOT NULL AND xid IS NOT NULL
), begun AS (
  SELECT * FROM statuses WINDOW w AS (PARTITION BY order_id ORDER BY commit_s, xid, topic, topic_offset)
  QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER w
)
SELECT order_id, row_number() OVER w AS step, order_status, to_timestamp(commit_s) AS entered_at,
  to_timestamp(lead(commit_s) OVER w) AS left_at, lead(commit_s) OVER w - commit_s AS seconds
FROM begun WINDOW w AS (PARTITION BY order_id ORDER BY commit_s, xid, topic, topic_offset)
"""

# The lines inserted by the change log follow those of the topic.
ORDER_PRICE_AUDIT = f"""
WITH changed AS MATERIALIZED ({_KEPT}),
every_line AS (
  SELECT topic_offset, payload FROM main.order_detail UNION ALL
  SELECT topic_offset + 4611686018427387904, CAST(data AS VARCHAR) FROM changed
  WHERE source_table = 'order_detail' AND change_type <> 'update'
), lines AS ({FACTS_CTE.replace("FROM order_detail", "FROM every_line")}
  SELECT * FROM lt QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset) = 1
), prices AS (
  SELECT CAST(data->>'$.id' AS BIGINT) AS sku_id, commit_s, topic_offset, CAST(data->>'$.price' AS DECIMAL(16,2)) AS price
  FROM changed WHERE source_table = 'sku_info' AND commit_s IS NOT NULL
    AND json_type(data, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT l.id AS detail_id, l.order_id, l.sku_id, l.sku_num, l.order_price, coalesce(p.price, TRY_CAST(d.price AS DECIMAL(16,2))) AS list_price,
  to_timestamp(p.commit_s) AS priced_at, CAST((l.order_price - coalesce(p.price, TRY_CAST(d.price AS DECIMAL(16,2)))) * l.sku_num AS DECIMAL(16,2)) AS excess
FROM lines l LEFT JOIN prices p ON p.sku_id = l.sku_id AND p.commit_s * 1000 <= l.create_ts
LEFT JOIN dim_sku_info d ON d.id = CAST(l.sku_id AS VARCHAR)
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY p.commit_s DESC NULLS LAST, p.topic_offset DESC) = 1
"""

ABANDONED_CARTS = f"""
WITH views AS MATERIALIZED ({BOTH_LOGS_CTE}
  SELECT mid, ts, topic_offset, nullif(uid, '') AS uid, j, sum(CASE WHEN entry THEN 1 ELSE 0 END) OVER (
    PARTITION BY mid ORDER BY ts, topic_offset ROWS UNBOUNDED PRECEDING) AS session FROM events
), known AS (
  SELECT *, coalesce(uid, CASE WHEN session > 0 THEN first_value(uid IGNORE NULLS) OVER (PARTITION BY mid, session
    ORDER BY ts, topic_offset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END) AS buyer FROM views
), actions AS (
  SELECT buyer, ts, unnest(CAST(j->'$.actions' AS JSON[])) AS e FROM known WHERE json_type(j, '$.actions') = 'ARRAY'
), additions AS (
  SELECT TRY_CAST(buyer AS BIGINT) AS user_id, TRY_CAST(e->>'$.item' AS BIGINT) AS sku_id, ts FROM actions
  WHERE e->>'$.action_id' = 'cart_add' AND e->>'$.item_type' = 'sku_id'
    AND regexp_full_match(e->>'$.item', '[0-9]+') AND regexp_full_match(buyer, '[0-9]+')
), bought AS MATERIALIZED ({FACTS_CTE} SELECT o.user_id, l.sku_id, o.create_ts FROM l JOIN o ON o.id = l.order_id
  WHERE o.create_ts IS NOT NULL AND l.create_ts IS NOT NULL)
SELECT user_id, sku_id, count(*) AS additions, min(ts) AS first_added, max(ts) AS last_added FROM additions a
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = a.user_id AND b.sku_id = a.sku_id AND b.create_ts >= a.ts)
  AND user_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY ALL
"""

BOUGHT_TOGETHER = f"""
WITH lines AS ({FACTS_CTE} SELECT * FROM l WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset) = 1
), baskets AS MATERIALIZED (SELECT DISTINCT order_id, sku_id FROM lines),
sizes AS (SELECT sku_id, count(*) AS orders FROM baskets GROUP BY ALL)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders, any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
JOIN sizes x ON x.sku_id = a.sku_id JOIN sizes y ON y.sku_id = b.sku_id GROUP BY ALL
"""

# A device's first claim and a day's visit are the first to arrive.
LOG_TO_VISITOR_STATS = BOTH_LOGS_CTE.replace("SELECT topic_offset, ts,", "SELECT topic_offset, received_at, ts,").replace(
    "min(day) AS first_day", "arg_min(day, row(received_at, topic_offset)) AS first_day").replace(
    "PARTITION BY mid, day ORDER BY ts, topic_offset", "PARTITION BY mid, day ORDER BY received_at, topic_offset") + VISITOR_STATS[len(LOG_CTE):]
