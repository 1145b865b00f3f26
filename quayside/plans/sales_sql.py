"""Reference SQL (DuckDB dialect) for the order, line and payment jobs, used to test them.

Each constant is a complete query over the input tables registered as views
under their own names.  Interval joins are written as plain range
conditions, to cross-check the bucketed Spark joins.
"""

_INT = "CASE WHEN json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.{f}' AS BIGINT) END AS {f}"
_MONEY = ("CASE WHEN json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
          "THEN TRY_CAST(j->>'$.{f}' AS DECIMAL(16,2)) END AS {f}")
_TEXT = "CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN j->>'$.{f}' END AS {f}"
_TS = ("CASE WHEN regexp_full_match({f}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
       "THEN epoch_ms(try_strptime({f}, '%Y-%m-%d %H:%M:%S')) - 28800000 END")


def _fields(template: str, names) -> str:
    return ",\n    ".join(template.format(f=n) for n in names)


def _typed(table: str, ints, money, text) -> str:
    return f"""
  SELECT topic_offset,
    {_fields(_INT, ints)},
    {_fields(_MONEY, money)},
    {_fields(_TEXT, text)}
  FROM (SELECT topic_offset, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM {table})
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')"""


FACTS_CTE = f"""
WITH o0 AS ({_typed("order_info", ["id", "user_id", "province_id"],
                    ["total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
                     "feight_fee"], ["order_status", "create_time", "operate_time", "expire_time"])}
), o AS (SELECT *, {_TS.format(f="create_time")} AS create_ts FROM o0
), l0 AS ({_typed("order_detail", ["id", "order_id", "sku_id", "sku_num"],
                  ["order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount"],
                  ["sku_name", "create_time"])}
), l AS (SELECT *, {_TS.format(f="create_time")} AS create_ts FROM l0
), p0 AS ({_typed("payment_info", ["id", "order_id", "user_id"], ["total_amount"],
                  ["payment_type", "payment_status", "subject", "create_time", "callback_time"])}
), p AS (SELECT *, {_TS.format(f="create_time")} AS create_ts, {_TS.format(f="callback_time")} AS callback_ts FROM p0
), ot AS (SELECT * FROM o WHERE create_ts IS NOT NULL
), lt AS (SELECT * FROM l WHERE create_ts IS NOT NULL
), pt AS (SELECT * FROM p WHERE create_ts IS NOT NULL
), od AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset) = 1
), otd AS (SELECT * FROM ot QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset) = 1
), pd AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset) = 1
), ptd AS (SELECT * FROM pt QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset) = 1
), u AS (SELECT id, nullif(gender, '') AS gender, nullif(birthday, '') AS birthday FROM dim_user_info
), pr AS (SELECT id, nullif(name, '') AS name, nullif(area_code, '') AS area_code, nullif(iso_code, '') AS iso_code,
                 nullif(iso_3166_2, '') AS iso_3166_2 FROM dim_base_province
), sk AS (SELECT id, nullif(sku_name, '') AS sku_name, nullif(spu_id, '') AS spu_id, nullif(tm_id, '') AS tm_id,
                 nullif(category3_id, '') AS category3_id FROM dim_sku_info
), c3 AS (SELECT id, nullif(name, '') AS name FROM dim_base_category3
), tm AS (SELECT id, nullif(tm_name, '') AS tm_name FROM dim_base_trademark
)
"""


def _pairs(condition: str) -> str:
    return f"""
, pairs AS (
  SELECT ln.id AS detail_id, od.id AS order_id, ln.sku_id, ln.sku_num, od.province_id, od.user_id,
    TRY_CAST(sk.spu_id AS BIGINT) AS spu_id, TRY_CAST(sk.tm_id AS BIGINT) AS tm_id,
    TRY_CAST(sk.category3_id AS BIGINT) AS category3_id,
    CAST(trunc(date_diff('day',
        CASE WHEN regexp_full_match(u.birthday, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
             THEN try_strptime(u.birthday, '%Y-%m-%d')::DATE END,
        CAST(left(od.create_time, 10) AS DATE)) / 365.0) AS INTEGER) AS user_age,
    ln.order_price, od.total_amount, od.activity_reduce_amount, od.coupon_reduce_amount,
    od.original_total_amount, od.feight_fee, NULL::DECIMAL(16,2) AS split_feight_fee,
    ln.split_activity_amount, ln.split_coupon_amount, ln.split_total_amount,
    CASE WHEN sk.id IS NOT NULL THEN sk.sku_name ELSE ln.sku_name END AS sku_name,
    od.order_status, NULL::VARCHAR AS expire_time, od.create_time, NULL::VARCHAR AS operate_time,
    NULL::VARCHAR AS create_date, NULL::VARCHAR AS create_hour,
    pr.name AS province_name, pr.area_code AS province_area_code, pr.iso_code AS province_iso_code,
    pr.iso_3166_2 AS province_3166_2_code, u.gender AS user_gender, NULL::VARCHAR AS spu_name,
    tm.tm_name, c3.name AS category3_name,
    od.create_ts AS order_ts,
    u.id IS NOT NULL AS user_hit, pr.id IS NOT NULL AS province_hit, sk.id IS NOT NULL AS sku_hit,
    c3.id IS NOT NULL AS category3_hit, tm.id IS NOT NULL AS trademark_hit
  FROM ot od JOIN lt ln ON ln.order_id = od.id AND {condition}
  LEFT JOIN u ON u.id = CAST(od.user_id AS VARCHAR)
  LEFT JOIN pr ON pr.id = CAST(od.province_id AS VARCHAR)
  LEFT JOIN sk ON sk.id = CAST(ln.sku_id AS VARCHAR)
  LEFT JOIN c3 ON c3.id = CAST(TRY_CAST(sk.category3_id AS BIGINT) AS VARCHAR)
  LEFT JOIN tm ON tm.id = CAST(TRY_CAST(sk.tm_id AS BIGINT) AS VARCHAR)
)
"""


_WIDE_COLUMNS = """detail_id, order_id, sku_id, sku_num, province_id, user_id, spu_id, tm_id, category3_id,
  user_age, order_price, total_amount, activity_reduce_amount, coupon_reduce_amount, original_total_amount,
  feight_fee, split_feight_fee, split_activity_amount, split_coupon_amount, split_total_amount, sku_name,
  order_status, expire_time, create_time, operate_time, create_date, create_hour, province_name,
  province_area_code, province_iso_code, province_3166_2_code, user_gender, spu_name, tm_name, category3_name"""

WIDE_CTE = FACTS_CTE + _pairs("ln.create_ts BETWEEN od.create_ts - 5000 AND od.create_ts + 5000") + \
    ", wide AS (SELECT *, CAST(left(create_time, 10) AS DATE) AS day FROM pairs)\n"

ORDER_INFO_TYPED = FACTS_CTE + """
SELECT topic_offset, id, user_id, province_id, total_amount, activity_reduce_amount, coupon_reduce_amount,
  original_total_amount, feight_fee, order_status, create_time, operate_time, expire_time, create_ts FROM o
"""

ORDER_DETAIL_TYPED = FACTS_CTE + """
SELECT topic_offset, id, order_id, sku_id, sku_num, sku_name, order_price, split_total_amount,
  split_activity_amount, split_coupon_amount, create_time, create_ts FROM l
"""

PAYMENT_INFO_TYPED = FACTS_CTE + """
SELECT topic_offset, id, order_id, user_id, total_amount, payment_type, payment_status, subject,
  create_time, callback_time, create_ts, callback_ts FROM p
"""

ORDER_WIDE = WIDE_CTE + f"SELECT {_WIDE_COLUMNS} FROM pairs\n"

ORDER_WIDE_SAME_DAY = FACTS_CTE + _pairs(
    "regexp_full_match(left(ln.create_time, 10), '\\d{4}-\\d{2}-\\d{2}') "
    "AND try_strptime(left(ln.create_time, 10), '%Y-%m-%d') = try_strptime(left(od.create_time, 10), '%Y-%m-%d')") + \
    f"SELECT {_WIDE_COLUMNS} FROM pairs\n"

PAYMENT_WIDE = WIDE_CTE + """
SELECT pt.id AS payment_id, pt.subject, pt.payment_type, pt.create_time AS payment_create_time, pt.callback_time,
  w.detail_id, pt.order_id, w.sku_id, w.sku_num, w.province_id, pt.user_id, w.spu_id, w.tm_id, w.category3_id,
  w.user_age, w.order_price, pt.total_amount, w.activity_reduce_amount, w.coupon_reduce_amount,
  w.original_total_amount, w.feight_fee, w.split_feight_fee, w.split_activity_amount, w.split_coupon_amount,
  w.split_total_amount, w.sku_name, w.order_status, w.province_name, w.province_area_code, w.province_iso_code,
  w.province_3166_2_code, w.user_gender, w.spu_name, w.tm_name, w.category3_name, w.create_time AS order_create_time
FROM pt JOIN pairs w ON w.order_id = pt.order_id
  AND w.order_ts BETWEEN pt.create_ts - 1800000 AND pt.create_ts + 5000
"""

UNMATCHED_ORDER_LINES = FACTS_CTE + """
SELECT ln.id AS detail_id, ln.order_id, ln.sku_id, ln.create_time,
  CASE WHEN count(od.id) = 0 THEN 'no_order' ELSE 'out_of_range' END AS reason,
  CASE WHEN count(od.id) > 0 THEN CAST(min(abs(ln.create_ts - od.create_ts)) / 1000 AS BIGINT) END AS seconds_off
FROM lt ln LEFT JOIN ot od ON od.id = ln.order_id
GROUP BY ln.topic_offset, ln.id, ln.order_id, ln.sku_id, ln.create_time
HAVING count(od.id) = 0 OR min(abs(ln.create_ts - od.create_ts)) > 5000
"""

UNPAID_ORDERS = FACTS_CTE + """
SELECT od.id AS order_id, od.user_id, od.create_time, od.total_amount,
  EXISTS (SELECT 1 FROM ptd WHERE ptd.order_id = od.id) AS late_paid
FROM otd od
WHERE NOT EXISTS (SELECT 1 FROM ptd WHERE ptd.order_id = od.id
                  AND ptd.create_ts BETWEEN od.create_ts - 5000 AND od.create_ts + 1800000)
"""

ORPHAN_PAYMENTS = FACTS_CTE + """
SELECT id AS payment_id, order_id, user_id, total_amount, create_time FROM pd
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM o)
"""

DIM_MISS_COUNTS = WIDE_CTE + """
SELECT 'user' AS dimension, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
  count(*) FILTER (WHERE user_id IS NOT NULL AND NOT user_hit) AS misses FROM pairs
UNION ALL SELECT 'province', count(*), count(*) FILTER (WHERE province_id IS NULL),
  count(*) FILTER (WHERE province_id IS NOT NULL AND NOT province_hit) FROM pairs
UNION ALL SELECT 'sku', count(*), count(*) FILTER (WHERE sku_id IS NULL),
  count(*) FILTER (WHERE sku_id IS NOT NULL AND NOT sku_hit) FROM pairs
UNION ALL SELECT 'category3', count(*), count(*) FILTER (WHERE category3_id IS NULL),
  count(*) FILTER (WHERE category3_id IS NOT NULL AND NOT category3_hit) FROM pairs WHERE sku_hit
UNION ALL SELECT 'trademark', count(*), count(*) FILTER (WHERE tm_id IS NULL),
  count(*) FILTER (WHERE tm_id IS NOT NULL AND NOT trademark_hit) FROM pairs WHERE sku_hit
"""

ORDER_SPLIT_CHECK = FACTS_CTE + """
, ld AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_offset) = 1)
SELECT od.id AS order_id, od.total_amount, x.n AS lines,
  CAST(coalesce(x.s, 0) + coalesce(od.feight_fee, 0) AS DECIMAL(16,2)) AS lines_total,
  CAST(od.total_amount - (coalesce(x.s, 0) + coalesce(od.feight_fee, 0)) AS DECIMAL(16,2)) AS diff,
  od.total_amount - (coalesce(x.s, 0) + coalesce(od.feight_fee, 0)) = 0 AS ok
FROM od JOIN (SELECT order_id, count(*) AS n, sum(split_total_amount) AS s FROM ld GROUP BY order_id) x
  ON x.order_id = od.id
"""

DIM_KEY_LOOKUP = FACTS_CTE + """
SELECT k.sku_id, sk.id IS NOT NULL AS found, sk.sku_name, sk.spu_id, sk.tm_id, sk.category3_id
FROM (
  SELECT DISTINCT CASE WHEN json_type(j, '$.sku_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.sku_id' AS BIGINT) END AS sku_id
  FROM (SELECT CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM order_detail)
  WHERE json_type(j) = 'OBJECT'
) k LEFT JOIN sk ON sk.id = CAST(k.sku_id AS VARCHAR)
WHERE k.sku_id IS NOT NULL
"""

PROVINCE_SALES_DAILY = WIDE_CTE + """
SELECT day, province_id, any_value(province_name) AS province_name, count(DISTINCT order_id) AS orders,
  count(*) AS lines, CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS revenue, count(DISTINCT user_id) AS buyers
FROM wide GROUP BY day, province_id
"""

SKU_SALES_DAILY = WIDE_CTE + """
SELECT day, sku_id, count(*) AS lines, sum(sku_num)::BIGINT AS units, count(DISTINCT order_id) AS orders,
  CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS revenue,
  CAST(sum(coalesce(split_activity_amount, 0) + coalesce(split_coupon_amount, 0)) AS DECIMAL(16,2)) AS discount
FROM wide GROUP BY day, sku_id
"""

CATEGORY_TRADEMARK_SALES = WIDE_CTE + """
SELECT day, category3_id, tm_id, any_value(category3_name) AS category3_name, any_value(tm_name) AS tm_name,
  sum(sku_num)::BIGINT AS units, CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS revenue,
  count(DISTINCT order_id) AS orders
FROM wide GROUP BY day, category3_id, tm_id
"""

BUYER_GENDER_AGE_DAILY = WIDE_CTE + """
SELECT day, user_gender, CAST(floor(user_age / 10) * 10 AS INTEGER) AS age_band, count(DISTINCT order_id) AS orders,
  CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS revenue, count(DISTINCT user_id) AS buyers
FROM wide GROUP BY ALL
"""

TOP_SKUS_DAILY = WIDE_CTE + """
SELECT day, CAST(rank AS INTEGER) AS rank, sku_id, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY revenue DESC NULLS LAST, sku_id) AS rank FROM (
    SELECT day, sku_id, CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS revenue, sum(sku_num)::BIGINT AS units
    FROM wide WHERE sku_id IS NOT NULL GROUP BY day, sku_id))
WHERE rank <= 10
"""

PAYMENT_TYPE_DAILY = FACTS_CTE + """
SELECT CASE WHEN regexp_full_match(left(create_time, 10), '\\d{4}-\\d{2}-\\d{2}')
            THEN try_strptime(left(create_time, 10), '%Y-%m-%d')::DATE END AS day,
  payment_type, count(*) AS payments, CAST(sum(total_amount) AS DECIMAL(16,2)) AS amount,
  count(DISTINCT order_id) AS orders, count(callback_time) AS callbacks
FROM pd GROUP BY ALL
"""

PAYMENT_LATENCY_DAILY = FACTS_CTE + """
SELECT CAST(left(od.create_time, 10) AS DATE) AS day, count(*) AS orders, count(lat) AS paid,
  count(lat) / count(*) AS paid_rate, avg(lat) / 1000.0 AS avg_latency_s
FROM otd od LEFT JOIN (
  SELECT o2.id, min(ptd.create_ts - o2.create_ts) AS lat FROM otd o2 JOIN ptd ON ptd.order_id = o2.id
    AND ptd.create_ts BETWEEN o2.create_ts - 5000 AND o2.create_ts + 1800000 GROUP BY o2.id
) x ON x.id = od.id
GROUP BY 1
"""

NEW_BUYERS_DAILY = FACTS_CTE + """
, b AS (SELECT *, CAST(left(create_time, 10) AS DATE) AS day FROM otd WHERE user_id IS NOT NULL),
f AS (SELECT user_id, CAST(left(min(create_time), 10) AS DATE) AS first_day FROM b GROUP BY user_id)
SELECT day, count(DISTINCT b.user_id) AS buyers,
  count(DISTINCT b.user_id) FILTER (WHERE f.first_day = b.day) AS first_time_buyers, count(*) AS orders
FROM b JOIN f USING (user_id) GROUP BY day
"""

ORDER_WINDOW_STATS = FACTS_CTE + """
SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
  strftime(make_timestamp((w + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
  province_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(16,2)) AS amount,
  count(DISTINCT user_id) AS buyers
FROM (SELECT *, (create_ts + 28800000) - ((create_ts + 28800000) % 10000) AS w FROM otd)
GROUP BY w, province_id
"""

USER_PURCHASE_SUMMARY = FACTS_CTE + """
SELECT user_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(16,2)) AS amount,
  min(create_time) AS first_order, max(create_time) AS last_order, count(DISTINCT province_id) AS provinces
FROM otd WHERE user_id IS NOT NULL GROUP BY user_id
"""
