"""Reference SQL (DuckDB dialect) for the change-log jobs, used to test them.

Each constant is a complete query over the input tables registered as views
under their own names.  Merges are written with a window ranking per
(table, key, column), to cross-check the aggregate-based Spark merge.
"""

CHANGES_CTE = r"""
WITH raw AS (
  SELECT topic_offset, payload, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM db_changes
), cls AS (
  SELECT *, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
                 WHEN json_type(j, '$.table') IS DISTINCT FROM 'VARCHAR' THEN 'no_table'
                 WHEN json_type(j, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data' END AS reason
  FROM raw
), kept AS (
  SELECT topic_offset, j->>'$.table' AS source_table, j->>'$.type' AS change_type,
    CASE WHEN j->>'$.type' = 'bootstrap-insert' THEN 'insert' ELSE j->>'$.type' END AS lookup_type,
    j->'$.data' AS data
  FROM cls WHERE reason IS NULL
), rules AS (
  SELECT DISTINCT ON (source_table, operate_type) * FROM table_process
), matched AS (
  SELECT k.*, r.source_table IS NOT NULL AS has_rule, r.sink_type, r.sink_table, r.sink_columns
  FROM kept k LEFT JOIN rules r ON r.source_table = k.source_table AND r.operate_type = k.lookup_type
), routed AS (
  SELECT topic_offset, CASE sink_type WHEN 'kafka' THEN 'fact' ELSE 'dim' END AS target, sink_table,
    source_table, change_type,
    map_from_entries(list_transform(
      list_filter(json_keys(data), lambda k: sink_columns IS NULL OR sink_columns = ''
                                      OR list_contains(string_split(sink_columns, ','), k)),
      lambda k: {'key': k, 'value': json_extract_string(data, '$."' || k || '"')})) AS data
  FROM matched WHERE sink_type IN ('kafka', 'hbase')
)
"""

CDC_SPLIT = CHANGES_CTE + "SELECT topic_offset, target, sink_table, source_table, change_type, data FROM routed\n"

CDC_REJECTS = CHANGES_CTE + "SELECT topic_offset, reason FROM cls WHERE reason IS NOT NULL\n"

CDC_ROUTE_AUDIT = CHANGES_CTE + """
SELECT source_table, change_type,
  CASE WHEN NOT has_rule THEN 'no_rule' WHEN sink_type = 'kafka' THEN 'fact' WHEN sink_type = 'hbase' THEN 'dim'
       ELSE 'other_sink' END AS outcome, count(*) AS changes
FROM matched GROUP BY ALL
"""

DIM_TABLE_CREATE = """
SELECT sink_table,
  CASE WHEN sink_columns IS NULL OR sink_columns = '' THEN []::VARCHAR[] ELSE string_split(sink_columns, ',') END AS columns,
  CASE WHEN sink_pk IS NULL OR sink_pk = '' THEN 'id' ELSE sink_pk END AS pk, sink_extend AS extend
FROM (SELECT DISTINCT ON (source_table, operate_type) * FROM table_process)
WHERE sink_type = 'hbase' AND operate_type = 'insert'
"""


_DIMS = ("dim_user_info", "dim_base_province", "dim_sku_info", "dim_base_category3", "dim_base_trademark")

_SNAPSHOT_CELLS = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS tbl, key, col, val, -1::BIGINT AS seq, false AS is_delete FROM (
      SELECT s.id AS key, e.key AS col, e.value AS val
      FROM (SELECT id, map_from_entries(list_transform(
              json_keys(to_json(t)), lambda k: {{'key': k, 'value': json_extract_string(to_json(t), '$."' || k || '"')}})) AS m
            FROM {n} t) s, unnest(map_entries(s.m)) AS u(e))"""
    for n in _DIMS)


def _merge(deletes_remove: bool) -> str:
    delete_filter = """
, last_del AS (SELECT tbl, key, max(seq) AS d FROM cells WHERE is_delete GROUP BY tbl, key)
, live AS (SELECT c.* FROM cells c LEFT JOIN last_del l USING (tbl, key) WHERE l.d IS NULL OR c.seq > l.d)
""" if deletes_remove else "\n, live AS (SELECT * FROM cells)\n"
    return CHANGES_CTE + f"""
, cells AS (
  {_SNAPSHOT_CELLS}
  UNION ALL
  SELECT sink_table, CAST(TRY_CAST(data['id'] AS BIGINT) AS VARCHAR), e.key, e.value, topic_offset,
         change_type = 'delete'
  FROM routed, unnest(map_entries(data)) AS u(e)
  WHERE target = 'dim' AND TRY_CAST(data['id'] AS BIGINT) IS NOT NULL
){delete_filter}
, win AS (
  SELECT tbl, key, col, nullif(val, '') AS val FROM live
  QUALIFY row_number() OVER (PARTITION BY tbl, key, col ORDER BY seq DESC) = 1
)
SELECT tbl AS sink_table, key AS id,
  map_from_entries(list({{'key': col, 'value': val}}) FILTER (WHERE val IS NOT NULL)) AS cols
FROM win GROUP BY tbl, key
"""


DIM_UPSERT = _merge(False)
DIM_UPSERT_WITH_DELETES = _merge(True)

# Whole row states per change by a running merge of maps; numbers compare by value.
_SAME = "coalesce(CAST(TRY_CAST(CASE WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?') THEN {v} END AS DECIMAL(30,8)) AS VARCHAR), {v})"
DIM_HISTORY = CHANGES_CTE + f"""
, cells AS (
  {_SNAPSHOT_CELLS}
  UNION ALL
  SELECT sink_table, CAST(TRY_CAST(data['id'] AS BIGINT) AS VARCHAR), e.key, e.value, topic_offset, false
  FROM routed, unnest(map_entries(data)) AS u(e)
  WHERE target = 'dim' AND TRY_CAST(data['id'] AS BIGINT) IS NOT NULL
), steps AS (SELECT DISTINCT tbl, key, seq FROM cells
), grid AS (
  SELECT s.tbl, s.key, s.seq, c.col, (arg_max({{'v': nullif(c.val, '')}}, c.seq)).v AS val
  FROM steps s JOIN cells c ON c.tbl = s.tbl AND c.key = s.key AND c.seq <= s.seq GROUP BY ALL
), states AS (
  SELECT tbl, key, seq, map_from_entries(list({{'key': col, 'value': val}} ORDER BY col) FILTER (WHERE val IS NOT NULL)) AS cols,
    list(col || '=' || {_SAME.format(v="val")} ORDER BY col) FILTER (WHERE val IS NOT NULL) AS same
  FROM grid GROUP BY ALL
), begun AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY tbl, key ORDER BY seq)
  QUALIFY row_number() OVER w = 1 OR same IS DISTINCT FROM lag(same) OVER w
)
SELECT tbl AS sink_table, key AS id, row_number() OVER w AS version, d.received_at AS valid_from,
  lead(d.received_at) OVER w AS valid_to, cols
FROM begun LEFT JOIN db_changes d ON d.topic_offset = seq WINDOW w AS (PARTITION BY tbl, key ORDER BY seq)
"""


def _state(topic: str, columns) -> str:
    keep = ", ".join(f"'{c}'" for c in list(columns) + ["id"])
    return CHANGES_CTE + f"""
, base AS (
  SELECT topic_offset - 4611686018427387904 AS seq, 'insert' AS change_type, j AS data
  FROM (SELECT topic_offset, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM {topic})
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
  UNION ALL
  SELECT topic_offset, change_type, data FROM kept
  WHERE source_table = '{topic}' AND change_type IN ('insert', 'update', 'delete')
), cells AS (
  SELECT CAST(TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS VARCHAR) AS key, k AS col,
         json_extract_string(data, '$."' || k || '"') AS val, seq, change_type
  FROM base, unnest(json_keys(data)) AS u(k)
  WHERE k IN ({keep}) AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL
), last_del AS (SELECT key, max(seq) AS d FROM cells WHERE change_type = 'delete' GROUP BY key
), reborn AS (
  SELECT key, min(seq) AS r FROM cells JOIN last_del USING (key) WHERE change_type = 'insert' AND seq > d GROUP BY key
), live AS (
  SELECT c.* FROM cells c LEFT JOIN last_del l USING (key) LEFT JOIN reborn USING (key) WHERE l.d IS NULL OR c.seq >= r
), win AS (
  SELECT key, col, val FROM live
  QUALIFY row_number() OVER (PARTITION BY key, col ORDER BY seq DESC) = 1
), rows AS (
  SELECT key, map_from_entries(list({{'key': col, 'value': val}}) FILTER (WHERE val IS NOT NULL)) AS m
  FROM win GROUP BY key
)
"""


ORDER_STATE_MERGE = _state("order_info", ("order_status", "user_id", "province_id", "total_amount",
                                          "create_time", "operate_time")) + """
SELECT CAST(key AS BIGINT) AS order_id, m['order_status'] AS order_status, TRY_CAST(m['user_id'] AS BIGINT) AS user_id,
  TRY_CAST(m['province_id'] AS BIGINT) AS province_id, TRY_CAST(m['total_amount'] AS DECIMAL(16,2)) AS total_amount,
  m['create_time'] AS create_time, m['operate_time'] AS operate_time
FROM rows
"""

PAYMENT_STATE_MERGE = _state("payment_info", ("order_id", "user_id", "payment_type", "payment_status",
                                              "total_amount", "create_time", "callback_time")) + """
SELECT CAST(key AS BIGINT) AS payment_id, TRY_CAST(m['order_id'] AS BIGINT) AS order_id,
  TRY_CAST(m['user_id'] AS BIGINT) AS user_id, m['payment_type'] AS payment_type,
  m['payment_status'] AS payment_status, TRY_CAST(m['total_amount'] AS DECIMAL(16,2)) AS total_amount,
  m['create_time'] AS create_time, m['callback_time'] AS callback_time
FROM rows
"""
