"""Reference SQL (DuckDB dialect) for the chains of jobs, used to test them."""

from quayside.plans.changes_sql import CHANGES_CTE, DIM_UPSERT
from quayside.plans.sales_sql import PAYMENT_WIDE

# The routed facts take the place of the fact topics, and the merged dimensions that of the snapshots.
_FACTS = CHANGES_CTE + """
SELECT topic_offset, sink_table, CAST(to_json(map_from_entries(list_transform(
    list_filter(json_keys(data), lambda k: sink_columns IS NULL OR sink_columns = ''
                                    OR list_contains(string_split(sink_columns, ','), k)),
    lambda k: {'key': k, 'value': json_extract(data, '$."' || k || '"')}))) AS VARCHAR) AS payload
FROM matched WHERE sink_type = 'kafka'
"""
_LOOKUPS = {
    "dim_user_info": ("gender", "birthday"),
    "dim_base_province": ("name", "area_code", "iso_code", "iso_3166_2"),
    "dim_sku_info": ("sku_name", "spu_id", "tm_id", "category3_id"),
    "dim_base_category3": ("name",),
    "dim_base_trademark": ("tm_name",),
}

CHANGES_TO_PAYMENT_WIDE = "WITH dims AS MATERIALIZED (" + DIM_UPSERT + "), facts AS MATERIALIZED (" + _FACTS + ")" + "".join(
    f", {topic} AS (SELECT topic_offset, payload FROM facts WHERE sink_table = 'dwd_{topic}')"
    for topic in ("order_info", "order_detail", "payment_info")) + "".join(
    f", {name} AS (SELECT id, " + ", ".join(f"cols['{c}'] AS {c}" for c in columns) + f" FROM dims WHERE sink_table = '{name}')"
    for name, columns in _LOOKUPS.items()) + ", " + PAYMENT_WIDE.strip().removeprefix("WITH")

# Values compare as typed JSON: numbers by value, everything else exactly.
_VALUE = """CASE WHEN json_type({j}, '$."' || k || '"') = 'NULL' THEN NULL
  WHEN json_type({j}, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'n' || CAST(({j}->>('$."' || k || '"'))::DECIMAL(38,10) AS VARCHAR)
  ELSE CAST({j}->('$."' || k || '"') AS VARCHAR) END"""
CDC_FACT_REPLAY = "WITH facts AS (" + CHANGES_CTE.replace("FROM db_changes", "FROM fact_changes") + """
SELECT topic_offset, source_table, sink_columns, data FROM matched
WHERE sink_type = 'kafka' AND change_type IN ('insert', 'bootstrap-insert') AND json_type(data, '$.id') IN ('BIGINT', 'UBIGINT')
), sent AS (
  SELECT source_table, CAST(data->>'$.id' AS BIGINT) AS id, count(*) AS replayed, arg_min(data, topic_offset) AS data,
    arg_min({'c': sink_columns}, topic_offset).c AS sink_columns
  FROM facts WHERE source_table IN ('order_info', 'order_detail', 'payment_info') GROUP BY ALL
), messages AS (
""" + " UNION ALL ".join(f"SELECT '{t}' AS source_table, topic_offset, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM {t}"
                        for t in ("order_info", "order_detail", "payment_info")) + """
), kept AS (
  SELECT source_table, CAST(j->>'$.id' AS BIGINT) AS id, count(*) AS received, arg_min(j, topic_offset) AS j
  FROM messages WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') GROUP BY ALL
), pairs AS (
  SELECT source_table, id, coalesce(replayed, 0) AS replayed, coalesce(received, 0) AS received, data, j, sink_columns
  FROM sent FULL JOIN kept USING (source_table, id)
), unequal AS (
  SELECT source_table, id, list(k ORDER BY k) AS names
  FROM (SELECT *, unnest(json_keys(data)) AS k FROM pairs WHERE data IS NOT NULL AND j IS NOT NULL)
  WHERE (coalesce(sink_columns, '') = '' OR list_contains(string_split(sink_columns, ','), k))
    AND """ + _VALUE.format(j="data") + " IS DISTINCT FROM " + _VALUE.format(j="j") + """ GROUP BY ALL
)
SELECT source_table, id, replayed, received,
  CASE WHEN j IS NULL THEN 'replay_only' WHEN data IS NULL THEN 'topic_only' WHEN names IS NOT NULL THEN 'differs' ELSE 'same' END AS status,
  coalesce(names, []) AS differing
FROM pairs LEFT JOIN unequal USING (source_table, id)
"""
