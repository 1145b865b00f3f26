"""Chains of jobs and jobs across topics: reference SQL, restarts, and one buyer or device with much of the log."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from quayside.functions import json as JS
from quayside.operators import behaviour_log as BL
from quayside.operators import changes as CH
from quayside.plans import journeys, journeys_sql, streams, warehouse, warehouse_sql
from quayside.sources.tables import read_rules
from tests.compare import assert_same

CASES = [
    (warehouse.changes_to_payment_wide, warehouse_sql.CHANGES_TO_PAYMENT_WIDE),
    (warehouse.cdc_fact_replay, warehouse_sql.CDC_FACT_REPLAY),
    (journeys.order_last_touch, journeys_sql.ORDER_LAST_TOUCH),
    (journeys.display_position_ctr_daily, journeys_sql.DISPLAY_POSITION_CTR_DAILY),
    (journeys.product_stats, journeys_sql.PRODUCT_STATS),
    (journeys.order_status_timeline, journeys_sql.ORDER_STATUS_TIMELINE),
    (journeys.order_price_audit, journeys_sql.ORDER_PRICE_AUDIT),
    (streams.log_to_visitor_stats, journeys_sql.LOG_TO_VISITOR_STATS),
    (journeys.abandoned_carts, journeys_sql.ABANDONED_CARTS),
    (journeys.bought_together, journeys_sql.BOUGHT_TOGETHER),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql_on_dirty_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_replaced_rules_apply_from_their_time_on(spark):
    """Made-up changes of one micro-batch, received before and after their rule is replaced and another one ends."""
    schema = "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string"
    before = spark.createDataFrame([("a", "insert", "kafka", "old", ""), ("b", "insert", "kafka", "gone", "")], schema)
    after = spark.createDataFrame([("a", "insert", "kafka", "new", "id")], schema)
    last = spark.createDataFrame([("b", "insert", "kafka", "back", "")], schema)
    times = [F.timestamp_seconds(F.lit(second)) for second in (100, 200)]
    rules = CH.replace_rules(CH.replace_rules(before, after, times[0]), last, times[1])
    rows = [(i, second, json.dumps({"table": table, "type": "insert", "data": {"id": i, "x": 1}}))
            for i, (second, table) in enumerate([(99, "a"), (100, "a"), (99, "b"), (150, "b"), (200, "a"), (200, "b")])]
    topic = spark.createDataFrame(rows, "topic_offset bigint, s bigint, payload string").withColumn("received_at", F.timestamp_seconds("s"))
    routed = CH.route(CH.kept_changes(topic), rules)
    assert sorted((r["topic_offset"], r["sink_table"], len(r["data"])) for r in routed.collect()) == \
        [(0, "old", 2), (1, "new", 1), (2, "gone", 2), (5, "back", 2)]


def test_json_values_compare_by_meaning(spark):
    pairs = [("12.50", "12.5", True), ("100", "1e2", True), ("0", "0.0", True), ("12", '"12"', False), ("null", "null", True),
             ('"a"', '"a "', False), ("true", "true", True), ('{"a":1,"b":[2]}', '{"b":[2],"a":1}', True), ("[1,2]", "[2,1]", False),
             ("123456789012345678901234567890", "123456789012345678901234567890", True), ("10", "1", False)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    text = {c: JS.comparable(F.parse_json(c)) for c in "ab"}
    assert df.where(text["a"].eqNullSafe(text["b"]) != F.col("same")).collect() == []


def test_replay_finds_lost_extra_and_changed_rows(spark, sf0001):
    """Made-up facts that cover every outcome."""
    folder = tempfile.mkdtemp(prefix="replay-")
    read_rules(spark, sf0001).write.parquet(os.path.join(folder, "table_process.parquet"))

    def topic(name, payloads):
        spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(payloads)], "topic_offset bigint, payload string") \
            .withColumn("received_at", F.current_timestamp()).write.parquet(os.path.join(folder, f"{name}.parquet"))

    def insert(**data):
        return {"table": "order_info", "type": "insert", "data": data}

    topic("fact_changes", [insert(id=1, total_amount=5.5), insert(id=1, total_amount=9), insert(id=2), insert(id=3, user_id=7, note="x"),
                           insert(id=3.5), insert(id=5, user_id=None)])
    topic("order_info", [{"id": 1, "total_amount": 5.50}, {"id": 3, "user_id": "7"}, {"id": 4}, {"id": 4}, {"id": 5, "more": 1}])
    for name in ("order_detail", "payment_info"):
        topic(name, [{"id": None}])
    found = warehouse.cdc_fact_replay(spark, folder).collect()
    assert sorted(tuple(row)[1:] for row in found) == [
        (1, 2, 1, "same", []), (2, 1, 0, "replay_only", []), (3, 1, 1, "differs", ["user_id"]), (4, 0, 2, "topic_only", []),
        (5, 1, 1, "same", [])]


def _visit(mid, ts, uid=None, last="home", carts=()):
    """A made-up page line."""
    return json.dumps({"common": {"mid": mid, "uid": uid}, "ts": ts, "page": {"page_id": "list", "last_page_id": last},
                       "actions": [{"action_id": "cart_add", "item_type": "sku_id", "item": sku} for sku in carts]})


def test_cart_additions_belong_to_the_next_login_of_their_session(spark):
    hour = 3_600_000
    lines = [_visit("a", 1, carts=["1"]), _visit("a", 2, uid="7"),                       # before any session
             _visit("a", 3, last="", carts=["2"]), _visit("a", 9 * hour, uid="8"),         # login hours later
             _visit("a", 10 * hour, last="", carts=["3", "x"]), _visit("a", 10 * hour + 1, uid="9", last=""),  # next session's login
             _visit("b", 5, uid="5", carts=["4"]), _visit("b", 6, uid="guest", carts=["5"])]
    topic = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), line, 0) for i, line in enumerate(lines)],
                                  "topic_offset bigint, received_at timestamp, payload string, topic int")
    found = journeys.cart_additions(BL.accepted_lines(topic, keep=("topic",))).collect()
    assert sorted(map(tuple, found)) == [(5, 4, 5), (8, 2, 3)]
