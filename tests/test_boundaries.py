"""Edge cases on small hand-built tables.

All rows here are made up for the tests: device ids, users, products and
times are invented to sit exactly on the boundaries the jobs must respect.
"""

import datetime as dt
import json
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.operators import visits as V
from quayside.plans import journeys, sales, traffic

BASE_TS = 1_709_510_400_000  # 2024-03-04 00:00:00 UTC
DAY = 86_400_000


def topic(rows):
    """(payload or dict) rows -> a topic table with offsets in the given order."""
    payloads = [r if (r is None or isinstance(r, str)) else json.dumps(r) for r in rows]
    now = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    return pa.table({
        "topic_offset": pa.array(range(len(payloads)), pa.int64()),
        "received_at": pa.array([now + dt.timedelta(seconds=i) for i in range(len(payloads))],
                                pa.timestamp("us", tz="UTC")),
        "payload": pa.array(payloads, pa.string()),
    })


def strings(**cols):
    return pa.table({k: pa.array(v, pa.string()) for k, v in cols.items()})


EMPTY_DIMS = {
    "dim_user_info": strings(id=[], gender=[], birthday=[], login_name=[], name=[], user_level=[],
                             create_time=[], operate_time=[]),
    "dim_base_province": strings(id=[], name=[], region_id=[], area_code=[], iso_code=[], iso_3166_2=[]),
    "dim_sku_info": strings(id=[], spu_id=[], price=[], sku_name=[], sku_desc=[], weight=[], tm_id=[],
                            category3_id=[], create_time=[]),
    "dim_base_category3": strings(id=[], name=[], category2_id=[]),
    "dim_base_trademark": strings(id=[], tm_name=[], logo_url=[]),
}


def folder(**tables):
    path = tempfile.mkdtemp(prefix="cases-")
    for name, table in {**EMPTY_DIMS, **tables}.items():
        pq.write_table(table, os.path.join(path, f"{name}.parquet"))
    return path


def page(mid, ts, last=None, page_id="home", is_new="0", **extra):
    p = {"page_id": page_id, "during_time": 1000}
    if last is not None:
        p["last_page_id"] = last
    return {"common": {"mid": mid, "is_new": is_new, "ch": "web", "vc": "v1", "ar": "1"}, "page": p,
            "ts": ts, **extra}


def by_offset(df, *cols):
    return {r["topic_offset"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_reject_reasons_in_order(spark):
    # The first bad lines are deliberately broken messages.
    rows = [None, "   ", '{"common":', "[1,2]", {"ts": 1}, {"common": "x", "ts": 1},
            {"common": {"mid": 7}, "ts": 1}, {"common": {"mid": ""}, "ts": 1},
            {"common": {"mid": "m"}, "ts": 1.5}, {"common": {"mid": "m"}, "ts": "12a"},
            {"common": {"mid": "m"}, "ts": "123"}, {"common": {"mid": "m"}, "ts": 5}]
    base = folder(app_log=topic(rows))
    got = by_offset(traffic.log_rejects(spark, base), "reason")
    assert got == {0: ("empty",), 1: ("empty",), 2: ("malformed",), 3: ("malformed",), 4: ("no_common",),
                   5: ("no_common",), 6: ("no_mid",), 7: ("no_mid",), 8: ("no_ts",), 9: ("no_ts",)}
    accepted = {r["topic_offset"] for r in traffic.new_visitor_repair(spark, base).collect()}
    assert accepted == {10, 11}


def test_new_visitor_flag_keeps_only_the_first_claimed_day(spark):
    rows = [page("m", BASE_TS, is_new="0"), page("m", BASE_TS + DAY, is_new="1"),
            page("m", BASE_TS + DAY + 5, is_new="1"), page("m", BASE_TS + 2 * DAY, is_new="1"),
            {"common": {"mid": "m"}, "page": {"page_id": "x"}, "ts": BASE_TS + 3 * DAY}]
    got = by_offset(traffic.new_visitor_repair(spark, folder(app_log=topic(rows))), "is_new_raw", "is_new")
    assert got == {0: ("0", "0"), 1: ("1", "1"), 2: ("1", "1"), 3: ("1", "0"), 4: (None, None)}


def test_launch_page_and_impression_split(spark):
    rows = [
        {"common": {"mid": "a"}, "start": {}, "ts": BASE_TS},
        {"common": {"mid": "a"}, "start": {"entry": "icon", "loading_time": 3}, "ts": BASE_TS + 1,
         "displays": [{"item": "1"}]},
        {"common": {"mid": "a"}, "page": {"page_id": "p", "page_id_extra": 1}, "ts": BASE_TS + 2,
         "displays": [{"item": "7", "page_id": "inner", "order": 1}, 3, {"item": "8"}]},
        {"common": {"mid": "a"}, "ts": BASE_TS + 3, "displays": []},
    ]
    base = folder(app_log=topic(rows))
    split = sorted((r["kind"], r["topic_offset"], r["item_pos"], r["page_id"], r["item"])
                   for r in traffic.log_split(spark, base).collect())
    assert split == [("display", 2, 1, "p", "7"), ("display", 2, 2, "p", None), ("display", 2, 3, "p", "8"),
                     ("page", 0, 0, None, None), ("page", 2, 0, "p", None), ("page", 3, 0, None, None),
                     ("start", 1, 0, None, None)]
    pages = by_offset(traffic.page_log(spark, base), "has_page", "display_count")
    assert pages == {0: (False, 0), 2: (True, 3), 3: (False, 0)}


def test_bounce_timeout_edges(spark):
    rows = [
        page("a", BASE_TS), page("a", BASE_TS + 9_999, last="home"),              # cancelled at 9.999 s
        page("b", BASE_TS), page("b", BASE_TS + 10_000, last="home"),             # bounce at exactly 10 s
        page("c", BASE_TS),                                                       # never followed
        page("d", BASE_TS), page("d", BASE_TS + 5_000),                           # two entries: second bounces
        page("e", BASE_TS), page("e", BASE_TS),                                   # repeated entry: later copy
        page("f", BASE_TS), page("f", BASE_TS + 1_000, last="home", page_id=""),  # empty page id follows
        page("g", BASE_TS + 9_000), page("g", BASE_TS + 11_000, last="x"),        # crosses a bucket edge
    ]
    got = set(by_offset(traffic.bounce_detect(spark, folder(app_log=topic(rows))), "mid"))
    assert got == {2, 4, 6, 8}


@pytest.mark.parametrize("name", ["visitor_stats_daily", "bounce_rate_daily"])
def test_next_stretches_are_merged_with_the_entries(spark, name):
    """A table with a row for nearly every page view must not be sent whole to every task."""
    stats = getattr(traffic, name)(spark, folder(app_log=topic([page("a", BASE_TS)])))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[mid#\d+, bucket", plan) and not re.search(r"BroadcastHashJoin \[mid#\d+, bucket", plan)


def test_unique_visit_takes_each_days_first_entry(spark):
    rows = [page("m", BASE_TS + 100, last="x"), page("m", BASE_TS + 200), page("m", BASE_TS + 150),
            page("m", BASE_TS + DAY + 1), page("n", BASE_TS + 5, last="")]
    got = by_offset(traffic.unique_visit(spark, folder(app_log=topic(rows))), "mid", "day")
    assert got == {2: ("m", dt.date(2024, 3, 4)), 3: ("m", dt.date(2024, 3, 5)), 4: ("n", dt.date(2024, 3, 4))}


def test_window_edges_split_at_ten_seconds(spark):
    rows = [page("a", BASE_TS + 9_999, last="x"), page("b", BASE_TS + 10_000, last="x")]
    got = sorted((r["stt"], r["pv_ct"]) for r in traffic.visitor_stats(spark, folder(app_log=topic(rows))).collect())
    assert got == [("2024-03-04 00:00:00", 1), ("2024-03-04 00:00:10", 1)]


def order(i, t, **kw):
    return {"id": i, "user_id": 1, "province_id": 1, "total_amount": 10.5, "feight_fee": 0, "create_time": t, **kw}


def line(i, order_id, t, sku=5, **kw):
    return {"id": i, "order_id": order_id, "sku_id": sku, "sku_num": 1, "sku_name": "line name",
            "split_total_amount": 10.5, "create_time": t, **kw}


def test_order_line_interval_bounds(spark):
    orders = [order(1, "2024-03-04 12:00:10")]
    lines = [line(10, 1, "2024-03-04 12:00:04"), line(11, 1, "2024-03-04 12:00:05"),
             line(12, 1, "2024-03-04 12:00:15"), line(13, 1, "2024-03-04 12:00:16"),
             line(14, 2, "2024-03-04 12:00:10")]
    base = folder(order_info=topic(orders), order_detail=topic(lines), payment_info=topic([]))
    assert sorted(r["detail_id"] for r in sales.order_wide(spark, base).collect()) == [11, 12]
    unmatched = {r["detail_id"]: (r["reason"], r["seconds_off"]) for r in sales.unmatched_order_lines(spark, base).collect()}
    assert unmatched == {10: ("out_of_range", 6), 13: ("out_of_range", 6), 14: ("no_order", None)}
    assert sorted(r["detail_id"] for r in sales.order_wide_same_day(spark, base).collect()) == [10, 11, 12, 13]


def test_payment_interval_bounds_and_amount(spark):
    orders = [order(1, "2024-03-04 12:00:10")]
    lines = [line(10, 1, "2024-03-04 12:00:10"), line(11, 1, "2024-03-04 12:00:10")]
    pays = [{"id": 100 + k, "order_id": 1, "user_id": 1, "total_amount": 99.99, "create_time": t}
            for k, t in enumerate(["2024-03-04 12:00:04", "2024-03-04 12:00:05",
                                   "2024-03-04 12:30:10", "2024-03-04 12:30:11"])]
    base = folder(order_info=topic(orders), order_detail=topic(lines), payment_info=topic(pays))
    rows = sales.payment_wide(spark, base).collect()
    assert sorted({r["payment_id"] for r in rows}) == [101, 102]
    assert len(rows) == 4 and all(float(r["total_amount"]) == 99.99 for r in rows)


def test_product_lookup_hit_overrides_name_even_with_null(spark):
    skus = strings(id=["5", "6"], spu_id=["1", "1"], price=["1", "1"], sku_name=["dim name", None],
                   sku_desc=[None, None], weight=[None, None], tm_id=["3", "404"], category3_id=["9", ""],
                   create_time=[None, None])
    tms = strings(id=["3"], tm_name=["brand"], logo_url=[None])
    orders = [order(1, "2024-03-04 12:00:10")]
    lines = [line(10, 1, "2024-03-04 12:00:10", sku=5), line(11, 1, "2024-03-04 12:00:10", sku=6),
             line(12, 1, "2024-03-04 12:00:10", sku=7)]
    base = folder(order_info=topic(orders), order_detail=topic(lines), payment_info=topic([]),
                  dim_sku_info=skus, dim_base_trademark=tms)
    got = {r["detail_id"]: (r["sku_name"], r["tm_id"], r["tm_name"], r["category3_id"])
           for r in sales.order_wide(spark, base).collect()}
    assert got == {10: ("dim name", 3, "brand", 9), 11: (None, 404, None, None), 12: ("line name", None, None, None)}
    misses = {r["dimension"]: (r["rows"], r["null_keys"], r["misses"]) for r in sales.dim_miss_counts(spark, base).collect()}
    assert misses["sku"] == (3, 0, 1) and misses["trademark"] == (2, 0, 1) and misses["category3"] == (2, 1, 1)


def test_source_time_offset():
    from pyspark.sql import functions as F
    from quayside.functions.time import local_text_to_ms
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    row = spark.range(1).select(local_text_to_ms(F.lit("1970-01-01 08:00:00")).alias("a"),
                                local_text_to_ms(F.lit("1970-01-01 8:00")).alias("b")).first()
    assert row["a"] == 0 and row["b"] is None


RULES = strings(
    source_table=["dim_t", "dim_t", "dim_t", "fact_t", "fact_t", "other_t"],
    operate_type=["insert", "update", "delete", "insert", "update", "insert"],
    sink_type=["hbase", "hbase", "hbase", "kafka", "kafka", "Kafka"],
    sink_table=["dim_x", "dim_x", "dim_x", "dwd_fact", "dwd_fact", "dwd_other"],
    sink_columns=["id,name, size", "id,name,size", "id", "", None, "id"],
    sink_pk=[None, "", None, None, None, None],
    sink_extend=[None, None, None, None, None, None],
)


def change(table, typ, data, **kw):
    return {"database": "shop", "table": table, "type": typ, "data": data, **kw}


def test_forwarded_line_changes_only_the_new_flag(spark):
    from quayside.operators import behaviour_log as BL
    rows = [{"common": {"mid": "m", "is_new": "1", "x": [1, 2]}, "page": {"page_id": "p"}, "ts": BASE_TS,
             "ext": {"k": "v"}},
            {"common": {"mid": "m", "is_new": "1"}, "page": {"page_id": "p"}, "ts": BASE_TS + DAY}]
    lines = BL.repaired_lines(spark.read.parquet(os.path.join(folder(app_log=topic(rows)), "app_log.parquet")))
    out = {r["topic_offset"]: json.loads(r["p"]) for r in
           lines.select("topic_offset", BL.rewritten_payload(lines).alias("p")).collect()}
    assert out[0] == rows[0]
    assert out[1]["common"]["is_new"] == "0" and out[1]["page"] == rows[1]["page"] and out[1]["ts"] == BASE_TS + DAY


def test_conversion_funnel_counts_same_day_purchases_of_viewed_products(spark):
    def detail(uid, sku, ts):
        return {"common": {"mid": f"m{uid}", "uid": uid, "ch": "web", "vc": "v1", "ar": "1", "is_new": "0"},
                "page": {"page_id": "good_detail", "item_type": "sku_id", "item": str(sku)}, "ts": ts}
    views = [detail("1", 5, BASE_TS + 1000), detail("1", 6, BASE_TS + 2000), detail("2", 5, BASE_TS + 3000),
             detail("1", 5, BASE_TS + 4000), detail("3", 5, BASE_TS + DAY)]
    orders = [order(1, "2024-03-04 12:00:10", user_id=1), order(2, "2024-03-06 12:00:10", user_id=3)]
    lines = [line(10, 1, "2024-03-04 12:00:10", sku=5), line(11, 2, "2024-03-06 12:00:10", sku=5)]
    base = folder(app_log=topic(views), order_info=topic(orders), order_detail=topic(lines),
                  payment_info=topic([]))
    got = {r["day"]: (r["viewers"], r["viewed_products"], r["buyers"], r["bought_products"])
           for r in sales.conversion_funnel_daily(spark, base).collect()}
    assert got == {dt.date(2024, 3, 4): (2, 3, 1, 1), dt.date(2024, 3, 5): (1, 1, 0, 0)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stretches_are_summed_after_the_exchange_only(spark):
    views = spark.createDataFrame([("m", 1, 1, None, "home", "1", "c", "v", "a", None)], "mid string, ts long, topic_offset long, day date, "
                                  "page_id string, is_new string, ch string, vc string, ar string, last_page_id string")
    before, after = _plan(V.stretches(views)).split("Exchange")
    assert "Aggregate" in before and "Aggregate" not in after


def test_product_events_are_exchanged_once_for_both_sums(spark, sf0001):
    assert _plan(journeys.product_stats(spark, sf0001)).count("hashpartitioning(w#") == 1
