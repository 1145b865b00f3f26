"""Jobs without a reference SQL: brute-force checks, accuracy bounds and stream/batch laws."""

import collections
import math

from pyspark.sql import functions as F

from quayside.operators import behaviour_log as BL
from quayside.plans import sales, streams, traffic


def test_identity_groups_match_union_find(spark, sf001):
    got = {r["mid"]: (r["group_id"], r["devices"], r["users"])
           for r in traffic.device_user_groups(spark, sf001).collect()}
    links = traffic.lines(spark, sf001).select("mid", "uid").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in links:
        find(("m", row["mid"]))
        if row["uid"]:
            a, b = find(("m", row["mid"])), find(("u", row["uid"]))
            if a != b:
                parent[a] = b
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        mids = sorted(n[1] for n in nodes if n[0] == "m")
        for m in mids:
            expected[m] = (mids[0], len(mids), sum(1 for n in nodes if n[0] == "u"))
    assert got == expected


def test_identity_groups_follow_long_chains(spark):
    """A chain d0-u0-d1-u1-...: one group labelled by the smallest device."""
    from quayside.operators.identity import device_user_groups
    n = 40
    rows = [(f"d{i:03d}", f"u{i}") for i in range(n)] + [(f"d{i + 1:03d}", f"u{i}") for i in range(n)]
    lines = spark.createDataFrame(rows, "mid string, uid string")
    got = device_user_groups(lines).collect()
    assert {r["group_id"] for r in got} == {"d000"}
    assert {(r["devices"], r["users"]) for r in got} == {(n + 1, n)}


def test_approx_daily_devices_within_five_percent(spark, sf001):
    est = traffic.approx_daily_devices(spark, sf001)
    exact = traffic.lines(spark, sf001).groupBy("day", "ch").agg(F.countDistinct("mid").alias("n"))
    joined = est.join(exact, [est.day == exact.day, est.ch.eqNullSafe(exact.ch)], "full").collect()
    assert joined and all(r["devices_est"] is not None and r["n"] is not None for r in joined)
    assert all(abs(r["devices_est"] - r["n"]) <= 0.05 * r["n"] for r in joined)


def test_approx_distinct_buyers_within_five_percent(spark, sf001):
    est = {(r["day"], r["province_id"]): r["buyers_est"]
           for r in sales.approx_distinct_buyers_daily(spark, sf001).collect()}
    o = sales.orders(spark, sf001).withColumn("day", F.to_date(F.substring("create_time", 1, 10)))
    exact = {(r["day"], r["province_id"]): r["n"]
             for r in o.groupBy("day", "province_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in est)


def test_approx_quantiles_are_observed_values_of_close_rank(spark, sf001):
    got = {r["page_id"]: r for r in traffic.approx_page_duration_quantiles(spark, sf001).collect()}
    values = collections.defaultdict(list)
    for r in BL.page_events(traffic.lines(spark, sf001)).where("during_time IS NOT NULL") \
            .select("page_id", "during_time").collect():
        values[r["page_id"]].append(r["during_time"])
    assert got.keys() == values.keys()
    for page_id, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[page_id]["pv"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[page_id][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_heavy_hitters_reported_and_light_items_left_out(spark, sf001):
    got = {(r["day"], r["item"]): r["impressions_est"] for r in traffic.approx_top_display_items(spark, sf001).collect()}
    shows = BL.display_records(traffic.lines(spark, sf001))
    counts = {(r["day"], r["item"]): r["n"] for r in shows.groupBy("day", "item").agg(F.count("*").alias("n")).collect()}
    per_day = collections.Counter()
    for (day, _), n in counts.items():
        per_day[day] += n
    for key, n in counts.items():
        share = n / per_day[key[0]]
        if share > 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    assert all(abs(got[k] - counts[k]) <= 0.001 * per_day[k[0]] for k in got)


def test_merged_wide_rows_fill_gaps_from_the_other_row(spark, sf001):
    merged = sales.order_wide_merge(spark, sf001)
    strict = sales.order_wide(spark, sf001)
    assert merged.count() == strict.count()
    assert merged.columns == strict.columns


def test_a_missing_field_is_filled_and_a_present_one_kept(spark):
    from quayside.operators import wide
    schema = ", ".join(f"{name} {kind}" for name, kind in wide.ORDER_WIDE_COLUMNS)

    def row(**values):
        return tuple(values.get(name) for name, _ in wide.ORDER_WIDE_COLUMNS)

    first = spark.createDataFrame([row(detail_id=1, sku_name="old"), row(detail_id=2, tm_name="kept")], schema)
    later = spark.createDataFrame([row(detail_id=1, sku_name="new", tm_name="found")], schema)
    merged = wide.merge_wide(first, later).select("detail_id", "sku_name", "tm_name").collect()
    assert sorted(map(tuple, merged)) == [(1, "old", "found"), (2, None, "kept")]


def test_streamed_wide_rows_are_true_pairs(spark, sf001):
    def keys(df):
        return collections.Counter((r["detail_id"], r["order_id"]) for r in df.select("detail_id", "order_id").collect())
    batch, stream = keys(sales.order_wide(spark, sf001)), keys(streams.order_wide_stream(spark, sf001))
    assert not (stream - batch) and sum(stream.values()) > 0.9 * sum(batch.values())


def test_streamed_payment_rows_are_true_pairs(spark, sf001):
    def keys(df):
        return collections.Counter((r["payment_id"], r["detail_id"]) for r in df.select("payment_id", "detail_id").collect())
    batch, stream = keys(sales.payment_wide(spark, sf001)), keys(streams.payment_wide_stream(spark, sf001))
    assert not (stream - batch) and sum(stream.values()) > 0.9 * sum(batch.values())


def test_streamed_bounces_are_those_the_watermark_has_passed(spark, sf001):
    """Exactly the batch bounces, but for entries whose next ten-second stretch is still open at the end."""
    batch = {r["topic_offset"]: r["ts"] for r in traffic.bounce_detect(spark, sf001).collect()}
    stream = {r["topic_offset"] for r in streams.bounce_detect_stream(spark, sf001).collect()}
    watermark = traffic.page_log(spark, sf001).where("has_page").agg({"ts": "max"}).first()[0] - 10_000
    closed = {offset for offset, ts in batch.items() if (ts // 10_000 + 2) * 10_000 <= watermark}
    assert closed <= stream <= set(batch) and len(batch) - len(closed) < 10


def test_streamed_visitor_stats_obey_count_laws(spark, sf001):
    rows = streams.visitor_stats_stream(spark, sf001).collect()
    assert rows
    assert all(r["uv_ct"] <= r["sv_ct"] <= r["pv_ct"] for r in rows)


def test_batch_visitor_stats_obey_count_laws(spark, sf001):
    rows = traffic.visitor_stats(spark, sf001).collect()
    assert all(r["uv_ct"] <= r["sv_ct"] <= r["pv_ct"] and r["uj_ct"] <= r["sv_ct"] for r in rows)
    daily = traffic.visitor_stats_daily(spark, sf001).collect()
    assert sum(r["pv_ct"] for r in rows) == sum(r["pv_ct"] for r in daily)


def test_batch_plans_stay_in_the_jvm(spark, sf001):
    """No Python UDF and no cartesian product in the batch plans."""
    for job in (traffic.visitor_stats, traffic.device_sessions_daily, sales.payment_wide, sales.unpaid_orders):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
