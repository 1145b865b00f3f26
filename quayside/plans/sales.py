"""Order, line and payment jobs: typed facts, wide tables, audits and sales reports.

Each function takes a session and the folder holding the input tables and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.functions import time as TM
from quayside.operators import changes as CH
from quayside.operators import facts as FX
from quayside.operators import wide as W
from quayside.operators.joins import interval_join, top_k_per_group
from quayside.plans import changes
from quayside.session import ensure_settings
from quayside.sinks.files import materialize
from quayside.sources.tables import read_dimension, read_topic

MONEY = "decimal(16,2)"


def _topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_settings(spark)
    return read_topic(spark, base_dir, name)


def dimensions(spark: SparkSession, base_dir: str) -> W.Dimensions:
    """The five lookup tables of the wide-order job."""
    return W.Dimensions(*[read_dimension(spark, base_dir, n) for n in (
        "dim_user_info", "dim_base_province", "dim_sku_info", "dim_base_category3", "dim_base_trademark")])


def orders(spark, base_dir) -> DataFrame:
    """Typed orders, parsed once into a stage table."""
    return materialize(FX.orders(_topic(spark, base_dir, "order_info")), "orders")


def lines(spark, base_dir) -> DataFrame:
    """Typed order lines, parsed once into a stage table."""
    return materialize(FX.order_lines(_topic(spark, base_dir, "order_detail")), "order-lines")


def payments(spark, base_dir) -> DataFrame:
    """Typed payments, parsed once into a stage table."""
    return materialize(FX.payments(_topic(spark, base_dir, "payment_info")), "payments")


# -- typed facts -----------------------------------------------------------------------------

def keep_rejects(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Write a fact topic's unreadable messages, verbatim, to a quarantine table beside the job's stage tables."""
    return materialize(FX.quarantine(_topic(spark, base_dir, topic)), f"{topic}-rejects")


def order_info_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders with their event time; unreadable messages go to a quarantine table."""
    keep_rejects(spark, base_dir, "order_info")
    return orders(spark, base_dir).select(
        "topic_offset", "id", "user_id", "province_id", *FX.ORDER_MONEY,
        "order_status", "create_time", "operate_time", "expire_time", "create_ts")


def order_detail_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines with their event time; unreadable messages go to a quarantine table."""
    keep_rejects(spark, base_dir, "order_detail")
    return lines(spark, base_dir)


def payment_info_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payments with payment and callback times; unreadable messages go to a quarantine table."""
    keep_rejects(spark, base_dir, "payment_info")
    return payments(spark, base_dir).select(
        "topic_offset", "id", "order_id", "user_id", "total_amount", "payment_type", "payment_status",
        "subject", "create_time", "callback_time", "create_ts", "callback_ts")


# -- wide tables -----------------------------------------------------------------------------

def enriched_pairs(spark: SparkSession, base_dir: str, same_day: bool = False) -> DataFrame:
    """Order and line message pairs within the time condition, with every lookup applied."""
    dims = dimensions(spark, base_dir)
    o = W.enrich_orders(FX.timed(orders(spark, base_dir)), dims)
    ln = W.enrich_lines(FX.timed(lines(spark, base_dir)), dims)
    return W.order_line_pairs(o, ln, same_day=same_day)


def order_wide_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows plus the hidden order event time ``order_ts``."""
    return W.wide_rows(enriched_pairs(spark, base_dir))


def order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide order-line rows: orders joined with their lines within ±5 s and enriched from five dimensions."""
    return order_wide_rows(spark, base_dir).drop("order_ts")


def order_wide_same_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows where a line joins its order on the same calendar day instead of within ±5 s."""
    return W.wide_rows(enriched_pairs(spark, base_dir, same_day=True)).drop("order_ts")


def payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments joined with the wide rows of their order placed up to 30 minutes before."""
    pays = FX.timed(payments(spark, base_dir))
    return W.payment_wide_rows(W.payment_pairs(pays, order_wide_rows(spark, base_dir)))


def order_wide_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows whose lookups missed, completed after the dimension changes of the change log arrived.

    A row enriched from the snapshots keeps its own values and takes any field it lacks from the row of
    the same line enriched from the changed dimensions.
    """
    changed = materialize(changes.dim_upsert(spark, base_dir), "changed-dimensions")
    later = W.Dimensions(*[CH.dimension_rows(changed, name, columns) for name, columns in W.LOOKUPS.items()])
    o, ln = FX.timed(orders(spark, base_dir)), FX.timed(lines(spark, base_dir))
    before, after = [W.wide_rows(W.order_line_pairs(W.enrich_orders(o, dims), W.enrich_lines(ln, dims))).drop("order_ts")
                     for dims in (dimensions(spark, base_dir), later)]
    return W.merge_wide(before, after)


# -- audits ----------------------------------------------------------------------------------

def unmatched_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that join no order within ±5 s, with the reason and the nearest order's distance."""
    o = FX.timed(orders(spark, base_dir)).select(F.col("id").alias("oid"), F.col("create_ts").alias("ots")) \
        .distinct()
    ln = FX.timed(lines(spark, base_dir)).select(
        "topic_offset", F.col("id").alias("detail_id"), "order_id", "sku_id", "create_time", "create_ts")
    nearest = (ln.join(o, ln["order_id"] == o["oid"], "left")
               .groupBy("topic_offset", "detail_id", "order_id", "sku_id", "create_time")
               .agg(F.count("oid").alias("n"),
                    F.min(F.abs(F.col("create_ts") - F.col("ots"))).alias("gap_ms")))
    lo, hi = W.ORDER_LINE_RANGE_MS
    unmatched = nearest.where((F.col("n") == 0) | (F.col("gap_ms") > F.lit(max(-lo, hi))))
    return unmatched.select(
        "detail_id", "order_id", "sku_id", "create_time",
        F.when(F.col("n") == 0, "no_order").otherwise("out_of_range").alias("reason"),
        F.when(F.col("n") > 0, (F.col("gap_ms") / 1000).cast("bigint")).alias("seconds_off"))


def _in_range_payments(o: DataFrame, p: DataFrame) -> DataFrame:
    """(order id, payment ts) for payments in [order - 5 s, order + 1800 s]."""
    lo, hi = W.PAYMENT_RANGE_MS
    return interval_join(o.select("id", F.col("create_ts").alias("ots")),
                         p.select(F.col("order_id").alias("poid"), F.col("create_ts").alias("pts")),
                         "id", "poid", "ots", "pts", -hi, -lo)


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders without a payment between 5 s before and 30 minutes after ordering."""
    o = FX.first_per_id(FX.timed(orders(spark, base_dir)))
    p = FX.first_per_id(FX.timed(payments(spark, base_dir)))
    paid = _in_range_payments(o, p).select("id").distinct()
    any_payment = p.select(F.col("order_id").alias("id")).where("id IS NOT NULL").distinct() \
        .withColumn("late_paid", F.lit(True))
    unpaid = o.join(paid, "id", "left_anti")
    return unpaid.join(any_payment, "id", "left").select(
        F.col("id").alias("order_id"), "user_id", "create_time", "total_amount",
        F.coalesce("late_paid", F.lit(False)).alias("late_paid"))


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose order never appears in the order stream."""
    p = FX.first_per_id(payments(spark, base_dir))
    known = orders(spark, base_dir).select(F.col("id").alias("order_id")).distinct()
    orphans = p.join(known, "order_id", "left_anti")
    return orphans.select(F.col("id").alias("payment_id"), "order_id", "user_id", "total_amount", "create_time")


def dim_miss_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lookup of the wide-order job: rows considered, null keys and keys without a dimension row."""
    pairs = enriched_pairs(spark, base_dir)

    def stats(name, key, hit, scope=None):
        scope = F.lit(True) if scope is None else scope
        return [F.count(F.when(scope, 1)).alias(f"{name}_rows"),
                F.count(F.when(scope & F.col(key).isNull(), 1)).alias(f"{name}_null"),
                F.count(F.when(scope & F.col(key).isNotNull() & ~F.col(hit), 1)).alias(f"{name}_miss")]

    sku_hit = F.col("_sku_hit")
    agg = pairs.agg(*stats("user", "user_id", "_user_hit"), *stats("province", "province_id", "_province_hit"),
                    *stats("sku", "sku_id", "_sku_hit"),
                    *stats("category3", "category3_id", "_category3_hit", sku_hit),
                    *stats("trademark", "tm_id", "_trademark_hit", sku_hit))
    names = ["user", "province", "sku", "category3", "trademark"]
    stack = "stack(5, " + ", ".join(f"'{n}', {n}_rows, {n}_null, {n}_miss" for n in names) + \
        ") AS (dimension, rows, null_keys, misses)"
    return agg.selectExpr(stack)


def order_split_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: its total against its lines' split totals plus freight."""
    o = FX.first_per_id(orders(spark, base_dir))
    per_order = (FX.first_per_id(lines(spark, base_dir)).where(F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.count("*").alias("lines"),
                                          F.sum("split_total_amount").alias("split_sum")))
    j = o.join(per_order, o["id"] == per_order["order_id"], "inner")
    lines_total = (F.coalesce(F.col("split_sum"), F.lit(0)) + F.coalesce(F.col("feight_fee"), F.lit(0))).cast(MONEY)
    return j.select(F.col("id").alias("order_id"), "total_amount", "lines", lines_total.alias("lines_total")) \
        .withColumn("diff", (F.col("total_amount") - F.col("lines_total")).cast(MONEY)) \
        .withColumn("ok", F.col("diff") == 0)


def dim_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current product row for every product referenced by order lines."""
    parsed = J.with_parsed(_topic(spark, base_dir, "order_detail"), keep=["topic_offset"])
    keys = (parsed.where(J.is_object(F.col("v")))
            .select(J.integer(J.field(F.col("v"), "$.sku_id")).alias("sku_id"))
            .where(F.col("sku_id").isNotNull()).distinct())
    skus = read_dimension(spark, base_dir, "dim_sku_info").select(
        F.col("id").alias("_sid"), "sku_name", "spu_id", "tm_id", "category3_id")
    j = keys.join(skus, keys["sku_id"].cast("string") == skus["_sid"], "left")
    return j.select("sku_id", F.col("_sid").isNotNull().alias("found"), "sku_name", "spu_id", "tm_id",
                    "category3_id")


# -- sales reports ---------------------------------------------------------------------------

def _wide_by_day(spark, base_dir) -> DataFrame:
    return order_wide(spark, base_dir).withColumn("day", TM.date_part(F.col("create_time")))


def province_sales_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, revenue and buyers per day and province."""
    return _wide_by_day(spark, base_dir).groupBy("day", "province_id").agg(
        F.first("province_name", ignorenulls=True).alias("province_name"),
        F.countDistinct("order_id").alias("orders"), F.count("*").alias("lines"),
        F.sum("split_total_amount").cast(MONEY).alias("revenue"),
        F.countDistinct("user_id").alias("buyers"))


def sku_sales_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units, orders, revenue and discounts per day and product."""
    discount = F.coalesce("split_activity_amount", F.lit(0)) + F.coalesce("split_coupon_amount", F.lit(0))
    return _wide_by_day(spark, base_dir).groupBy("day", "sku_id").agg(
        F.count("*").alias("lines"), F.sum("sku_num").cast("bigint").alias("units"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("split_total_amount").cast(MONEY).alias("revenue"),
        F.sum(discount).cast(MONEY).alias("discount"))


def category_trademark_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and orders per day, category and trademark, with their names."""
    return _wide_by_day(spark, base_dir).groupBy("day", "category3_id", "tm_id").agg(
        F.first("category3_name", ignorenulls=True).alias("category3_name"),
        F.first("tm_name", ignorenulls=True).alias("tm_name"),
        F.sum("sku_num").cast("bigint").alias("units"),
        F.sum("split_total_amount").cast(MONEY).alias("revenue"),
        F.countDistinct("order_id").alias("orders"))


def buyer_gender_age_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and buyers per day, buyer gender and ten-year age band."""
    band = (F.floor(F.col("user_age") / 10) * 10).cast("int")
    return _wide_by_day(spark, base_dir).withColumn("age_band", band).groupBy("day", "user_gender", "age_band") \
        .agg(F.countDistinct("order_id").alias("orders"),
             F.sum("split_total_amount").cast(MONEY).alias("revenue"),
             F.countDistinct("user_id").alias("buyers"))


def top_skus_daily(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """The highest-revenue products per day; a top-k report, so the limit is the feature."""
    per_sku = (_wide_by_day(spark, base_dir).where(F.col("sku_id").isNotNull())
               .groupBy("day", "sku_id").agg(F.sum("split_total_amount").cast(MONEY).alias("revenue"),
                                             F.sum("sku_num").cast("bigint").alias("units")))
    top = top_k_per_group(per_sku, ["day"], [F.desc_nulls_last("revenue"), F.asc("sku_id")], top_n, key="sku_id")
    return top.select("day", "rank", "sku_id", "revenue", "units")


def payment_type_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments, amount, orders and callbacks per day and payment type."""
    p = FX.first_per_id(payments(spark, base_dir)).withColumn("day", TM.date_part(F.col("create_time")))
    return p.groupBy("day", "payment_type").agg(
        F.count("*").alias("payments"), F.sum("total_amount").cast(MONEY).alias("amount"),
        F.countDistinct("order_id").alias("orders"),
        F.count("callback_time").alias("callbacks"))


def payment_latency_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order day: the share paid within 30 minutes and the mean time to pay."""
    o = FX.first_per_id(FX.timed(orders(spark, base_dir)))
    p = FX.first_per_id(FX.timed(payments(spark, base_dir)))
    earliest = _in_range_payments(o, p).groupBy("id").agg(F.min(F.col("pts") - F.col("ots")).alias("lat_ms"))
    j = o.join(earliest, "id", "left").withColumn("day", TM.date_part(F.col("create_time")))
    return j.groupBy("day").agg(
        F.count("*").alias("orders"), F.count("lat_ms").alias("paid"),
        (F.count("lat_ms") / F.count("*")).alias("paid_rate"),
        (F.avg("lat_ms") / 1000).cast("double").alias("avg_latency_s"))


def new_buyers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers per day and how many buy for the first time in the data."""
    o = FX.first_per_id(FX.timed(orders(spark, base_dir))).where(F.col("user_id").isNotNull()) \
        .withColumn("day", TM.date_part(F.col("create_time")))
    first = o.groupBy("user_id").agg(TM.date_part(F.min("create_time")).alias("first_day"))
    j = o.join(first, "user_id")
    return j.groupBy("day").agg(
        F.countDistinct("user_id").alias("buyers"),
        F.countDistinct(F.when(F.col("first_day") == F.col("day"), F.col("user_id"))).alias("first_time_buyers"),
        F.count("*").alias("orders"))


def order_window_stats(spark: SparkSession, base_dir: str, window_ms: int = 10_000) -> DataFrame:
    """Orders per 10-second window of their local business time and province."""
    o = FX.first_per_id(FX.timed(orders(spark, base_dir)))
    local_ms = TM.local_text_to_ms(F.col("create_time"), "+00:00")
    w = TM.floor_to(local_ms, window_ms)
    return o.withColumn("w", w).groupBy("w", "province_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast(MONEY).alias("amount"),
        F.countDistinct("user_id").alias("buyers")) \
        .select(TM.utc_text(F.col("w")).alias("stt"), TM.utc_text(F.col("w") + F.lit(window_ms)).alias("edt"),
                "province_id", "orders", "amount", "buyers")


def user_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer: orders, amount, first and last order time and provinces."""
    o = FX.first_per_id(FX.timed(orders(spark, base_dir))).where(F.col("user_id").isNotNull())
    return o.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast(MONEY).alias("amount"),
        F.min("create_time").alias("first_order"), F.max("create_time").alias("last_order"),
        F.countDistinct("province_id").alias("provinces"))


def approx_distinct_buyers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per day and province (HyperLogLog++)."""
    o = orders(spark, base_dir).withColumn("day", TM.date_part(F.col("create_time")))
    return o.groupBy("day", "province_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("double").alias("buyers_est"))


def conversion_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: logged-in users who viewed a product's detail page, and how many bought it that day.

    Views are page views of 'good_detail' with a product item by a device
    logged in as ``uid``; purchases are wide-order lines of the same user
    and product whose order time falls on the same UTC day.  Both sides are
    reduced to distinct (day, user, product) before the join.
    """
    from quayside.operators import behaviour_log as BL
    from quayside.plans import traffic

    views = (BL.page_events(traffic.lines(spark, base_dir))
             .where((F.col("page_id") == "good_detail") & (F.col("page_item_type") == "sku_id")
                    & F.col("uid").isNotNull() & (F.col("uid") != "") & F.col("page_item").isNotNull())
             .select("day", "uid", F.col("page_item").alias("sku")).distinct())
    buys = (order_wide_rows(spark, base_dir)
            .where(F.col("user_id").isNotNull() & F.col("sku_id").isNotNull())
            .select(TM.utc_day(F.col("order_ts")).alias("day"), F.col("user_id").cast("string").alias("uid"),
                    F.col("sku_id").cast("string").alias("sku"), F.lit(True).alias("bought")).distinct())
    j = views.join(buys, ["day", "uid", "sku"], "left")
    return j.groupBy("day").agg(
        F.countDistinct("uid").alias("viewers"), F.count("*").alias("viewed_products"),
        F.countDistinct(F.when(F.col("bought"), F.col("uid"))).alias("buyers"),
        F.count("bought").alias("bought_products"),
        (F.count("bought") / F.count("*")).alias("product_conversion"))
