"""Jobs that follow buyers and products across topics: both clients' behaviour logs, orders and payments.

``app_log`` and ``visit_log`` are two topics of one behaviour log.  Its lines are ordered by (ts, topic, topic_offset),
``app_log`` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.functions import time as TM
from quayside.operators import behaviour_log as BL
from quayside.operators import changes as CH
from quayside.operators import facts as FX
from quayside.operators import wide as W
from quayside.operators.joins import broadcast_if_small
from quayside.operators.nearest import HOUR_MS, with_nearest, with_place
from quayside.operators.visits import is_entry
from quayside.plans import sales
from quayside.session import ensure_settings
from quayside.sinks.files import materialize
from quayside.sources.tables import read_dimension, read_topic

LOG_TOPICS = ("app_log", "visit_log")
LINE_ORDER = ["ts", "topic", "topic_offset"]


def both_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines of both topics, with ``topic`` 0 or 1."""
    ensure_settings(spark)
    first, second = [BL.accepted_lines(read_topic(spark, base_dir, name).withColumn("topic", F.lit(i)), keep=("topic",))
                     for i, name in enumerate(LOG_TOPICS)]
    return first.unionByName(second)


def order_last_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the device and channel where its buyer was last seen at or before ordering.

    Of log lines at the same instant the later topic and offset win.
    """
    touches = both_logs(spark, base_dir).where("uid is not null").select(
        "uid", *LINE_ORDER, F.struct("mid", "ch", "vc", F.col("ts").alias("touch_ts")).alias("touch"))
    orders = FX.first_per_id(FX.timed(sales.orders(spark, base_dir)))
    # At equal times an order comes after all log lines.
    placed = orders.select(F.col("user_id").cast("string").alias("uid"), F.col("create_ts").alias("ts"),
                           F.lit(len(LOG_TOPICS)).alias("topic"), "topic_offset",
                           F.struct(F.col("id").alias("order_id"), "user_id", "total_amount", "create_ts").alias("order"))
    events = materialize(touches.unionByName(placed, allowMissingColumns=True), "touches")
    seen = with_nearest(events.where("uid is not null"), ["uid"], LINE_ORDER, ["touch"], F.floor(F.col("ts") / HOUR_MS)) \
        .where("order is not null").select("order.*", "near_touch.*")
    unknown = events.where("uid is null").select("order.*")
    return seen.unionByName(unknown, allowMissingColumns=True)


def display_position_ctr_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product impressions per display position and day, and how many led to that product's page next."""
    lines = BL.page_lines(both_logs(spark, base_dir))
    shown = F.filter(F.transform("displays", lambda e: F.struct(
        J.loose_text(J.field(e, "$.item")).alias("item"), J.loose_text(J.field(e, "$.item_type")).alias("item_type"),
        J.integer(J.field(e, "$.pos_id")).alias("pos_id"))), lambda e: e["item_type"] == "sku_id")
    detail = F.when((F.col("page_id") == "good_detail") & (F.col("page_item_type") == "sku_id"), F.col("page_item"))
    events = materialize(lines.select("mid", "day", *LINE_ORDER, shown.alias("shown"), F.when(
        F.col("has_page"), F.struct(detail.alias("item"))).alias("view")).where("view is not null or size(shown) > 0"),
        "impressions")
    ahead = with_nearest(events, ["mid"], LINE_ORDER, ["view"], F.floor(F.col("ts") / HOUR_MS), after=True)
    each = ahead.where("size(shown) > 0").select("day", F.col("near_view.item").alias("next"), F.explode("shown").alias("e"))
    per_position = each.groupBy("day", F.col("e.pos_id").alias("pos_id")).agg(
        F.count("*").alias("impressions"), F.count(F.when(F.col("e.item") == F.col("next"), 1)).alias("detail_views"))
    return per_position.withColumn("ctr", F.col("detail_views") / F.col("impressions"))


def _row_changes(spark: SparkSession, base_dir: str, topic: str, table: str) -> DataFrame:
    """Kept inserts and updates of one table, with the row's integral id."""
    kept = CH.kept_changes(read_topic(spark, base_dir, topic))
    row_id = J.integer(F.col("typed_data")["id"])
    return kept.where((F.col("source_table") == table) & F.col("change_type").isin("insert", "bootstrap-insert", "update")) \
        .withColumn("id", row_id).where("id is not null")


def order_status_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status that each order went through and for how long, in the order of commits, not of arrival."""
    ensure_settings(spark)
    first, second = [_row_changes(spark, base_dir, name, "order_info").withColumn("topic", F.lit(i))
                     for i, name in enumerate(("fact_changes", "db_changes"))]
    status = J.text(F.col("typed_data")["order_status"])
    steps = materialize(first.unionByName(second).where("commit_s is not null and xid is not null").select(
        F.col("id").alias("order_id"), F.struct("commit_s", "xid", "topic", "topic_offset").alias("at"),
        status.alias("order_status")).where("order_status is not null"), "order-statuses")
    day = F.floor(F.col("at.commit_s") / 86_400)
    before = with_nearest(steps, ["order_id"], ["at"], ["order_status"], day)
    begun = materialize(before.where("not order_status <=> near_order_status").drop("near_order_status"), "order-steps")
    timeline = with_nearest(with_place(begun, ["order_id"], "at", day, "step").withColumn("left_s", F.col("at.commit_s")),
                            ["order_id"], ["at"], ["left_s"], day, after=True)
    return timeline.select("order_id", "step", "order_status", F.timestamp_seconds("at.commit_s").alias("entered_at"),
                           F.timestamp_seconds("near_left_s").alias("left_at"),
                           (F.col("near_left_s") - F.col("at.commit_s")).alias("seconds"))


def order_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price charged on each order line beside the product's price in force at that second."""
    prices = _row_changes(spark, base_dir, "db_changes", "sku_info").select(
        F.col("id").alias("sku_id"), F.col("commit_s").alias("s"), F.lit(0).alias("kind"), "topic_offset",
        F.struct(J.money(F.col("typed_data")["price"]).alias("price"), "commit_s").alias("set")) \
        .where("s is not null and set.price is not null")
    inserted = _row_changes(spark, base_dir, "db_changes", "order_detail").where("change_type != 'update'").select(
        # After all messages of the topic, which go first.
        (F.col("topic_offset") + F.lit(1 << 62)).alias("topic_offset"), "received_at", F.to_json("typed_data").alias("payload"))
    lines = FX.first_per_id(FX.timed(FX.order_lines(read_topic(spark, base_dir, "order_detail").unionByName(inserted))))
    sold = lines.select("sku_id", F.floor(F.col("create_ts") / 1000).alias("s"), F.lit(1).alias("kind"), "topic_offset",
                        F.struct(F.col("id").alias("detail_id"), "order_id", "sku_num", "order_price").alias("line"))
    events = materialize(prices.unionByName(sold, allowMissingColumns=True), "prices-and-lines")
    priced = with_nearest(events, ["sku_id"], ["s", "kind", "topic_offset"], ["set"], F.floor(F.col("s") / 3600)).where("line is not null")
    skus = read_dimension(spark, base_dir, "dim_sku_info").select(
        F.col("id").alias("_sid"), F.col("price").try_cast(sales.MONEY).alias("first_price"))
    priced = priced.join(broadcast_if_small(skus), F.col("sku_id").cast("string") == F.col("_sid"), "left") \
        .withColumn("list_price", F.coalesce("near_set.price", "first_price"))
    return priced.select("line.detail_id", "line.order_id", "sku_id", "line.sku_num", "line.order_price", "list_price",
                         F.timestamp_seconds("near_set.commit_s").alias("priced_at"),
                         ((F.col("line.order_price") - F.col("list_price")) * F.col("line.sku_num")).cast(sales.MONEY).alias("excess"))


COUNTED = ("display_ct", "click_ct", "cart_ct", "favor_ct")
ACTIONS = {"cart_add": "cart_ct", "favor_add": "favor_ct"}


def product_actions(lines: DataFrame) -> DataFrame:
    """(at, sku_id, measure) for every product that a page line displays, opens or acts on."""
    def read(e: Column, measure: Column) -> Column:
        return F.struct(measure.alias("measure"), J.loose_text(J.field(e, "$.item")).alias("item"),
                        J.loose_text(J.field(e, "$.item_type")).alias("item_type"))

    def action(e: Column) -> Column:
        name = J.loose_text(J.field(e, "$.action_id"))
        return read(e, F.coalesce(*[F.when(name == action_id, measure) for action_id, measure in ACTIONS.items()]))

    shown = F.transform("displays", lambda e: read(e, F.lit("display_ct")))
    opened = F.when(F.col("page_id") == "good_detail", F.array(F.struct(
        F.lit("click_ct").alias("measure"), F.col("page_item").alias("item"), F.col("page_item_type").alias("item_type"))))
    none = F.array().cast("array<struct<measure: string, item: string, item_type: string>>")
    every = F.concat(*[F.coalesce(part, none) for part in (shown, opened, F.transform("actions", action))])
    return BL.page_lines(lines).select(F.col("ts").alias("at"), F.explode(every).alias("e")) \
        .where("e.measure is not null and e.item_type = 'sku_id' and e.item rlike '^[0-9]+$'") \
        .select("at", F.col("e.item").try_cast("bigint").alias("sku_id"), "e.measure")


def product_stats(spark: SparkSession, base_dir: str, window_ms: int = 10_000) -> DataFrame:
    """Impressions, detail views, cart and favourite actions, orders and payments per product and 10-second window.

    All sources are summed in one pass.  They are first summed per order, so that counting the sums
    counts distinct orders, however often a message was repeated.
    """
    bought = W.order_line_pairs(FX.timed(sales.orders(spark, base_dir)), FX.timed(sales.lines(spark, base_dir))).select(
        "order_id", "order_ts", "sku_id", "split_total_amount")
    paid = W.payment_pairs(FX.timed(sales.payments(spark, base_dir)), bought)
    sold = [rows.select(F.col(at).alias("at"), "sku_id", F.lit(measure).alias("measure"), "order_id",
                        F.col("split_total_amount").alias("amount"))
            for rows, at, measure in ((bought, "order_ts", "order"), (paid, "pay_ts", "paid"))]
    events = product_actions(both_logs(spark, base_dir)).unionByName(sold[0].unionByName(sold[1]), allowMissingColumns=True)
    # Few rows share a window and product, so they are exchanged once for both sums instead of being gathered in each task before.
    events = events.where("sku_id is not null").withColumn("w", TM.floor_to(F.col("at"), window_ms)).repartition("w", "sku_id")
    per_order = events.groupBy("w", "sku_id", "measure", "order_id").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"))

    def total(column: str, measure: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col(column))), F.lit(0))

    def orders(measure: str) -> Column:
        return F.count(F.when(F.col("measure") == measure, 1))

    return per_order.groupBy("w", "sku_id").agg(
        *[total("n", name).cast("bigint").alias(name) for name in COUNTED],
        orders("order").alias("order_ct"), total("amount", "order").cast(sales.MONEY).alias("order_amount"),
        orders("paid").alias("paid_order_ct"), total("amount", "paid").cast(sales.MONEY).alias("paid_amount")) \
        .select(TM.utc_text(F.col("w")).alias("stt"), TM.utc_text(F.col("w") + F.lit(window_ms)).alias("edt"), "sku_id",
                *COUNTED, "order_ct", "order_amount", "paid_order_ct", "paid_amount")


def _number(text: Column) -> Column:
    """Text made of digits only as bigint, null for any other."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def cart_additions(lines: DataFrame) -> DataFrame:
    """(user_id, sku_id, ts) for every product that a known user put into the cart.

    An addition made before the user logged in belongs to the user of the next page view of the same session that has
    one.  That view is found as the nearest later one with a user or a session's start: if it is a start, the session
    ended without a login.  Views before a device's first session belong to none.
    """
    def added(e: Column) -> Column:
        wanted = (J.loose_text(J.field(e, "$.action_id")) == "cart_add") & (J.loose_text(J.field(e, "$.item_type")) == "sku_id")
        return F.when(wanted, _number(J.loose_text(J.field(e, "$.item"))))

    uid = F.when(F.col("uid") != "", F.col("uid"))
    views = materialize(BL.page_events(lines).select(
        "mid", *LINE_ORDER, uid.alias("uid"), is_entry().alias("entry"),
        F.array_compact(F.transform("actions", added)).alias("skus")).where("uid is not null or entry or size(skus) > 0")
        .withColumn("turn", F.when(F.col("entry") | F.col("uid").isNotNull(), F.struct("entry", "uid"))), "cart-views")
    started = views.where("entry").groupBy("mid").agg(F.min(F.struct(*LINE_ORDER)).alias("started"))
    ahead = with_nearest(views, ["mid"], LINE_ORDER, ["turn"], F.floor(F.col("ts") / HOUR_MS), after=True).where("size(skus) > 0")
    later = F.when((F.col("started") <= F.struct(*LINE_ORDER)) & ~F.col("near_turn.entry"), F.col("near_turn.uid"))
    return ahead.join(started, "mid", "left").select(_number(F.coalesce("uid", later)).alias("user_id"),
                                                     F.explode("skus").alias("sku_id"), "ts").where("user_id is not null")


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that buyers put into the cart and have not ordered since."""
    added = cart_additions(both_logs(spark, base_dir))
    orders = FX.timed(sales.orders(spark, base_dir)).select(F.col("id").alias("order_id"), "user_id", "create_ts")
    bought = FX.timed(sales.lines(spark, base_dir)).select("order_id", "sku_id").join(orders, "order_id") \
        .groupBy("user_id", "sku_id").agg(F.max("create_ts").alias("last_bought"))
    still_open = added.join(bought, ["user_id", "sku_id"], "left").where("last_bought is null or last_bought < ts")
    return still_open.groupBy("user_id", "sku_id").agg(
        F.count("*").alias("additions"), F.min("ts").alias("first_added"), F.max("ts").alias("last_added"))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share an order, with how often they do and how that compares with chance.

    Each pair that an order adds is a row of the result or counts towards one, and pairs are counted within
    each task before they are exchanged, so neither a large order nor a very common product gathers in one place.
    """
    lines = FX.first_per_id(sales.lines(spark, base_dir).select("topic_offset", "id", "order_id", "sku_id")
                            .where("order_id is not null and sku_id is not null"))
    baskets = materialize(lines.select("order_id", "sku_id").distinct(), "baskets")
    n = baskets.select(F.countDistinct("order_id")).first()[0]
    one, other = [baskets.withColumnRenamed("sku_id", name) for name in ("sku_a", "sku_b")]
    pairs = one.join(other, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    per_sku = baskets.groupBy("sku_id").count()
    for end in ("a", "b"):
        pairs = pairs.join(per_sku.select(F.col("sku_id").alias(f"sku_{end}"), F.col("count").alias(f"orders_{end}")), f"sku_{end}")
    lift = F.col("orders") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
