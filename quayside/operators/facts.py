"""Typed order, order-line and payment rows from their fact topics.

A message is usable when its payload is a JSON object with an integral
``id``; the rest go to a quarantine.  Integer and money fields take the JSON
number's exact value and text fields the JSON string; a missing, null or
mistyped field gives null.  ``create_ts`` (and ``callback_ts``) are epoch ms
of the business-time text read at the source offset (+08:00).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.functions import time as TM

ORDER_INTS = ("id", "user_id", "province_id")
ORDER_MONEY = ("total_amount", "activity_reduce_amount", "coupon_reduce_amount",
               "original_total_amount", "feight_fee")
ORDER_TEXT = ("order_status", "create_time", "operate_time", "expire_time")

DETAIL_INTS = ("id", "order_id", "sku_id", "sku_num")
DETAIL_TEXT = ("sku_name",)
DETAIL_MONEY = ("order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount")

PAYMENT_INTS = ("id", "order_id", "user_id")
PAYMENT_MONEY = ("total_amount",)
PAYMENT_TEXT = ("payment_type", "payment_status", "subject", "create_time", "callback_time")


def _parsed(topic: DataFrame) -> DataFrame:
    return J.with_parsed(topic, keep=["topic_offset", "received_at", "payload"])


def _usable(v: Column) -> Column:
    return J.is_object(v) & J.is_integer(J.field(v, "$.id"))


def quarantine(topic: DataFrame) -> DataFrame:
    """Messages that are not JSON objects with an integral id, kept verbatim."""
    p = _parsed(topic)
    return p.where(~_usable(F.col("v"))).select("topic_offset", "received_at", "payload")


def _typed(topic: DataFrame, ints, money, text) -> DataFrame:
    p = _parsed(topic).where(_usable(F.col("v")))
    v = F.col("v")
    cols = [F.col("topic_offset")]
    cols += [J.integer(J.field(v, f"$.{c}")).alias(c) for c in ints]
    cols += [J.money(J.field(v, f"$.{c}")).alias(c) for c in money]
    cols += [J.text(J.field(v, f"$.{c}")).alias(c) for c in text]
    return p.select(*cols)


def orders(topic: DataFrame) -> DataFrame:
    df = _typed(topic, ORDER_INTS, ORDER_MONEY, ORDER_TEXT)
    return df.select(
        "topic_offset", *ORDER_INTS, *ORDER_MONEY, *ORDER_TEXT,
        TM.local_text_to_ms(F.col("create_time")).alias("create_ts"))


def order_lines(topic: DataFrame) -> DataFrame:
    df = _typed(topic, DETAIL_INTS, DETAIL_MONEY, DETAIL_TEXT + ("create_time",))
    return df.select(
        "topic_offset", *DETAIL_INTS, "sku_name", *DETAIL_MONEY, "create_time",
        TM.local_text_to_ms(F.col("create_time")).alias("create_ts"))


def payments(topic: DataFrame) -> DataFrame:
    df = _typed(topic, PAYMENT_INTS, PAYMENT_MONEY, PAYMENT_TEXT)
    return df.select(
        "topic_offset", *PAYMENT_INTS, *PAYMENT_MONEY, *PAYMENT_TEXT,
        TM.local_text_to_ms(F.col("create_time")).alias("create_ts"),
        TM.local_text_to_ms(F.col("callback_time")).alias("callback_ts"))


def timed(rows: DataFrame) -> DataFrame:
    """Rows whose create_time is readable, i.e. that have an event time."""
    return rows.where(F.col("create_ts").isNotNull())


def first_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the message with the smallest topic_offset (a partial aggregate)."""
    others = [c for c in rows.columns if c != "id"]
    first = F.min(F.struct("topic_offset", *[c for c in others if c != "topic_offset"])).alias("f")
    return rows.groupBy("id").agg(first).select("id", *[F.col(f"f.{c}").alias(c) for c in others]) \
        .select(*rows.columns)

