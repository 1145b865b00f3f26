"""Whole chains of jobs, each reading what the job before it has written."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.operators import changes as CH
from quayside.operators import facts as FX
from quayside.operators import wide as W
from quayside.plans import streams
from quayside.session import ensure_settings, fresh_folder
from quayside.sinks.files import materialize, read_current, write_batch
from quayside.sinks.topics import publish, read_messages, read_published
from quayside.sources.tables import read_rules, read_topic
from quayside.streaming import jobs

FACT_TOPICS = ("dwd_order_info", "dwd_order_detail", "dwd_payment_info")


def wide_payments(spark: SparkSession, routed: str, out: str) -> DataFrame:
    """Wide orders and wide payments from the outputs of a routing job, published as two topics under ``out``.

    Facts are read from the topics that the routing rules name, and dimensions from the tables as last published.
    """
    dims = read_current(spark, os.path.join(routed, "dims"))
    dims = W.Dimensions(*[CH.dimension_rows(dims, name, columns) for name, columns in W.LOOKUPS.items()])
    orders, lines, payments = [read_messages(spark, jobs.fact_topic(routed, topic)) for topic in FACT_TOPICS]
    orders = W.enrich_orders(FX.timed(materialize(FX.orders(orders), "orders")), dims)
    lines = W.enrich_lines(FX.timed(materialize(FX.order_lines(lines), "order-lines")), dims)
    wide_topic, payment_topic = os.path.join(out, "dwm_order_wide"), os.path.join(out, "dwm_payment_wide")
    publish(W.wide_rows(W.order_line_pairs(orders, lines)), wide_topic)
    wide = read_published(spark, wide_topic, jobs.WIDE_SCHEMA)
    publish(W.payment_wide_rows(W.payment_pairs(FX.timed(FX.payments(payments)), wide)), payment_topic)
    return read_published(spark, payment_topic, jobs.PAYMENT_WIDE_SCHEMA)


def changes_to_payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide payments of the orders and payments in the change log: routing, dimension updates, then both joins."""
    ensure_settings(spark)
    run = fresh_folder(spark, "changes_to_payment_wide")
    return wide_payments(spark, streams.run_routing(spark, base_dir, run), run)


REPLAYED_TABLES = ("order_info", "order_detail", "payment_info")


def _by_id(messages: DataFrame, count: str, fields: str) -> DataFrame:
    """Per (source_table, id): the number of messages, and the first one's fields as comparable text."""
    parsed = J.with_parsed(messages, keep=["source_table", "topic_offset"])
    v = F.col("v")
    typed = parsed.where(J.is_object(v) & J.is_integer(J.field(v, "$.id"))).select(
        "source_table", J.integer(J.field(v, "$.id")).alias("id"), "topic_offset",
        F.transform_values(J.object_map(v), lambda _, value: J.comparable(value)).alias("fields"))
    return typed.groupBy("source_table", "id").agg(F.count("*").alias(count), F.min_by("fields", "topic_offset").alias(fields))


def cdc_fact_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact streams rebuilt from the change log, written per sink table and compared with the fact topics.

    One row per row id of either side: how often it came, and which of the replayed fields differ by value.
    """
    ensure_settings(spark)
    routed = CH.route(CH.kept_changes(read_topic(spark, base_dir, "fact_changes")), read_rules(spark, base_dir))
    inserts = routed.where((F.col("target") == "fact") & F.col("change_type").isin("insert", "bootstrap-insert")
                           & F.col("source_table").isin(*REPLAYED_TABLES))
    facts = fresh_folder(spark, "replayed-facts")
    write_batch(inserts.select("sink_table", "source_table", "topic_offset", "received_at", "payload"), facts, 0,
                partition_by=("sink_table",))
    replay = spark.read.schema("source_table string, topic_offset bigint, payload string").parquet(f"{facts}/*/*")
    topics = reduce(DataFrame.unionByName, [read_topic(spark, base_dir, name).withColumn("source_table", F.lit(name))
                                            for name in REPLAYED_TABLES])
    both = _by_id(replay, "replayed", "sent").join(_by_id(topics, "received", "kept"), ["source_table", "id"], "full")
    differing = F.array_sort(F.filter(F.map_keys("sent"), lambda name: ~F.col("sent")[name].eqNullSafe(F.col("kept")[name])))
    both = both.withColumn("differing", F.when(F.col("sent").isNotNull() & F.col("kept").isNotNull(), differing)
                           .otherwise(F.array().cast("array<string>")))
    status = F.when(F.col("kept").isNull(), "replay_only").when(F.col("sent").isNull(), "topic_only") \
        .when(F.size("differing") > 0, "differs").otherwise("same")
    return both.select("source_table", "id", F.coalesce("replayed", F.lit(0)).alias("replayed"),
                       F.coalesce("received", F.lit(0)).alias("received"), status.alias("status"), "differing")
