"""Continuous jobs run to completion over the given topics, and loaders with restart safety.

Each function starts the streaming queries of a job on the input tables
(trigger ``availableNow``: every message present is processed, then the
queries stop), writes into a fresh run folder under the session's shared
checkpoint folder, and returns the job's output read back as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import time as TM
from quayside.operators import changes as CH
from quayside.operators import visitor_stats as VS
from quayside.plans import sales as sales_plan
from quayside.plans import traffic as traffic_plan
from quayside.session import ensure_settings, fresh_folder, work_root
from quayside.sinks.files import write_batch
from quayside.sinks.tables import load_in_batches
from quayside.sources.tables import (DIMENSION_TABLES, TOPIC_SCHEMA, read_dimension, read_rules, read_table, read_topic,
                                     stream_topic, table_path)
from quayside.streaming import jobs as J
from quayside.streaming import traffic as T


# A stored topic is delivered in at most this many micro-batches.
BATCHES = 4


def stored_topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored topic as a stream that arrives in a few batches of equally many files.

    Every batch starts jobs, and some write whole dimension tables again.  With a file per batch that work would grow with
    the square of the topic.
    """
    path = table_path(base_dir, name)
    files = len(spark.read.schema(TOPIC_SCHEMA).parquet(path).inputFiles())
    return stream_topic(spark, path, max(1, -(-files // BATCHES)))


def _run_split(spark: SparkSession, base_dir: str, run: str) -> str:
    out = os.path.join(run, "split")
    J.await_all(J.start_log_split(spark, stored_topic(spark, base_dir, "app_log"), out))
    return out


def log_split_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour-log split as a stream; the new flag is repaired in arrival order."""
    ensure_settings(spark)
    run = fresh_folder(spark, "log_split_stream")
    return J.read_log_split(spark, _run_split(spark, base_dir, run))


def unique_visit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily unique visitors as a stream: each device's first-arriving entry of each day."""
    ensure_settings(spark)
    run = fresh_folder(spark, "unique_visit_stream")
    split = _run_split(spark, base_dir, run)
    J.await_all(J.start_unique_visit(spark, split, run))
    return spark.read.schema(J.UV_SCHEMA).parquet(os.path.join(run, "uv")).select(*J.UV_COLUMNS)


def bounce_detect_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounces emitted as the 10-second watermark passes; entries still open at the end are not emitted."""
    ensure_settings(spark)
    run = fresh_folder(spark, "bounce_detect_stream")
    split = _run_split(spark, base_dir, run)
    J.await_all(J.start_bounce(spark, split, run))
    return spark.read.parquet(os.path.join(run, "bounce")).select(*J.BOUNCE_COLUMNS)


def visitor_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor statistics of the windows closed by the watermark of all four inputs."""
    ensure_settings(spark)
    run = fresh_folder(spark, "visitor_stats_stream")
    split = _run_split(spark, base_dir, run)
    J.await_all(J.start_unique_visit(spark, split, run), J.start_bounce(spark, split, run))
    J.await_all(J.start_visitor_stats(spark, split, run, run, run))
    return spark.read.parquet(os.path.join(run, "stats"))


def raw_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the raw log as text per arrival day and forward it; returns the archived messages."""
    ensure_settings(spark)
    run = fresh_folder(spark, "raw_log_archive")
    J.await_all(*J.start_raw_archive(spark, stored_topic(spark, base_dir, "app_log"), run))
    forwarded = spark.read.parquet(os.path.join(run, "forward"))
    dtype = dict(forwarded.dtypes)["received_at"]
    return forwarded.select(
        F.date_format(TM.received_day(F.col("received_at"), dtype), "yyyy-MM-dd").alias("dt"),
        "topic_offset", F.col("payload").alias("line"))


def snapshot_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five dimension snapshots as cells, the starting point of the routed upserts."""
    cells = None
    for name in DIMENSION_TABLES:
        c = CH.snapshot_cells(read_table(spark, base_dir, name), name)
        cells = c if cells is None else cells.unionByName(c)
    return cells


def run_routing(spark: SparkSession, base_dir: str, run: str) -> str:
    """Route the change log once; returns the folder of the routing job's outputs."""
    out = os.path.join(run, "cdc")
    J.await_all(*J.start_cdc_split(spark, stored_topic(spark, base_dir, "db_changes"),
                                  lambda: read_rules(spark, base_dir),
                                  lambda: snapshot_cells(spark, base_dir), out))
    return out


def cdc_split_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change routing as a stream, rules re-read per micro-batch; returns the routed changes."""
    ensure_settings(spark)
    run = fresh_folder(spark, "cdc_split_stream")
    out = run_routing(spark, base_dir, run)
    return J.read_routed(spark, out)


def _run_order_wide(spark: SparkSession, base_dir: str, run: str) -> str:
    J.await_all(J.start_order_wide(spark, stored_topic(spark, base_dir, "order_info"), stored_topic(spark, base_dir, "order_detail"),
                                   lambda: sales_plan.dimensions(spark, base_dir), run))
    return run


def order_wide_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and lines joined as they arrive (0 s watermark), enriched per micro-batch."""
    ensure_settings(spark)
    run = _run_order_wide(spark, base_dir, fresh_folder(spark, "order_wide_stream"))
    return spark.read.schema(J.WIDE_SCHEMA).json(os.path.join(run, "order_wide")).drop("order_ts", "batch")


def payment_wide_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments joined with the streamed wide orders under a 3-second watermark."""
    ensure_settings(spark)
    run = _run_order_wide(spark, base_dir, fresh_folder(spark, "payment_wide_stream"))
    J.await_all(J.start_payment_wide(spark, stored_topic(spark, base_dir, "payment_info"), run, run))
    return spark.read.schema(J.PAYMENT_WIDE_SCHEMA).json(os.path.join(run, "payment_wide"))


def dim_refresh_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines enriched with the product dimension as published when each line's batch runs.

    The routed changes are applied first (publishing the dimension
    versions), then the line stream reads whatever version is current.
    """
    ensure_settings(spark)
    run = fresh_folder(spark, "dim_refresh_enrich")
    cdc = run_routing(spark, base_dir, run)
    J.await_all(J.start_dim_refresh_enrich(
        spark, stored_topic(spark, base_dir, "order_detail"), os.path.join(cdc, "dims"),
        lambda: read_dimension(spark, base_dir, "dim_sku_info"), run))
    return spark.read.parquet(os.path.join(run, "enriched"))


def load_visitor_stats(stats: DataFrame, table: str) -> list:
    """Load visitor statistics into a table in per-day batches, safe to rerun after any stop."""
    rows = VS.for_table(stats).withColumn("stat_day", F.substring("stt", 1, 10))
    work_root(stats.sparkSession)
    rows = rows.checkpoint()
    return load_in_batches(rows, table, "stat_day")


def visitor_stats_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor statistics loaded into the statistics table by the restartable loader, read back."""
    ensure_settings(spark)
    table = os.path.join(fresh_folder(spark, "visitor_stats_restart"), "visitor_stats")
    stats = VS.visitor_stats(traffic_plan.lines(spark, base_dir))
    load_visitor_stats(stats, table)
    return spark.read.parquet(table).select(*VS.COLUMNS)


def route_while_running(spark: SparkSession, base_dir: str, current_rules, every: str = "1 second") -> DataFrame:
    """Route the change log by a job that keeps running, until it has caught up; returns the routed changes.

    ``current_rules()`` is called at every trigger.  A rule with a period of validity applies to the changes received
    in it, so a replaced rule table takes effect at its time, also within a micro-batch.
    """
    ensure_settings(spark)
    out = os.path.join(fresh_folder(spark, "route_while_running"), "cdc")
    running = J.start_cdc_split(spark, stored_topic(spark, base_dir, "db_changes"), current_rules,
                                lambda: snapshot_cells(spark, base_dir), out, trigger={"processingTime": every})
    for query in running:
        query.processAllAvailable()
        query.stop()
    return J.read_routed(spark, out)


def start_traffic_chain(lines: DataFrame, out: str, trigger: dict = J.UNTIL_READ):
    """Start the four jobs from a stream of log messages to the statistics table; each follows the one before it."""
    spark = lines.sparkSession
    return (T.start_split(lines, out, trigger), T.start_unique_visits(spark, out, trigger=trigger),
            T.start_bounces(spark, out, trigger=trigger), T.start_statistics(spark, out, trigger))


def follow_log(messages: DataFrame, out: str, deliveries: int = 3) -> DataFrame:
    """Deliver messages in order of arrival to the running traffic chain; returns the statistics after the last one.

    Each delivery holds an equal stretch of arrival time, and all jobs catch up with it before the next.
    """
    spark, topic = messages.sparkSession, os.path.join(out, "log")
    arrived = F.unix_micros("received_at")
    first, last = messages.agg(F.min(arrived), F.max(arrived)).first()
    write_batch(messages.limit(0), topic, -1)
    running = start_traffic_chain(stream_topic(spark, f"{topic}/batch=*", None), out, {"processingTime": "0 seconds"})
    for i in range(deliveries if first is not None else 0):
        part = F.floor((arrived - first) * deliveries / F.lit(last - first + 1))
        write_batch(messages.where(part == i), topic, i)
        for query in running:
            query.processAllAvailable()
    for query in running:
        query.stop()
    return T.read_statistics(spark, out)


def log_to_visitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor statistics of both clients' logs by jobs that keep running, in which late lines correct earlier statistics.

    The second client's offsets are raised above the first one's, so that the two topics are one.
    """
    ensure_settings(spark)
    app, visits = read_topic(spark, base_dir, "app_log"), read_topic(spark, base_dir, "visit_log")
    both = app.unionByName(visits.withColumn("topic_offset", F.col("topic_offset") + F.lit(1 << 60)))
    return follow_log(both, fresh_folder(spark, "log_to_visitor_stats"))
