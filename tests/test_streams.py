"""Streaming jobs: results against reference SQL, and stop/restart from a checkpoint."""

import collections
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from quayside.plans import changes_sql, streams, traffic_sql
from tests.compare import assert_same


@pytest.mark.parametrize("name,sql", [
    ("log_split_stream", traffic_sql.LOG_SPLIT_STREAM),
    ("unique_visit_stream", traffic_sql.UNIQUE_VISIT_STREAM),
    ("cdc_split_stream", changes_sql.CDC_SPLIT),
    ("visitor_stats_restart", traffic_sql.VISITOR_STATS),
    ("raw_log_archive", traffic_sql.RAW_LOG_ARCHIVE),
])
def test_stream_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(streams, name)(spark, sf001), sql, sf001)


def _deliver(paths, folder):
    """Copy topic files into a source folder with rising modification times, as a topic delivers them."""
    import time
    for path in paths:
        target = shutil.copy(path, folder)
        stamp = time.time() + _deliver.count
        _deliver.count += 1
        os.utime(target, (stamp, stamp))


_deliver.count = 0


def _chunks(spark, table, n):
    """Copies of a topic as ``n`` Parquet files in offset order, for replaying it in parts."""
    folder = tempfile.mkdtemp(prefix="chunks-")
    spark.read.parquet(table).repartitionByRange(n, "topic_offset").sortWithinPartitions("topic_offset") \
        .write.mode("overwrite").parquet(os.path.join(folder, "all"))
    files = sorted(f for f in os.listdir(os.path.join(folder, "all")) if f.endswith(".parquet"))
    return folder, [os.path.join(folder, "all", f) for f in files]


def _lose_commit(out, name, batch):
    """Forget that a batch was finished, as a stop before the commit does; the query runs it again."""
    folder = os.path.join(out, "_checkpoints", name, "commits")
    for file in (str(batch), f".{batch}.crc"):
        os.remove(os.path.join(folder, file))


def _log_lines(spark, folder, times, first):
    """One delivery of made-up page views of as many devices, at the given seconds."""
    import json
    rows = [(first + i, json.dumps({"common": {"mid": f"m{first + i}", "is_new": "0"}, "page": {"page_id": "home"},
                                    "ts": 1_710_000_000_000 + 1000 * at})) for i, at in enumerate(times)]
    part = os.path.join(folder, f"part{first}")
    spark.createDataFrame(rows, "topic_offset bigint, payload string").withColumn("received_at", F.current_timestamp()) \
        .select("topic_offset", "received_at", "payload").coalesce(1).write.parquet(part)
    return [os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")]


def test_routed_orders_can_be_read_as_order_facts(spark, sf0001):
    from quayside.operators import changes, facts
    from quayside.sources.tables import read_rules, read_topic
    routed = changes.route(changes.kept_changes(read_topic(spark, sf0001, "db_changes")), read_rules(spark, sf0001))
    inserts = routed.where("source_table = 'order_info' and target = 'fact' and change_type = 'insert'")
    sent = inserts.select("topic_offset", F.current_timestamp().alias("received_at"), "payload")
    read = facts.orders(sent)
    assert read.count() == inserts.count() > 0
    amounts = read.join(inserts, "topic_offset").where(
        "total_amount is null or total_amount != cast(data['total_amount'] as decimal(20,2))")
    assert amounts.count() == 0


def _deliver_changes(spark, folder, source, batches):
    """Deliver made-up database changes, one file a batch; yields after each delivery."""
    import json
    for i, changes in enumerate(batches):
        part = os.path.join(folder, f"part{i}")
        rows = [(offset, json.dumps({"table": table, "type": kind, "data": data})) for offset, table, kind, data in changes]
        spark.createDataFrame(rows, "topic_offset bigint, payload string").withColumn("received_at", F.current_timestamp()) \
            .select("topic_offset", "received_at", "payload").coalesce(1).write.parquet(part)
        _deliver([os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")], source)
        yield i
