"""Session entries, daily unique visitors, bounces and sessions.

All of these order one device's page views by ``(ts, topic_offset)``.  None
of them sorts a whole device in one task: a device may hold a large share of
the log (automated clients do), so the work is keyed by device *and* a time
bucket, and only small per-bucket summaries are combined per device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import time as TM
from quayside.operators import behaviour_log as BL

BOUNCE_TIMEOUT_MS = 10_000


def is_entry():
    """A page view that opens a session: no previous page (absent, null or exactly '')."""
    return F.coalesce(F.col("last_page_id"), F.lit("")) == ""


def session_entries(lines: DataFrame) -> DataFrame:
    return BL.page_events(lines).where(is_entry()).select(
        "topic_offset", "mid", "is_new", "ch", "vc", "ar", "ts", "day", "page_id")


def unique_visits(lines: DataFrame) -> DataFrame:
    """Each device's first session entry of each UTC day, by (ts, topic_offset).

    ``min`` over a struct is a partial aggregate: each task keeps one
    candidate per (device, day) before the shuffle.
    """
    first = F.min(F.struct("ts", "topic_offset", "page_id", "is_new", "ch", "vc", "ar")).alias("f")
    return (session_entries(lines).groupBy("mid", "day").agg(first)
            .select("mid", "day", "f.topic_offset", "f.ts", "f.page_id", "f.is_new",
                    "f.ch", "f.vc", "f.ar"))


VIEW = ("ts", "topic_offset", "entry", "day", "page_id", "is_new", "ch", "vc", "ar")


def stretches(page_views: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """(mid, bucket, last, first_ts): each device's last view and first time per stretch of ``timeout_ms``.

    Most stretches hold one view, so summing them before the exchange would only sort whole input splits in memory.
    """
    views = page_views.withColumn("entry", is_entry()).withColumn("bucket", F.floor(F.col("ts") / F.lit(timeout_ms)))
    return views.select("mid", "bucket", *VIEW).repartition("mid", "bucket").groupBy("mid", "bucket").agg(F.max(F.struct(*VIEW)).alias("last"), F.min("ts").alias("first_ts"))


def without_follow_up(per_bucket: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """The entries among ``stretches`` whose next view is absent or ``timeout_ms`` or more later.

    The next stretches are about as many as the page views, though their compressed files look small, so they are
    merged with the entries and never sent whole to every task.
    """
    following = per_bucket.select("mid", (F.col("bucket") - 1).alias("bucket"),
                                  F.col("first_ts").alias("next_ts"))
    candidates = per_bucket.where(F.col("last.entry")).select("mid", "bucket", "last")
    out = candidates.join(following.hint("merge"), ["mid", "bucket"], "left").where(
        F.col("next_ts").isNull() | (F.col("next_ts") >= F.col("last.ts") + F.lit(timeout_ms)))
    return out.select("last.topic_offset", "mid", "last.ts", "last.day", "last.page_id",
                      "last.is_new", "last.ch", "last.vc", "last.ar")


def bounces(lines: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Session entries whose next page view of the same device is absent or ``timeout_ms`` or more later.

    With buckets of ``timeout_ms`` aligned to the epoch, an entry can only
    bounce if it is the last page view of its (device, bucket): any later
    view in the same bucket is less than ``timeout_ms`` away.  Its next view
    is then the first view of the following bucket, if that bucket has one.
    So one aggregate per (device, bucket) - last view and first time - and a
    join with the next bucket decide every entry exactly, with no per-device
    sort.
    """
    return without_follow_up(stretches(BL.page_events(lines), timeout_ms), timeout_ms)


def device_sessions(lines: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Assign every page view to the latest session entry at or before it (per device).

    Returns one row per session: ``mid``, ``entry_offset``, ``entry_ts``,
    ``pages`` and ``dur_sum``.  Views before a device's first entry belong to
    no session.  The scan is hierarchical: a running "latest entry" inside
    each (device, time bucket), plus the latest entry of earlier buckets,
    found from one summary row per (device, bucket).
    """
    ev = BL.page_events(lines).select(
        "mid", "ts", "topic_offset", F.coalesce("during_time", F.lit(0)).alias("dur"),
        is_entry().alias("entry"),
        F.floor(F.col("ts") / F.lit(bucket_ms)).alias("bucket"))
    entry_key = F.when(F.col("entry"), F.struct(F.col("ts").alias("ets"), F.col("topic_offset").alias("eoff")))
    in_bucket = Window.partitionBy("mid", "bucket").orderBy("ts", "topic_offset") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = ev.groupBy("mid", "bucket").agg(F.max(entry_key).alias("bucket_last"))
    ev = ev.withColumn("local_entry", F.max(entry_key).over(in_bucket))
    earlier = Window.partitionBy("mid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("mid", "bucket", F.max("bucket_last").over(earlier).alias("carried"))
    assigned = ev.join(carry, ["mid", "bucket"], "left").select(
        "mid", "dur", F.coalesce("local_entry", "carried").alias("sess"))
    return (assigned.where(F.col("sess").isNotNull())
            .groupBy("mid", "sess").agg(F.count("*").alias("pages"), F.sum("dur").alias("dur_sum"))
            .select("mid", F.col("sess.eoff").alias("entry_offset"), F.col("sess.ets").alias("entry_ts"),
                    "pages", "dur_sum"))


def device_sessions_daily(lines: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    sessions = device_sessions(lines, bucket_ms).withColumn("day", TM.utc_day(F.col("entry_ts")))
    return sessions.groupBy("mid", "day").agg(
        F.count("*").alias("sessions"), F.sum("pages").alias("pages"),
        F.sum("dur_sum").cast("bigint").alias("dur_sum"), F.max("pages").alias("max_pages"))
